"""Export fold models as a flat node table that other tools can inspect and that is sufficient for scoring."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from wakeline.functions.gear import CLASSES, SCORES
from wakeline.models.fold_models import FoldModels, score_with_trees
from wakeline.models.matrix import Matrix
from wakeline.models.tree_fitting import sample_features
from wakeline.models.trees import LEAF, decision_path_sql, with_leaf
from wakeline.sources.tables import (
    publish_table,
    read_published,
    create_small_dataframe,
)

_TREE = ["fold", "class_code", "round_no"]
_NODE = [*_TREE, "node_no"]


class ExportMismatch(ValueError):
    """Raised when scores from an exported node table differ from those of the original models."""


def node_table(matrix: Matrix, models: FoldModels) -> DataFrame:
    """Return one row per tree node of the models trained on ``matrix``.

    An internal node sends tracks whose ``feature`` is at most ``threshold`` to ``left_node``, and the rest to
    ``right_node``. A leaf adds its ``leaf_value`` to the log-odds. Node 0 is the root, and lists the features
    ``sampled`` for its tree. ``vessels`` counts the training tracks that reach the node.
    """
    spark = matrix.rows.sparkSession
    names = list(models.features)
    settings = models.recipe.boosting
    trees = models.trees(spark).selectExpr(
        "model AS fold", "round_no", "posexplode(trees) AS (class_code, tree)"
    )
    model_fold = explode(array_remove(lit(list(models.models)), col("fold"))).alias(
        "fold"
    )
    track_trees = matrix.rows.select(model_fold, "values").join(
        broadcast(trees), "fold"
    )
    leaf_counts = (
        with_leaf(track_trees, "tree", "values", settings.max_depth)
        .groupBy(*_TREE, "_leaf")
        .count()
    )
    path_nodes_sql = (
        f"explode({decision_path_sql('tree', '_leaf', settings.max_depth)}) AS node_no"
    )
    visits = leaf_counts.join(broadcast(trees), _TREE).selectExpr(
        *_TREE, "count", path_nodes_sql
    )
    subsets = [
        (
            fold,
            code,
            round_no,
            0,
            [
                names[i]
                for i in sample_features(settings, len(names), fold, code, round_no)
            ],
        )
        for fold, model in models.models.items()
        for code in CLASSES
        for round_no in range(1, len(model.rounds) + 1)
    ]
    sampled = create_small_dataframe(
        spark,
        subsets,
        "fold int, class_code int, round_no int, node_no int, sampled array<string>",
    )
    nodes = trees.select("*", posexplode("tree.feature").alias("node_no", "place"))
    is_internal = col("place") != LEAF
    fields = {
        "feature": get(lit(names), "place"),
        "threshold": when(is_internal, get("tree.value", "node_no")),
        "left_node": when(is_internal, get("tree.left", "node_no")),
        "right_node": when(is_internal, get("tree.right", "node_no")),
        "leaf_value": when(~is_internal, get("tree.value", "node_no")),
    }
    return (
        nodes.withColumns(fields)
        .join(sampled, _NODE, "left")
        .join(visits.groupBy(_NODE).agg(F.sum("count").alias("count")), _NODE, "left")
        .select(*_NODE, "sampled", *fields, coalesce("count", lit(0)).alias("vessels"))
    )


@dataclass(frozen=True)
class ExportedTrees:
    """The ``nodes`` and ``features`` tables under ``path``. The latter holds the feature order and the tree depth."""

    spark: SparkSession
    path: str

    def write(self, matrix: Matrix, models: FoldModels) -> DataFrame:
        """Write both tables and return the node table."""
        settings = models.recipe.boosting
        metadata = [(list(models.features), settings.max_depth, settings.normalised)]
        schema = "features array<string>, max_depth int, normalised boolean"
        publish_table(
            create_small_dataframe(self.spark, metadata, schema),
            f"{self.path}/features",
        )
        return publish_table(
            node_table(matrix, models).sortWithinPartitions(_NODE), f"{self.path}/nodes"
        )

    def score(self, matrix: Matrix) -> DataFrame:
        """Score like :meth:`FoldModels.score_matrix`, using only the exported tables. Features are matched by name."""
        features, depth, normalised = read_published(
            self.spark, f"{self.path}/features"
        ).first()
        nodes = read_published(self.spark, f"{self.path}/nodes")
        fields = {
            "feature": coalesce(
                array_position(lit(features), col("feature")) - 1, lit(LEAF)
            ),
            "value": coalesce("threshold", "leaf_value"),
            "left": col("left_node"),
            "right": col("right_node"),
        }
        sorted_nodes = sort_array(collect_list(struct("node_no", *fields))).alias(
            "nodes"
        )
        tree = struct(
            "class_code", *(col("nodes")[name].alias(name) for name in fields)
        )
        trees = (
            nodes.withColumns(fields)
            .groupBy(_TREE)
            .agg(sorted_nodes)
            .withColumnRenamed("fold", "model")
        )
        rounds = trees.groupBy("model", "round_no").agg(
            sort_array(collect_list(tree)).alias("trees")
        )
        folds = sorted(fold for (fold,) in nodes.select("fold").distinct().collect())
        return score_with_trees(
            matrix.restricted_to(features).rows, rounds, folds, depth, normalised
        )

    def validate(
        self, matrix: Matrix, expected: DataFrame, tolerance: float = 1e-9
    ) -> None:
        """Raise ``ExportMismatch`` unless the export scores exactly the ``expected`` tracks, within ``tolerance``."""
        join_keys = ["split", "vessel_id"]
        joined = (
            self.score(matrix)
            .alias("found")
            .join(expected.alias("expected"), join_keys, "full")
        )
        scores_match = " AND ".join(
            f"abs(found.{name} - expected.{name}) <= {tolerance}" for name in SCORES
        )
        if (
            mismatch := joined.filter(f"({scores_match}) IS NOT TRUE")
            .select(join_keys)
            .first()
        ):
            raise ExportMismatch(
                f"The trees in {self.path} score {mismatch.split} vessel {mismatch.vessel_id} differently"
            )
