"""Cross-validation models, which score tracks with a broadcast join to their trees and a single aggregation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    rank,
    when,
)

from wakeline.columns import quoted
from wakeline.functions.gear import CLASSES, SCORES
from wakeline.models.recipe import Recipe
from wakeline.models.trees import TREE_TYPE, BoostedModel, with_leaf
from wakeline.operators.features import pack_features
from wakeline.sources.tables import create_small_dataframe

MODEL_SCHEMA = f"fold int, normalised boolean, features array<string>, recipe string, rounds array<array<{TREE_TYPE}>>"


@dataclass(frozen=True)
class FoldModels:
    """One model per fold, with the ordered input features and the recipe used for training."""

    models: Mapping[int, BoostedModel]
    features: Sequence[str]
    recipe: Recipe = Recipe()

    def score_matrix(self, df: DataFrame) -> DataFrame:
        """Replace ``values`` with out-of-fold scores, or with the mean over all models where ``fold`` is null."""
        depth = self.recipe.boosting.max_depth
        normalised = all(model.normalised for model in self.models.values())
        return score_with_trees(
            df, self.trees(df.sparkSession), list(self.models), depth, normalised
        )

    def score_features(
        self, df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Return a feature table's ``passthrough_cols``, which must include its keys, with the mean model scores."""
        packed = pack_features(df, passthrough_cols, self.features).withColumn(
            "fold", lit(None).cast("int")
        )
        return self.score_matrix(packed).drop("fold")

    def with_best_round(self, df: DataFrame) -> DataFrame:
        """Add the ``best_round`` of the row's fold."""
        cases = " ".join(
            f"WHEN {fold} THEN {len(model.rounds)}"
            for fold, model in self.models.items()
        )
        return df.withColumn("best_round", expr(f"CASE fold {cases} END"))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one ``MODEL_SCHEMA`` row per fold. Its size is bounded by the settings, regardless of data volume."""
        metadata = (list(self.features), self.recipe.to_json())
        rows = [
            (
                fold,
                model.normalised,
                *metadata,
                [[vars(tree) for tree in trees] for trees in model.rounds],
            )
            for fold, model in self.models.items()
        ]
        return create_small_dataframe(spark, rows, MODEL_SCHEMA)

    def trees(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``model`` and ``round_no``, with the per-class ``trees``."""
        rounds = self.as_table(spark).selectExpr(
            "fold AS model", "posexplode(rounds) AS (place, trees)"
        )
        return rounds.selectExpr("model", "place + 1 AS round_no", "trees")

    def split_counts(self, spark: SparkSession) -> DataFrame:
        """Return the split count per fold and feature, with its total across folds and its importance rank."""
        models_df = self.as_table(spark)
        node_features = models_df.selectExpr(
            "fold", "explode(flatten(flatten(rounds).feature)) AS place"
        )
        counts = node_features.groupBy("fold", "place").agg(count("*").alias("splits"))
        return (
            models_df.select("fold", posexplode("features").alias("place", "feature"))
            .join(counts, ["fold", "place"], "left")
            .fillna({"splits": 0})
            .withColumn(
                "total_splits", F.sum("splits").over(Window.partitionBy("feature"))
            )
            .withColumn(
                "importance_rank",
                rank().over(Window.partitionBy("fold").orderBy(desc("total_splits"))),
            )
            .drop("place")
        )


def score_with_trees(
    df: DataFrame,
    trees: DataFrame,
    folds: Sequence[int],
    depth: int,
    normalised: bool = False,
) -> DataFrame:
    """Score rows like :meth:`FoldModels.score_matrix`, using a :meth:`FoldModels.trees` table for the given folds.

    The columns other than ``values`` must uniquely identify each row. The trees are broadcast, as the round limit and
    depth bound their size. Leaf values are aggregated map-side, so only their sums are shuffled.
    """
    key_cols = [quoted(name) for name in df.columns if name != "values"]
    model_inputs = df.withColumn(
        "model", explode(when(isnull("fold"), lit(folds)).otherwise(array("fold")))
    )
    class_trees = broadcast(
        trees.selectExpr("model", "posexplode(trees) AS (_class, _tree)")
    )
    leaves = with_leaf(
        model_inputs.join(class_trees, "model"), "_tree", "values", depth
    )
    leaf_values = leaves.selectExpr(
        *key_cols, "model", "_class", "_tree.value[_leaf] AS _step"
    )

    def build_probs_sql(fold: int) -> str:
        sums = (
            f"sum(_step) FILTER (WHERE model = {fold} AND _class = {code})"
            for code in CLASSES
        )
        return f"array({', '.join(f'1 / (1 + exp(-{log_odds}))' for log_odds in sums)})"

    by_model = expr(
        f"filter(array({', '.join(map(build_probs_sql, folds))}), own -> own[0] IS NOT NULL) AS by_model"
    )
    normaliser = " + ".join(f"own[{code}]" for code in CLASSES) if normalised else "1"
    mean_scores = (
        f"aggregate(by_model, 0D, (so_far, own) -> so_far + own[{code}] / ({normaliser})) / size(by_model) AS {name}"
        for code, name in enumerate(SCORES)
    )
    return (
        leaf_values.groupBy(*key_cols).agg(by_model).selectExpr(*key_cols, *mean_scores)
    )
