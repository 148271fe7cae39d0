"""Save and load fold models as one small Parquet table of trees (up to the best round), features and recipe."""

from pyspark.sql import SparkSession

from wakeline.models.fold_models import FoldModels
from wakeline.models.recipe import Recipe
from wakeline.models.trees import BoostedModel, Tree
from wakeline.sources.tables import publish_table, read_published


def save_models(spark: SparkSession, models: FoldModels, path: str) -> None:
    """Write the models to ``path``, replacing any existing ones only after the write completes."""
    publish_table(models.as_table(spark), path)


def load_models(spark: SparkSession, *paths: str) -> FoldModels:
    """Load models from one path, or from several that hold different folds of the same training run."""
    rows = sorted(
        row for path in paths for row in read_published(spark, path).collect()
    )
    models = {
        row.fold: BoostedModel(
            [list(map(Tree.from_fields, trees)) for trees in row.rounds], row.normalised
        )
        for row in rows
    }
    return FoldModels(models, rows[0].features, Recipe.from_json(rows[0].recipe))
