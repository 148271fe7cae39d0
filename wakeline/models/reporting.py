"""Write cross-validation outputs (``scores``, ``metrics``, ``curves`` and ``models``), keyed by model name."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wakeline.functions.gear import SCORES, predicted_class
from wakeline.models.boosting import fit_folds
from wakeline.models.matrix import Matrix
from wakeline.models.progress import TrainingCheckpoint, TrainingSession, training_log
from wakeline.models.recipe import Recipe
from wakeline.models.store import save_models
from wakeline.operators.evaluation import macro_f1_by_fold
from wakeline.operators.scores import with_prediction
from wakeline.sources.fingerprints import fingerprint
from wakeline.sources.tables import publish_table

MAIN_MODEL = "ovr_boost"

# Output columns for jobs that return training and test track scores in one table.
TRACK_SCORE_COLUMNS = ("split", "vessel_id", "label", "fold", *SCORES, "predicted")

_log = logging.getLogger(__name__)


def report_macro_f1(scores: DataFrame, model: str, output: str) -> None:
    """Log and save a model's held-out macro-F1, per fold and overall."""
    predictions = scores.filter(col("fold").isNotNull()).withColumns(
        {"model": lit(model), "pick": predicted_class()}
    )
    fold_metrics = sorted(
        publish_table(
            macro_f1_by_fold(predictions), f"{output}/metrics/{model}"
        ).collect()
    )
    fold_summary = ", ".join(f"{row.macro_f1:.4f}" for row in fold_metrics)
    _log.info(
        "Held-out macro-F1 of %s: %.4f (by fold: %s)",
        model,
        fold_metrics[0].overall_macro_f1,
        fold_summary,
    )


def publish_scores(scores: DataFrame, model: str, output: str) -> DataFrame:
    """Publish a model's scores with the predicted gear class, report macro-F1, and return the published table."""
    published = publish_table(with_prediction(scores), f"{output}/scores/{model}")
    report_macro_f1(published, model, output)
    return published


def publish_boosting(
    matrix: Matrix,
    recipe: Recipe,
    model: str,
    output: str,
    session: TrainingSession | None = None,
    inputs: str | None = None,
) -> DataFrame:
    """Cross-validate boosted trees, save the models and validation curves, and publish scores for all tracks.

    Rounds already checkpointed in ``output`` for the same matrix and tree settings are reused. Raising the round limit
    or patience therefore extends a finished run, and lowering either selects models from the checkpointed rounds.
    The matrix is identified by its content fingerprint, unless ``inputs`` supplies a fingerprint of its sources.
    """
    spark = matrix.rows.sparkSession
    inputs = fingerprint(inputs or matrix.fingerprint(), recipe.boosting.tree_settings)
    models, fits = fit_folds(
        matrix,
        recipe,
        TrainingCheckpoint(
            spark, f"{output}/progress/{inputs}", session or TrainingSession()
        ),
    )
    save_models(spark, models, f"{output}/models/{model}")
    publish_table(training_log(spark, fits), f"{output}/curves/{model}")
    return publish_scores(
        models.with_best_round(models.score_matrix(matrix.rows)), model, output
    )
