"""Combine each vessel's class scores across models and folds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, get, greatest, size, when

from wakeline.functions.gear import (
    CLASSES,
    SCORES,
    gear_label,
    predicted_class,
    score_columns,
)
from wakeline.functions.numbers import finite, argmax_with_tolerance, total

# Base models of the stacking ensemble, in meta-feature order.
BASE_MODELS = ("forest", "ovr_boost", "shallow_boost", "deep_boost")

# Mean scores within this tolerance are treated as tied, since floating-point rounding depends on summation order.
TIE_TOLERANCE = 1e-12


def select_valid_scores(records: DataFrame) -> DataFrame:
    """Return deduplicated records whose ``scores`` contain one finite value per class, with a column per class."""
    complete = records.filter(size("scores") == len(CLASSES))
    scores = complete.select(
        "vessel_id", "model", "fold", *score_columns(col("scores"))
    )
    return (
        scores.withColumns({name: finite(col(name)) for name in SCORES})
        .dropna(subset=SCORES)
        .distinct()
    )


def mean_scores(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the unweighted mean of each class score per group, and ``folds``, the number of rows averaged."""
    return scores.groupBy(*keys).agg(
        count("*").alias("folds"), *(avg(name).alias(name) for name in SCORES)
    )


def with_prediction(scores: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Add ``predicted``: the label of the highest-scoring class, breaking ties by lowest class code."""
    return scores.withColumn("predicted", gear_label(predicted_class(tolerance)))


def stacked_names(models: Sequence[str] = BASE_MODELS) -> list[str]:
    """Return the meta-feature names, one per model and class."""
    return [f"{model}_{code}" for model in models for code in CLASSES]


def stack_scores(
    scores: DataFrame, keys: Sequence[str], models: Sequence[str] = BASE_MODELS
) -> DataFrame:
    """Pivot mean scores into one column per model and class, keeping only groups scored by every model."""
    means = [
        avg(when(col("model") == model, col(score)))
        for model in models
        for score in SCORES
    ]
    names = stacked_names(models)
    return (
        scores.groupBy(*keys)
        .agg(*(mean.alias(name) for mean, name in zip(means, names)))
        .dropna(subset=names)
    )


def flag_disputed_labels(
    stacked: DataFrame, models: Sequence[str] = BASE_MODELS
) -> DataFrame:
    """Count model votes for each vessel with a ``class_code``, and flag it as ``disputed`` if none predicts that class."""
    predictions = {
        model: argmax_with_tolerance(
            list(map(col, stacked_names([model]))), TIE_TOLERANCE
        )
        for model in models
    }
    votes = array(
        *(
            total([(col(model) == code).cast("int") for model in models])
            for code in CLASSES
        )
    )
    with_votes = (
        stacked.filter(col("class_code").isNotNull())
        .withColumns(predictions)
        .withColumn("votes", votes)
    )
    other_votes = [
        when(col("class_code") == code, 0).otherwise(get("votes", code))
        for code in CLASSES
    ]
    label_votes = get("votes", "class_code")
    max_other_votes = greatest(*other_votes)
    return with_votes.select(
        "vessel_id",
        "class_code",
        label_votes.alias("votes_for"),
        when(max_other_votes > 0, argmax_with_tolerance(other_votes)).alias(
            "rival_code"
        ),
        max_other_votes.alias("rival_votes"),
        (label_votes == 0).alias("disputed"),
    )
