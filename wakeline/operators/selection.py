"""Feature selection: constant and duplicate feature pruning, class separation and train/test drift."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev, try_divide, var_pop, when

from wakeline.columns import TEST, TRAIN
from wakeline.functions.gear import CLASSES, class_code
from wakeline.operators.features import FEATURES, unpivot_features
from wakeline.sources.tables import create_small_dataframe

# Minimum correlation for two features to count as duplicates, allowing for floating-point error.
DUPLICATE_CORRELATION_THRESHOLD = 1 - 1e-10


class PruningDecision(NamedTuple):
    """The pruning result for one feature: ``kept``, ``constant``, or ``duplicate`` of an earlier kept feature."""

    feature: str
    feature_no: int
    verdict: str
    duplicate_of: str | None = None


def correlation_matrix(
    features_df: DataFrame, feature_names: Sequence[str] = FEATURES
) -> np.ndarray:
    """Return the Pearson correlation matrix of the features in a materialised table's ``values`` array.

    An entry is NaN if either feature is constant.
    """
    nan_matrix = np.full((len(feature_names), len(feature_names)), np.nan)
    if features_df.isEmpty():
        return nan_matrix
    vectors_df = features_df.select(array_to_vector(col("values")).alias("raw"))
    # MLlib treats a variance below 1e-12 as zero, and speed-to-coordinate ratios fall below that unless rescaled.
    scaler = MinMaxScaler(inputCol="raw", outputCol="scaled").fit(vectors_df)
    non_constant = scaler.originalMin.toArray() < scaler.originalMax.toArray()
    if not non_constant.any():
        return nan_matrix
    correlations = (
        Correlation.corr(scaler.transform(vectors_df), "scaled").first()[0].toArray()
    )
    return np.where(
        np.outer(non_constant, non_constant), np.clip(correlations, -1, 1), nan_matrix
    )


def compute_pruning_decisions(
    features_df: DataFrame, feature_names: Sequence[str] = FEATURES
) -> list[PruningDecision]:
    """Check features in order, keeping those that are neither constant nor a duplicate of an earlier kept feature."""
    correlations = correlation_matrix(features_df, feature_names)
    decisions, kept_indices = [], []
    for index, name in enumerate(feature_names):
        match_index = next(
            (
                i
                for i in kept_indices
                if correlations[index, i] >= DUPLICATE_CORRELATION_THRESHOLD
            ),
            None,
        )
        if np.isnan(correlations[index, index]):
            decisions.append(PruningDecision(name, index + 1, "constant"))
        elif match_index is not None:
            decisions.append(
                PruningDecision(
                    name, index + 1, "duplicate", feature_names[match_index]
                )
            )
        else:
            decisions.append(PruningDecision(name, index + 1, "kept"))
            kept_indices.append(index)
    return decisions


def kept_features(decisions: Sequence[PruningDecision]) -> list[str]:
    """Return the names of the features kept after pruning, in order."""
    return [decision.feature for decision in decisions if decision.verdict == "kept"]


def is_usable() -> Column:
    """Return a predicate for the feature rows a model can use: test tracks and training tracks with a known gear."""
    return (col("split") == TEST) | class_code(col("label")).isNotNull()


def compute_class_separation(
    features_df: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's per-class means and ``separation``, the fraction of its variance explained by class."""
    labelled_df = features_df.withColumn("class_code", class_code(col("label"))).filter(
        col("class_code").isNotNull()
    )
    value = col("feature_value")
    stats_df = (
        unpivot_features(labelled_df, ["class_code"], feature_names)
        .groupBy("feature", "class_code")
        .agg(
            count("*").alias("n"),
            avg(value).alias("mean"),
            var_pop(value).alias("variance"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        )
    )
    n = col("n")
    mean = col("mean")
    window = Window.partitionBy("feature")
    stats_df = stats_df.withColumn(
        "overall_mean", F.sum(n * mean).over(window) / F.sum(n).over(window)
    )
    ss_between = F.sum(n * (mean - col("overall_mean")) ** 2)
    ss_within = F.sum(n * col("variance"))
    separation_df = stats_df.groupBy("feature").agg(
        *(
            F.max(when(col("class_code") == code, mean)).alias(f"mean_{code}")
            for code in CLASSES
        ),
        when(
            F.min("min") < F.max("max"), try_divide(ss_between, ss_between + ss_within)
        ).alias("separation"),
    )
    return _include_all_features(separation_df, feature_names)


def compute_split_drift(
    features_df: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's mean and standard deviation per split, and the drift between splits.

    ``shift`` is the test mean minus the training mean, divided by the overall standard deviation.
    """

    def stable_stddev(values: Column) -> Column:
        # Force 0 for constant values, where merging partial aggregates leaves floating-point noise.
        return stddev(values) * (F.min(values) < F.max(values)).cast("int")

    value = col("feature_value")
    train_value, test_value = (
        when(col("split") == split, value) for split in (TRAIN, TEST)
    )
    drift_df = (
        unpivot_features(features_df, ["split"], feature_names)
        .groupBy("feature")
        .agg(
            avg(train_value).alias("train_mean"),
            avg(test_value).alias("test_mean"),
            stable_stddev(train_value).alias("train_std"),
            stable_stddev(test_value).alias("test_std"),
            try_divide(avg(test_value) - avg(train_value), stable_stddev(value)).alias(
                "shift"
            ),
        )
    )
    return _include_all_features(drift_df, feature_names)


def _include_all_features(
    summary_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Return a row for every feature, with null statistics if there were no tracks to summarise."""
    names_df = create_small_dataframe(
        summary_df.sparkSession, [(name,) for name in feature_names], "feature string"
    )
    return names_df.join(summary_df, "feature", "left")
