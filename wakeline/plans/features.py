"""Jobs that build, analyse and prune the feature table."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.columns import LABELLED_TRACK_KEY
from wakeline.functions.gear import class_code
from wakeline.operators import selection
from wakeline.operators.cleaning import clean_reports
from wakeline.operators.features import (
    FEATURES,
    MANUAL_FEATURES,
    unpivot_features,
    track_features,
    unpack_features,
)
from wakeline.plans.inputs import all_features, build_packed_features, train_reports
from wakeline.sources.tables import create_small_dataframe, write_table
from wakeline.sources.workspace import new_scratch_path

_VERDICT_SCHEMA = "feature string, feature_no int, verdict string, duplicate_of string"


def vessel_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the 207 model features as a wide table with one row per track, partitioned by split.

    Returns the written table in long format, with one row per track and feature.
    """
    wide_df = write_table(
        all_features(spark, folder),
        f"{output or new_scratch_path(spark, 'features')}/features",
        ["split"],
    )
    long_df = unpivot_features(wide_df, LABELLED_TRACK_KEY)
    return long_df.select(
        "split", "vessel_id", "feature", "feature_no", "label", "feature_value"
    )


def hand_picked_features(
    spark: SparkSession, folder: str, names: Sequence[str] = MANUAL_FEATURES
) -> DataFrame:
    """Return the named features per cleaned track (default: 96 manually selected). Unknown names raise an error."""
    long_df = unpivot_features(
        all_features(spark, folder, names), LABELLED_TRACK_KEY, names
    )
    return long_df.select("split", "vessel_id", "feature", "label", "feature_value")


def prune_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Flag constant and duplicate features, and write the names and table of the retained features."""
    output = output or new_scratch_path(spark, "pruned")
    packed_df = build_packed_features(spark, folder)
    decisions = selection.compute_pruning_decisions(packed_df)
    selected_features = selection.kept_features(decisions)
    write_table(
        create_small_dataframe(spark, [(selected_features,)], "features array<string>"),
        f"{output}/kept_features",
    )
    write_table(
        unpack_features(packed_df, LABELLED_TRACK_KEY, selected_features),
        f"{output}/pruned_features",
        ["split"],
    )
    return create_small_dataframe(spark, decisions, _VERDICT_SCHEMA)


def model_matrices(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pruned training and test matrices, and the training vessels excluded for an invalid label.

    The matrices are written to ``matrices/split=train`` and ``matrices/split=test``. Returns one row per cell.
    """
    output = output or new_scratch_path(spark, "matrices")
    packed_df = build_packed_features(spark, folder).withColumn(
        "class_code", class_code(col("label"))
    )
    selected_features = selection.kept_features(
        selection.compute_pruning_decisions(packed_df)
    )
    is_usable = selection.is_usable()
    write_table(
        packed_df.filter(~is_usable).select("vessel_id", "label"),
        f"{output}/unusable_labels",
    )
    id_cols = ["split", "vessel_id", "class_code"]
    matrices_df = write_table(
        unpack_features(packed_df.filter(is_usable), id_cols, selected_features),
        f"{output}/matrices",
        ["split"],
    )
    return unpivot_features(matrices_df, id_cols, selected_features).selectExpr(
        "split",
        "vessel_id",
        "feature",
        "feature_no - 1 AS column_no",
        "class_code",
        "feature_value",
    )


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise Pearson correlations to find redundant features. Pairs with a constant feature are null."""
    corr_matrix = selection.correlation_matrix(build_packed_features(spark, folder))
    pairs = [
        (
            FEATURES[i],
            FEATURES[j],
            None if np.isnan(corr_matrix[i, j]) else corr_matrix[i, j],
        )
        for i, j in zip(*np.triu_indices(len(FEATURES), k=1))
    ]
    return create_small_dataframe(
        spark, pairs, "feature_a string, feature_b string, correlation double"
    )


def feature_gear_contrast(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well each feature separates trawlers, seiners and gillnetters, to guide feature selection."""
    return selection.compute_class_separation(
        track_features(clean_reports(train_reports(spark, folder)))
    )


def feature_split_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure feature drift between the training and test splits, which can make validation scores unreliable."""
    return selection.compute_split_drift(all_features(spark, folder))
