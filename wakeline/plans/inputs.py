"""Helpers that read the report tables and prepare job inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.columns import LABELLED_TRACK_KEY, MEASURES, VESSEL_SPLIT_KEY
from wakeline.functions.gear import class_code
from wakeline.models.matrix import pack_model_inputs
from wakeline.models.recipe import Recipe
from wakeline.operators.cleaning import clean_reports
from wakeline.operators.features import FEATURES, pack_features, track_features
from wakeline.operators.points import (
    union_splits,
    with_finite_measures,
    with_time,
    with_time_parts,
)
from wakeline.operators.selection import is_usable
from wakeline.operators.tracks import Tracks
from wakeline.sources.tables import read_table
from wakeline.sources.workspace import cut_lineage


def train_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training reports and parse timestamps. Measures are left unchanged to allow predicate pushdown."""
    return with_time(read_table(spark, folder, "train_reports"))


def read_all_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of :func:`train_reports` and the unlabelled test reports, with a ``split`` column."""
    train_df = read_table(spark, folder, "train_reports")
    test_df = read_table(spark, folder, "test_reports")
    return with_time(union_splits(train_df, test_df))


def read_all_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return :func:`read_all_reports` with non-finite measures set to null, plus hour, day and class code columns."""
    reports_df = with_time_parts(with_finite_measures(read_all_reports(spark, folder)))
    points_df = reports_df.select(
        "split",
        "seq",
        "vessel_id",
        *MEASURES,
        "ts",
        "report_hour",
        "report_day",
        "label"
    )
    return points_df.withColumn("class_code", class_code(col("label")))


def read_train_points(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training reports, parse timestamps and replace non-finite measures with null."""
    return with_finite_measures(train_reports(spark, folder))


def read_train_tracks(spark: SparkSession, folder: str) -> Tracks:
    """Return :func:`read_train_points` as one uncleaned track per vessel, in table order."""
    return Tracks.of(read_train_points(spark, folder))


def all_features(
    spark: SparkSession, folder: str, names: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the named features for every cleaned track in both splits."""
    return track_features(
        clean_reports(read_all_reports(spark, folder), VESSEL_SPLIT_KEY), names
    )


def build_packed_features(spark: SparkSession, folder: str) -> DataFrame:
    """Pack :func:`all_features` into ``values`` and materialise the result for jobs that scan it repeatedly."""
    return cut_lineage(pack_features(all_features(spark, folder), LABELLED_TRACK_KEY))


def build_model_inputs(
    spark: SparkSession, folder: str, recipe: Recipe
) -> tuple[DataFrame, list[str]]:
    """Return the recipe's packed features and their names, for test tracks and training tracks with a valid label."""
    cleaned_tracks = clean_reports(
        read_all_reports(spark, folder), VESSEL_SPLIT_KEY, rules=recipe.cleaning
    )
    packed_df, feature_names = pack_model_inputs(cleaned_tracks, recipe.features)
    return packed_df.filter(is_usable()), feature_names
