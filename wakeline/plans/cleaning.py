"""Track cleaning jobs: smoothing, downsampling and step metrics, run individually or as a full pipeline."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.columns import MEASURES, VESSEL_SPLIT_KEY
from wakeline.operators.cleaning import CleaningRules, clean_reports
from wakeline.operators.smoothing import smooth_tracks, smoothing_changes
from wakeline.operators.steps import with_hourly_rates, with_steps
from wakeline.operators.thinning import (
    downsample_by_time,
    downsample_once,
    downsample_to_limit,
)
from wakeline.plans.inputs import read_all_reports, read_train_points, read_train_tracks
from wakeline.sources.tables import write_table
from wakeline.sources.workspace import new_scratch_path


def clean_tracks(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Filter, smooth and downsample both splits, and write the points with step lengths and implied speeds."""
    cleaned_df = clean_reports(
        read_all_reports(spark, folder), VESSEL_SPLIT_KEY, rules=rules
    ).points
    output_df = cleaned_df.select(
        "split", "seq", "vessel_id", "ts", *MEASURES, "step", "implied_speed", "label"
    )
    return write_table(
        output_df,
        f"{output or new_scratch_path(spark, 'cleaned')}/clean_points",
        ["split"],
    )


def _smooth_train_points(spark: SparkSession, folder: str, method: str) -> DataFrame:
    return smooth_tracks(read_train_tracks(spark, folder), method).points.select(
        "seq", "vessel_id", *MEASURES
    )


def smooth_median(spark: SparkSession, folder: str) -> DataFrame:
    """Remove spikes from every track with a five-point running median."""
    return _smooth_train_points(spark, folder, "median")


def smooth_cubic(spark: SparkSession, folder: str) -> DataFrame:
    """Smooth every track with a five-point least-squares cubic fit, which preserves turns better than averaging."""
    return _smooth_train_points(spark, folder, "cubic")


def smooth_kernel(spark: SparkSession, folder: str) -> DataFrame:
    """Smooth every track with a five-point weighted moving average."""
    return _smooth_train_points(spark, folder, "kernel")


def compare_smoothers(spark: SparkSession, folder: str) -> DataFrame:
    """Compare how much each smoother changes each measure at edge and interior points, to choose one for cleaning."""
    return smoothing_changes(read_train_tracks(spark, folder))


def thin_dense_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Drop every fifth report from tracks with over 1000 reports, and return the remaining reports."""
    return downsample_once(read_train_tracks(spark, folder)).select(
        "seq", "vessel_id", "pos", "track_points"
    )


def thin_until_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample repeatedly until no track has over 1000 reports, and return the remaining reports."""
    return downsample_to_limit(read_train_tracks(spark, folder)).select(
        "seq", "vessel_id", "pos", "passes"
    )


def thin_to_ten_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample irregular reports to the earliest one per vessel and ten-minute tumbling window."""
    downsampled_df = downsample_by_time(read_train_points(spark, folder))
    return downsampled_df.select(
        "vessel_id", "slot_start", "reports", "seq", "ts", *MEASURES
    )


def point_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute deltas and implied speed between consecutive reports, setting speed to 0 if the position is unchanged."""
    return with_steps(read_train_tracks(spark, folder)).points.select(
        *"seq vessel_id x_diff y_diff heading_diff seconds step speed speed_diff implied_speed".split()
    )


def hourly_change_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hourly rate of change of position, speed and heading between consecutive reports."""
    rates_df = with_hourly_rates(read_train_tracks(spark, folder)).points
    return rates_df.select(
        "seq", "vessel_id", *(f"{measure}_rate" for measure in MEASURES)
    )
