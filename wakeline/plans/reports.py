"""Jobs that validate, store and annotate raw reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.columns import COORDINATES, MEASURES, MOTION, TABLE_ORDER
from wakeline.functions.positions import has_position
from wakeline.functions.speeds import speed_band
from wakeline.operators import points
from wakeline.operators.labels import declared_labels
from wakeline.operators.places import with_position_codes
from wakeline.operators.profiles import with_median_offsets, with_vessel_stats
from wakeline.operators.quality import track_quality
from wakeline.operators.ranking import first_per_key
from wakeline.operators.thinning import dense_tracks
from wakeline.plans.inputs import (
    read_all_reports,
    read_all_points,
    read_train_points,
    train_reports,
)
from wakeline.sources.tables import read_table, write_table
from wakeline.sources.workspace import new_scratch_path


def stack_report_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write labelled and unlabelled reports to one table partitioned by split, with parsed times and class codes."""
    return write_table(
        read_all_points(spark, folder),
        f"{output or new_scratch_path(spark, 'stacked')}/points",
        ["split"],
    )


def track_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values, speed outliers, unparseable timestamps and duplicates per track, before cleaning."""
    return track_quality(read_all_reports(spark, folder))


def filter_outlier_reports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Separate valid reports from those with an invalid speed or a position outside the sea area.

    Full reports are written in a single pass, partitioned by ``verdict``. The ``verdict=kept`` partition holds the
    valid rows, and the other partitions hold the quarantined rows.
    """
    validated_df = points.with_validation_status(
        read_table(spark, folder, "train_reports")
    )
    written_df = write_table(
        validated_df,
        f"{output or new_scratch_path(spark, 'filtered')}/reports",
        ["verdict"],
    )
    return written_df.select("seq", "vessel_id", "verdict")


def vessel_labels(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each training vessel's gear label and its number of conflicting reports, sorted by vessel ID."""
    labels_df = declared_labels(train_reports(spark, folder)).orderBy("vessel_id")
    return write_table(
        labels_df, f"{output or new_scratch_path(spark, 'labels')}/vessel_labels"
    )


def rescale_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each report's coordinates as natural logarithms and as truncated integers."""
    rescaled_df = points.with_rescaled_positions(read_train_points(spark, folder))
    return rescaled_df.select(
        "seq", "vessel_id", "x_log", "y_log", "x_whole", "y_whole"
    )


def report_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Return each report's three ratios and zero-based speed band, which are aggregated into vessel features."""
    speed_band_col = speed_band(col("speed")).alias("speed_band")
    return points.with_ratios(read_train_points(spark, folder)).select(
        "seq", "vessel_id", *points.RATIOS, speed_band_col
    )


def stopped_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timestamp and position of each report with zero speed."""
    stopped_df = points.with_finite_measures(
        points.stopped_points(train_reports(spark, folder))
    )
    return stopped_df.select("seq", "vessel_id", "ts", *COORDINATES)


def daytime_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daytime reports, from 05:00:00 to 19:59:59."""
    return points.daytime_points(read_train_points(spark, folder)).select(
        "seq", "vessel_id", "ts", *MEASURES
    )


def dense_track_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reports of vessels with over 1000 reports, whose tracks are downsampled during cleaning."""
    return dense_tracks(read_train_points(spark, folder)).select(
        "seq", "vessel_id", "ts", *MEASURES
    )


def first_report_per_position(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate by vessel and position, keeping the first report and the report count of each group."""
    with_position_df = read_train_points(spark, folder).filter(has_position())
    return first_per_key(
        with_position_df,
        ["vessel_id", *COORDINATES],
        TABLE_ORDER,
        [*MOTION, "report_time"],
    )


def position_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Add a string position key and a dense code, shared across all vessels, to each report that has a position."""
    return with_position_codes(
        read_train_points(spark, folder).select("seq", "vessel_id", *COORDINATES)
    )


def center_on_median(spark: SparkSession, folder: str) -> DataFrame:
    """Subtract the vessel's medians from each report, so that tracks from different locations are comparable."""
    centered_df = with_median_offsets(read_train_points(spark, folder))
    return centered_df.select(
        "seq", "vessel_id", *(f"{measure}_centered" for measure in MEASURES)
    )


def reports_with_vessel_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each report with its vessel's counts and daytime means, and flag the reports of dense tracks."""
    return with_vessel_stats(read_train_points(spark, folder)).select(
        "seq",
        "vessel_id",
        "point_count",
        "is_dense",
        "distinct_positions",
        "day_speed_mean",
        "day_heading_mean",
    )
