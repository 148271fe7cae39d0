"""Jobs that aggregate fleet activity and stops by time and location, either exactly or using sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, to_date

from wakeline.operators import sketches
from wakeline.operators.activity import activity_by_area, activity_by_hour
from wakeline.operators.areas import stop_areas
from wakeline.operators.labels import vessel_classes
from wakeline.operators.points import stopped_points, with_finite_measures
from wakeline.plans.inputs import read_train_points, train_reports
from wakeline.sources.tables import write_table
from wakeline.sources.workspace import new_scratch_path
from wakeline.streaming.deliveries import PositionSummaries


def gear_activity_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate activity by gear type and hour of day, to help choose daytime hours and speed bands."""
    reports_df = train_reports(spark, folder)
    return activity_by_hour(reports_df, vessel_classes(reports_df))


def gear_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the gear type distribution per ten-kilometre grid cell, the signal that position features rely on."""
    reports_df = train_reports(spark, folder)
    return activity_by_area(reports_df, vessel_classes(reports_df))


def stop_area_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster one-kilometre grid cells with stops into connected components, such as harbours and anchorages."""
    return stop_areas(train_reports(spark, folder))


def approx_quantile_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each vessel's quantiles of position, speed and heading in one pass, in bounded memory per vessel."""
    return sketches.estimate_quantiles(read_train_points(spark, folder))


def approx_distinct_positions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    earlier: str | None = None,
) -> DataFrame:
    """Estimate distinct position and stop location counts per vessel, and write the underlying sketches.

    ``earlier`` is the output path of a previous run. Its sketches are merged in without rereading its reports.
    """
    sketches_df = sketches.sketch_positions(read_train_points(spark, folder))
    if earlier:
        previous_df = spark.read.parquet(f"{earlier}/position_sketches")
        sketches_df = sketches.merge_position_sketches(
            sketches_df.unionByName(previous_df)
        )
    stored_df = write_table(
        sketches_df,
        f"{output or new_scratch_path(spark, 'sketches')}/position_sketches",
    )
    return sketches.estimate_positions(stored_df)


def merge_position_sketches(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches per vessel and merge them to estimate distinct position and stop counts.

    Reports without a timestamp form a separate batch. Days already in ``output`` are not counted again.
    """
    sketch_store = PositionSummaries(
        spark, output or new_scratch_path(spark, "sketches")
    )
    batch_key = coalesce(to_date("ts").cast("string"), lit("undated"))
    sketch_store.add(read_train_points(spark, folder).withColumn("delivery", batch_key))
    return sketch_store.result()


def approx_frequent_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Find positions that account for at least 0.1% of the fleet's stops, without counting every position."""
    stops_df = with_finite_measures(stopped_points(train_reports(spark, folder)))
    return sketches.frequent_positions(stops_df).withColumnRenamed(
        "total", "total_stops"
    )
