"""Sessionise a vessel's reports into episodes, such as voyages and stops, separated by long time gaps.

Reports are pre-aggregated into *spans*, one per vessel and time bucket as wide as the maximum gap. A bucket cannot
contain reports from two episodes, and the time range bounds a vessel's bucket count however often it reports.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from wakeline.columns import VESSEL_KEY
from wakeline.functions.speeds import count_stops
from wakeline.functions.times import elapsed_seconds, time_bucket_index
from wakeline.operators.points import drop_speed_outliers, with_finite_measures
from wakeline.operators.profiles import count_points
from wakeline.operators.steps import with_changes
from wakeline.operators.tracks import Tracks

# A gap between reports longer than this many seconds starts a new voyage.
VOYAGE_GAP = 21_600


def number_episodes(
    spans: DataFrame, start_col: str, end_col: str, max_gap: int, output_col: str
) -> DataFrame:
    """Add a 1-based episode number per vessel. Spans that overlap or are within ``max_gap`` seconds share an episode."""
    window = Window.partitionBy(*VESSEL_KEY).orderBy(start_col, end_col)
    latest_end = F.max(end_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        output_col, elapsed_seconds(latest_end, col(start_col)) > max_gap
    )
    return flagged.withColumn(output_col, count_if(output_col).over(window) + 1)


def voyages(reports: DataFrame, max_gap: int = VOYAGE_GAP) -> DataFrame:
    """Sessionise reports with a timestamp and a plausible speed into voyages per vessel, and summarise each voyage."""
    tracks = Tracks.of(
        with_finite_measures(drop_speed_outliers(reports)), order=("ts", "seq")
    )
    # Null timestamps sort first and add no distance. Filtering them here, not earlier, avoids parsing timestamps twice.
    steps = with_changes(tracks).points.filter(col("ts").isNotNull())
    spans = steps.groupBy(*VESSEL_KEY, time_bucket_index(col("ts"), max_gap)).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count_points(),
        count_stops(),
        F.sum("speed").alias("speed_sum"),
        F.sum(when(col("seconds") <= max_gap, col("step"))).alias("distance"),
    )
    return (
        number_episodes(spans, "start_ts", "end_ts", max_gap, "voyage_no")
        .groupBy(*VESSEL_KEY, "voyage_no")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("point_count").alias("point_count"),
            F.sum("stop_count").alias("stop_count"),
            (F.sum("speed_sum") / F.sum("point_count")).alias("speed_mean"),
            coalesce(F.sum("distance"), lit(0.0)).alias("distance"),
        )
    )
