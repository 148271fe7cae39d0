"""Data quality checks on raw tracks, run before cleaning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from wakeline.columns import MEASURES
from wakeline.functions.positions import has_position
from wakeline.functions.speeds import SPEED_LIMIT
from wakeline.operators.points import with_finite_measures, with_time


def track_quality(reports: DataFrame, speed_limit: float = SPEED_LIMIT) -> DataFrame:
    """Count each track's invalid and duplicate reports, and flag vessels that appear in both splits."""
    deduplicated = (
        with_finite_measures(reports)
        .groupBy("split", "vessel_id", *MEASURES, "report_time")
        .count()
    )
    violations = {
        "no_position": ~has_position(),
        "no_speed": col("speed").isNull(),
        "too_fast": col("speed") >= speed_limit,
        "no_time": col("ts").isNull(),
    }
    occurrences = col("count")
    track_stats = (
        with_time(deduplicated)
        .groupBy("split", "vessel_id")
        .agg(
            F.sum(occurrences).alias("reports"),
            *(
                F.sum(when(condition, occurrences).otherwise(0)).alias(name)
                for name, condition in violations.items()
            ),
            F.sum(occurrences - 1).alias("repeats"),
        )
    )
    return track_stats.withColumn(
        "in_both", count("*").over(Window.partitionBy("vessel_id")) > 1
    )
