"""Aggregate vessel activity for each gear class by hour and by area."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, hour

from wakeline.columns import VESSEL_KEY
from wakeline.functions.gear import CLASSES
from wakeline.functions.numbers import argmax_with_tolerance
from wakeline.functions.positions import grid_cell, has_position
from wakeline.functions.speeds import BAND_COUNTS, count_bands, count_stops
from wakeline.operators.lookup import Lookup
from wakeline.operators.points import drop_speed_outliers, with_finite_measures

# Side length of a sea area's grid cell, in coordinate units.
AREA_SIZE = 10_000


def activity_by_hour(reports: DataFrame, vessel_classes: DataFrame) -> DataFrame:
    """Compute mean speed and counts of vessels, reports, stops and speed bands per class and hour of day.

    ``vessel_classes`` maps vessels to ``class_code``. It is joined after pre-aggregating to one row per vessel and hour.
    """
    vessel_hours = (
        drop_speed_outliers(reports)
        .groupBy(*VESSEL_KEY, hour("ts").alias("report_hour"))
        .agg(
            F.count("ts").alias("reports"),
            F.sum("speed").alias("speed_sum"),
            count_stops(),
            *count_bands(),
        )
        .filter(col("reports") > 0)
    )
    return (
        vessel_hours.join(vessel_classes, "vessel_id")
        .groupBy("class_code", "report_hour")
        .agg(
            F.count("*").alias("vessels"),
            F.sum("reports").alias("reports"),
            (F.sum("speed_sum") / F.sum("reports")).alias("speed_mean"),
            *(F.sum(name).alias(name) for name in ("stop_count", *BAND_COUNTS)),
        )
    )


def activity_by_area(
    reports: DataFrame, vessel_classes: DataFrame, cell_size: float = AREA_SIZE
) -> DataFrame:
    """For each grid cell, count reports and distinct vessels per class, and find the class with the most vessels."""
    vessel_cells = (
        with_finite_measures(reports)
        .filter(has_position())
        .groupBy(*VESSEL_KEY, *grid_cell(cell_size))
        .count()
    )
    vessel_counts = [count_if(col("class_code") == code) for code in CLASSES]
    return (
        Lookup.of(vessel_classes, VESSEL_KEY)
        .join_onto(vessel_cells)
        .groupBy("cell_x", "cell_y")
        .agg(
            F.sum("count").alias("reports"),
            *(
                count.alias(f"vessels_{code}")
                for code, count in zip(CLASSES, vessel_counts)
            ),
            argmax_with_tolerance(vessel_counts).alias("leading_class"),
        )
    )
