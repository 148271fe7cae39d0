"""Row-level report transformations: type conversion, filtering and rescaling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    hour,
    lit,
    log,
    try_divide,
    when,
)

from wakeline.columns import COORDINATES, MEASURES, TEST, TRAIN
from wakeline.functions.numbers import finite, whole_part
from wakeline.functions.speeds import SPEED_LIMIT, is_plausible, is_stopped
from wakeline.functions.times import (
    DAYTIME_HOURS,
    DEFAULT_YEAR,
    is_daytime,
    parse_report_time,
)

KEPT = "kept"

# Exclusive y bounds of the sea area.
SEA_AREA_Y = (4_400_000, 7_000_000)

# Per-report ratios as (numerator, denominator), and the offset added to each denominator.
RATIOS = {
    "x_per_y": ("x", "y"),
    "speed_per_x": ("speed", "x"),
    "speed_per_y": ("speed", "y"),
}
RATIO_OFFSET = 0.0001


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union labelled and unlabelled reports, tagged by ``split``. Test rows get a null label."""
    tagged_test = test.withColumn("split", lit(TEST))
    return train.withColumn("split", lit(TRAIN)).unionByName(
        tagged_test, allowMissingColumns=True
    )


def with_finite_measures(
    reports: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Replace NaN and infinite measures with nulls."""
    return reports.withColumns({measure: finite(col(measure)) for measure in measures})


def with_time(reports: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Add ``ts``, the parsed ``report_time``."""
    return reports.withColumn("ts", parse_report_time("report_time", year))


def with_time_parts(points: DataFrame) -> DataFrame:
    """Add the hour and the day of the month of ``ts``."""
    return points.withColumns(
        {"report_hour": hour("ts"), "report_day": dayofmonth("ts")}
    )


def with_ratios(points: DataFrame, offset: float = RATIO_OFFSET) -> DataFrame:
    """Add the ``RATIOS`` columns, which are null where the denominator plus ``offset`` is 0."""
    return points.withColumns(
        {
            name: try_divide(col(numerator), col(denominator) + offset)
            for name, (numerator, denominator) in RATIOS.items()
        }
    )


def with_rescaled_positions(points: DataFrame) -> DataFrame:
    """Add each coordinate's natural logarithm and integer part, or null where undefined."""
    log_cols = {f"{name}_log": log(name) for name in COORDINATES}
    return points.withColumns(
        log_cols | {f"{name}_whole": whole_part(col(name)) for name in COORDINATES}
    )


def drop_speed_outliers(reports: DataFrame, limit: float = SPEED_LIMIT) -> DataFrame:
    """Filter to reports with a finite speed below the limit."""
    return reports.filter(is_plausible(col("speed"), limit))


def stopped_points(reports: DataFrame) -> DataFrame:
    """Filter to reports where the vessel is stopped."""
    return reports.filter(is_stopped(col("speed")))


def daytime_points(
    points: DataFrame, hours: tuple[int, int] = DAYTIME_HOURS
) -> DataFrame:
    """Filter to reports with a timestamp within daytime ``hours``."""
    return points.filter(is_daytime(col("ts"), hours))


def first_failed_check(checks: dict[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or ``kept`` if all pass."""
    return coalesce(
        *(
            when(~condition.eqNullSafe(True), name)
            for name, condition in checks.items()
        ),
        lit(KEPT),
    )


def with_validation_status(
    reports: DataFrame,
    speed_limit: float = SPEED_LIMIT,
    y_bounds: tuple[float, float] = SEA_AREA_Y,
) -> DataFrame:
    """Add the validation status ``verdict``: ``bad_speed``, ``out_of_range`` or ``kept``."""
    low, high = y_bounds
    in_range = (col("y") > low) & (col("y") < high)
    checks = {
        "bad_speed": is_plausible(col("speed"), speed_limit),
        "out_of_range": in_range,
    }
    return reports.withColumn("verdict", first_failed_check(checks))
