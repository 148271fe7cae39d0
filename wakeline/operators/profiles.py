"""Groups of per-track statistics. Each can be computed on its own, or together with the others in ``features``."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, count_if, expr, when

from wakeline.columns import COORDINATES, MEASURES, MOTION, VESSEL_KEY
from wakeline.functions.speeds import BAND_COUNTS, BAND_SHARES
from wakeline.functions.times import is_daytime
from wakeline.operators.lookup import Lookup
from wakeline.operators.points import RATIOS
from wakeline.operators.steps import DIFFS, with_changes
from wakeline.operators.summaries import statistics, summarise
from wakeline.operators.thinning import DENSE_POINTS
from wakeline.operators.tracks import Tracks

SPREAD_STATS = ("mode", "max", "min", "mean", "ptp", "std", "median")
SHAPE_STATS = (*SPREAD_STATS, "kurt", "skew", "mad")
SHAPE_AND_MODE_RATIOS = (
    *SHAPE_STATS,
    "max_mode",
    "min_mode",
    "mean_mode",
    "median_mode",
)

# Sentinel for the mode when a track has no values for a difference or ratio.
MISSING_MODE = -1

POSITION_PROFILE = statistics(COORDINATES, SHAPE_AND_MODE_RATIOS)
MOTION_PROFILE = statistics(
    MOTION, ("mode", "max", "mean", "ptp", "kurt", "skew", "mad")
)
QUANTILE_PROFILE = statistics(
    MEASURES, ("p01", "p05", "p25", "p75", "p95", "p99", "iqr")
)
DELTA_PROFILE = statistics(DIFFS, SPREAD_STATS, MISSING_MODE)
RATIO_PROFILE = statistics(list(RATIOS), SPREAD_STATS, MISSING_MODE)
STEP_PROFILE = statistics(["step"], SHAPE_AND_MODE_RATIOS)
IMPLIED_SPEED_PROFILE = statistics(["implied_speed"], ("max", "mean", "median"))
EXTRA_MOTION_PROFILE = statistics(MOTION, ("min", "std", "median"))

# Bounding box features, as SQL over a track's min and max coordinates. The slope treats a width of 0 as 0.001.
BOUNDING_BOX = {
    "x_max_x_min": "x_max - x_min",
    "y_max_y_min": "y_max - y_min",
    "y_max_x_min": "y_max - x_min",
    "x_max_y_min": "x_max - y_min",
    "slope": "(y_max - y_min) / IF(x_max = x_min, 0.001D, x_max - x_min)",
    "area": "(x_max - x_min) * (y_max - y_min)",
}

# SQL for the fraction of a track's reports in each speed band. The denominator includes stops.
SPEED_SHARES = {
    share: f"{count} / point_count" for share, count in zip(BAND_SHARES, BAND_COUNTS)
}

# Location features used in pairwise feature crosses.
CROSSED_FEATURES = (
    "modal_x",
    "modal_y",
    "x_per_y_min",
    "x_per_y_mode",
    "x_per_y_max",
    "x_mode",
    "y_mode",
)


def crosses(
    features: Sequence[str] = CROSSED_FEATURES, with_quotients: bool = False
) -> dict[str, str]:
    """Return SQL for each feature pair's difference, sum and product, and optionally its reverse difference and quotient."""
    formulas = {}
    for a, b in combinations(features, 2):
        formulas |= {
            f"{b}__minus__{a}": f"{b} - {a}",
            f"{a}__plus__{b}": f"{a} + {b}",
            f"{a}__times__{b}": f"{a} * {b}",
        }
        if with_quotients:
            formulas |= {
                f"{a}__minus__{b}": f"{a} - {b}",
                f"{a}__over__{b}": f"try_divide({a}, {b})",
            }
    return formulas


def with_formulas(summary: DataFrame, formulas: dict[str, str]) -> DataFrame:
    """Add a column for each SQL formula, in one projection."""
    return summary.selectExpr(
        "*", *(f"{formula} AS {name}" for name, formula in formulas.items())
    )


def count_points() -> Column:
    """Return the ``point_count`` aggregate."""
    return F.count("*").alias("point_count")


def bounding_box_aggregates() -> list[Column]:
    """Return the min and max aggregates that ``BOUNDING_BOX`` is computed from."""
    return [
        expr(f"{agg_func}({name}) AS {name}_{agg_func}")
        for name in COORDINATES
        for agg_func in ("max", "min")
    ]


def daytime_averages() -> list[Column]:
    """Return the ``day_speed_mean`` and ``day_heading_mean`` aggregates."""
    return [
        avg(when(is_daytime(col("ts")), col(name))).alias(f"day_{name}_mean")
        for name in MOTION
    ]


def absolute_averages() -> list[Column]:
    """Return the ``<measure>_abs_mean`` aggregates."""
    return [avg(F.abs(measure)).alias(f"{measure}_abs_mean") for measure in MEASURES]


def interval_profile(tracks: Tracks) -> DataFrame:
    """Count each track's positive, negative and zero time intervals, and compute their median and max absolute length."""
    seconds = col("seconds")
    gaps = (
        with_changes(tracks)
        .select(*tracks.keys, "seconds", "abs(seconds) AS gap")
        .with_long_staged()
    )
    directions = {
        "rising": seconds > 0,
        "falling": seconds < 0,
        "same_time": seconds == 0,
    }
    counts = [count_if(condition).alias(name) for name, condition in directions.items()]
    summary = summarise(gaps, statistics(["gap"], ("median", "max")), counts)
    return summary.selectExpr(
        *tracks.keys,
        *directions,
        "gap_median AS median_seconds",
        "gap_max AS max_seconds",
    )


def trimmed_statistics(
    tracks: Tracks, measures: Sequence[str] = MEASURES, trim: int = 5
) -> DataFrame:
    """Return one row of statistics per track and measure, excluding the ``trim`` lowest and highest values."""
    summary = summarise(
        tracks, statistics(measures, ("points", *SHAPE_STATS)), trim=trim
    )

    def measure_stats_sql(measure: str) -> str:
        fields = ", ".join(
            f"{measure}_{kind} AS trimmed_{kind}" for kind in SHAPE_STATS
        )
        return f"struct('{measure}' AS measure, {measure}_points AS points, {fields})"

    return summary.selectExpr(
        *tracks.keys, f"inline(array({', '.join(map(measure_stats_sql, measures))}))"
    )


def with_median_offsets(
    points: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Add ``<measure>_centered``: the value minus the exact median for its vessel."""
    medians = statistics(measures, ["median"])
    joined = Lookup.of(summarise(Tracks.of(points), medians), VESSEL_KEY).join_onto(
        points
    )
    offsets = {
        f"{median.measure}_centered": col(median.measure) - col(median.name)
        for median in medians
    }
    return joined.withColumns(offsets).drop(*(median.name for median in medians))


def with_vessel_stats(
    points: DataFrame, dense_threshold: int = DENSE_POINTS
) -> DataFrame:
    """Join each vessel's counts and daytime means onto its reports, and flag reports from dense tracks."""
    distinct_positions = count_distinct(*COORDINATES).alias("distinct_positions")
    stats = points.groupBy(*VESSEL_KEY).agg(
        count_points(), distinct_positions, *daytime_averages()
    )
    return Lookup.of(
        stats.withColumn("is_dense", col("point_count") > dense_threshold), VESSEL_KEY
    ).join_onto(points)
