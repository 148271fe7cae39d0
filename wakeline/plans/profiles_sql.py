"""DuckDB SQL equivalents of the ``profiles`` jobs, with query builders for each group of per-track statistics."""

from itertools import combinations

from wakeline.plans.cleaning_sql import cleaned
from wakeline.plans.inputs_sql import (
    IS_DAYTIME,
    HAS_POSITION,
    MEASURES,
    RATIO_COLUMNS,
    SPEED_BANDS,
    TRAIN_POINTS,
    expand_template,
    with_deltas,
)
from wakeline.plans.reports_sql import POSITION_CODES

# Aggregates over a track's values ``v``. ``uses`` is the value's frequency, ``shifted`` is the value minus the
# median (for numerically stable moments on large coordinates), and ``centre`` is the mean of ``shifted``.
_STATISTICS = {
    "points": "count(v)",
    "mode": "first(v ORDER BY uses DESC, v)",
    "max": "max(v)",
    "min": "min(v)",
    "mean": "favg(v)",
    "ptp": "max(v) - min(v)",
    "std": "stddev_samp(shifted)",
    "median": "median(v)",
    "kurt": "CASE WHEN count(v) < 4 THEN NULL WHEN min(v) = max(v) THEN 0 ELSE kurtosis(scaled) END",
    "skew": "CASE WHEN count(v) < 3 THEN NULL WHEN min(v) = max(v) THEN 0 ELSE skewness(scaled) END",
    "mad": "avg(abs(shifted - centre))",
    "iqr": "quantile_cont(v, 0.75) - quantile_cont(v, 0.25)",
    **{
        f"p{percentile:02d}": f"quantile_cont(v, {percentile / 100})"
        for percentile in (1, 5, 25, 75, 95, 99)
    },
}
_STATISTICS |= {
    f"{stat}_mode": f"{_STATISTICS[stat]} / nullif({_STATISTICS['mode']}, 0)"
    for stat in ("max", "min", "mean", "median")
}

BASIC_STATS = tuple("mode max min mean ptp std median".split())
EXTENDED_STATS = (*BASIC_STATS, "kurt", "skew", "mad")
FULL_STATS = (*EXTENDED_STATS, "max_mode", "min_mode", "mean_mode", "median_mode")
MOTION_STATS = tuple("mode max mean ptp kurt skew mad".split())
QUANTILE_STATS = tuple("p01 p05 p25 p75 p95 p99 iqr".split())
DIFFS = ("x_diff", "y_diff", "speed_diff", "heading_diff")
RATIOS = ("x_per_y", "speed_per_x", "speed_per_y")
CROSS_FEATURE_PAIRS = tuple(
    combinations(
        "modal_x modal_y x_per_y_min x_per_y_mode x_per_y_max x_mode y_mode".split(), 2
    )
)


def join_summaries(*summaries: str) -> str:
    """Join summaries that each have one row per track."""
    first, *others = summaries
    return f"(SELECT * FROM {first} {' '.join(f'JOIN {other} USING (split, vessel_id)' for other in others)})"


def aggregate_stats(
    points: str,
    measures: tuple[str, ...],
    stats: tuple[str, ...],
    missing_mode: str = "NULL",
) -> str:
    """Build a subquery that computes the given statistics for each measure per track."""
    agg_exprs = _STATISTICS | {
        "mode": f"coalesce({_STATISTICS['mode']}, {missing_mode})"
    }
    template = f"""(
        SELECT split, vessel_id, {", ".join(f"{agg_exprs[stat]} AS @_{stat}" for stat in stats)}
        FROM (
            SELECT *, avg(shifted) OVER track AS centre,
                (shifted - centre) / nullif(max(abs(shifted)) OVER track, 0) AS scaled
            FROM (
                SELECT split, vessel_id, @ AS v, @ - middle AS shifted,
                    count(@) OVER (PARTITION BY split, vessel_id, @) AS uses
                FROM {points} JOIN (SELECT split, vessel_id, median(@) AS middle FROM {points} GROUP BY ALL)
                USING (split, vessel_id)
            ) WINDOW track AS (PARTITION BY split, vessel_id)
        ) GROUP BY split, vessel_id
    )"""
    return join_summaries(*(template.replace("@", measure) for measure in measures))


def ratios(points: str) -> str:
    """Build a subquery that computes seven statistics for each of the three ratios per track."""
    return aggregate_stats(
        f"(SELECT *, {RATIO_COLUMNS} FROM {points})",
        RATIOS,
        BASIC_STATS,
        missing_mode="-1",
    )


def aggregate_totals(points: str) -> str:
    """Build a subquery that computes each track's bounding box, counts, daytime means and speed bands."""
    return f"""(
        SELECT split, vessel_id, max(x) - min(x) AS x_max_x_min, max(y) - min(y) AS y_max_y_min,
            max(y) - min(x) AS y_max_x_min, max(x) - min(y) AS x_max_y_min,
            y_max_y_min / CASE x_max_x_min WHEN 0 THEN 1e-3 ELSE x_max_x_min END AS slope,
            x_max_x_min * y_max_y_min AS area, count(*) AS point_count, count(*) FILTER (speed = 0) AS stop_count,
            count(DISTINCT (x, y)) FILTER ({HAS_POSITION}) AS distinct_positions,
            count(DISTINCT (x, y)) FILTER ({HAS_POSITION} AND speed = 0) AS distinct_stops,
            count(*) FILTER ({IS_DAYTIME}) AS day_points, avg(speed) FILTER ({IS_DAYTIME}) AS day_speed_mean,
            avg(heading) FILTER ({IS_DAYTIME}) AS day_heading_mean,
            {SPEED_BANDS}, {expand_template("speed_bin@ / point_count AS speed_binr@", tuple("12345"))}
        FROM {points} GROUP BY split, vessel_id
    )"""


def aggregate_modal_position(points: str) -> str:
    """Build a subquery that returns each track's most frequent position and its count."""
    return f"""(
        SELECT split, vessel_id, CASE WHEN uses > 0 THEN x END AS modal_x, CASE WHEN uses > 0 THEN y END AS modal_y,
            uses AS modal_count
        FROM (SELECT split, vessel_id, x, y, count(x + y) AS uses FROM {points} GROUP BY ALL)
        QUALIFY row_number() OVER (PARTITION BY split, vessel_id ORDER BY uses DESC, x, y) = 1
    )"""


def _build_vessel_query(
    summary: str, columns: str = "* EXCLUDE (split)", points: str = TRAIN_POINTS
) -> str:
    return f"WITH points AS MATERIALIZED {points} SELECT {columns} FROM {summary}"


_POINTS_WITH_DELTAS = with_deltas(TRAIN_POINTS)

POSITION_PROFILE = _build_vessel_query(
    aggregate_stats("points", ("x", "y"), FULL_STATS)
)
MOTION_PROFILE = _build_vessel_query(
    aggregate_stats("points", ("speed", "heading"), MOTION_STATS)
)
QUANTILE_PROFILE = _build_vessel_query(
    aggregate_stats("points", MEASURES, QUANTILE_STATS)
)
RATIO_PROFILE = _build_vessel_query(ratios("points"))
MODAL_POSITION = _build_vessel_query(aggregate_modal_position("points"))
DELTA_PROFILE = _build_vessel_query(
    aggregate_stats("points", DIFFS, BASIC_STATS, missing_mode="-1"),
    points=_POINTS_WITH_DELTAS,
)
STEP_LENGTH_PROFILE = _build_vessel_query(
    aggregate_stats("points", ("step",), FULL_STATS), points=_POINTS_WITH_DELTAS
)
IMPLIED_SPEED_PROFILE = _build_vessel_query(
    aggregate_stats("points", ("implied_speed",), ("max", "mean", "median")),
    points=_POINTS_WITH_DELTAS,
)
BOUNDING_BOX = _build_vessel_query(
    aggregate_totals("points"), "vessel_id, COLUMNS('_max_._min'), slope, area"
)
STOP_PROFILE = _build_vessel_query(
    aggregate_totals("points"),
    "vessel_id, point_count, stop_count, distinct_positions, distinct_stops",
)
DAYTIME_MEANS = _build_vessel_query(
    aggregate_totals("points"),
    "vessel_id, day_points, day_speed_mean, day_heading_mean",
)
SPEED_BIN_PROFILE = _build_vessel_query(
    aggregate_totals("points"), "vessel_id, COLUMNS('speed_bin')"
)

DWELL_SUMMARY = _build_vessel_query(
    join_summaries(
        aggregate_totals("points"),
        aggregate_modal_position("points"),
        aggregate_stats("points", ("implied_speed",), ("max",)),
    ),
    "vessel_id, point_count, stop_count, modal_x, modal_y, modal_count, implied_speed_max",
    points=cleaned(TRAIN_POINTS),
)

REPORT_INTERVAL_PROFILE = f"""
    SELECT vessel_id, count(*) FILTER (seconds > 0) AS rising, count(*) FILTER (seconds < 0) AS falling,
        count(*) FILTER (seconds = 0) AS same_time,
        median(abs(seconds)) AS median_seconds, max(abs(seconds)) AS max_seconds
    FROM {_POINTS_WITH_DELTAS} GROUP BY vessel_id
"""

# Put the measure name in the ``split`` column so each (vessel, measure) pair is aggregated as a separate track.
TRIMMED_PROFILE = _build_vessel_query(
    aggregate_stats("points", ("trimmed",), ("points", *EXTENDED_STATS)),
    f"vessel_id, split AS measure, trimmed_points AS points, {expand_template('trimmed_@', EXTENDED_STATS)}",
    points=f"""(
        SELECT measure AS split, vessel_id,
            CASE WHEN row_number() OVER (PARTITION BY vessel_id, measure ORDER BY v NULLS LAST)
            BETWEEN 6 AND count(v) OVER (PARTITION BY vessel_id, measure) - 5 THEN v END AS trimmed
        FROM (SELECT vessel_id, unnest({list(MEASURES)}) AS measure, unnest([{expand_template("@")}]) AS v FROM {TRAIN_POINTS})
    )""",
)

_CROSS_FEATURE_COLUMNS = ", ".join(
    f"{b} - {a} AS {b}__minus__{a}, {a} + {b} AS {a}__plus__{b}, {a} * {b} AS {a}__times__{b},"
    f" {a} - {b} AS {a}__minus__{b}, {a} / nullif({b}, 0) AS {a}__over__{b}"
    for a, b in CROSS_FEATURE_PAIRS
)

CROSS_FEATURES = _build_vessel_query(
    f"""(
        SELECT vessel_id, {_CROSS_FEATURE_COLUMNS}
        FROM {join_summaries(aggregate_modal_position("points"), ratios("points"), aggregate_stats("points", ("x", "y"), ("mode",)))}
    ) UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (COLUMNS('__')))""",
    "*",
)

EXTRA_FEATURES = f"""
    SELECT summary.* EXCLUDE (seq), day(ts)::INT AS first_day, position_code AS first_position_code
    FROM (
        SELECT vessel_id, min(seq) AS seq, {expand_template("avg(abs(@)) AS @_abs_mean")},
            {expand_template("min(@) AS @_min, stddev_samp(@) AS @_std, median(@) AS @_median", ("speed", "heading"))}
        FROM {TRAIN_POINTS} GROUP BY vessel_id
    ) summary JOIN {TRAIN_POINTS} USING (seq) LEFT JOIN ({POSITION_CODES}) USING (seq)
"""

VOYAGE_PROFILE = f"""
    WITH timed AS (
        SELECT * REPLACE (row_number() OVER (ORDER BY ts, seq) AS seq)
        FROM {TRAIN_POINTS} WHERE ts IS NOT NULL AND speed < 13
    ), numbered AS (
        SELECT *, 1 + (sum(IF(seconds > 21600, 1, 0)) OVER so_far)::BIGINT AS voyage_no
        FROM {with_deltas("timed")} WINDOW so_far AS (PARTITION BY vessel_id ORDER BY seq ROWS UNBOUNDED PRECEDING)
    )
    SELECT vessel_id, voyage_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS point_count,
        count(*) FILTER (speed = 0) AS stop_count, avg(speed) AS speed_mean,
        coalesce(sum(step) FILTER (seconds <= 21600), 0) AS distance
    FROM numbered GROUP BY vessel_id, voyage_no
"""
