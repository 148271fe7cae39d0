"""DuckDB SQL equivalents of the ``cleaning`` jobs."""

from wakeline.plans.inputs_sql import (
    TRACK_WINDOW,
    MEASURES,
    POINTS,
    TRAIN_POINTS,
    expand_template,
    with_deltas,
)


def _five_point_window(first: int) -> str:
    """Build a SQL list of five consecutive values of measure ``@`` from row offset ``first``, zero-padded at edges."""
    shifts = (
        f"lead(@, {n}, 0)" if n >= 0 else f"lag(@, {-n}, 0)"
        for n in range(first, first + 5)
    )
    return f"[{', '.join(f'{shift} OVER ({TRACK_WINDOW})' for shift in shifts)}]"


def _weighted_sum(first: int, weights: str) -> str:
    return f"CASE WHEN list_count({_five_point_window(first)}) = 5 THEN list_dot_product({_five_point_window(first)}, [{weights}]::DOUBLE[]) END"


def _with_row_numbers(points: str) -> str:
    return f"""(
        SELECT *, row_number() OVER ({TRACK_WINDOW}) - 1 AS pos, count(*) OVER (PARTITION BY split, vessel_id) AS track_points
        FROM {points}
    )"""


RUNNING_MEDIAN = f"CASE WHEN list_count({_five_point_window(-2)}) = 5 THEN list_sort({_five_point_window(-2)})[3] END"
_KERNEL = _weighted_sum(-2, "0.1, 0.2, 0.4, 0.2, 0.1")
_CUBIC = f"""CASE WHEN track_points < 5 THEN @
    WHEN pos = 0 THEN {_weighted_sum(0, "69, 4, -6, 4, -1")} / 70
    WHEN pos = 1 THEN {_weighted_sum(-1, "4, 54, 24, -16, 4")} / 70
    WHEN pos = track_points - 2 THEN {_weighted_sum(-3, "4, -16, 24, 54, 4")} / 70
    WHEN pos = track_points - 1 THEN {_weighted_sum(-4, "-1, 4, -6, 4, 69")} / 70
    ELSE {_weighted_sum(-2, "-6, 24, 34, 24, -6")} / 70 END"""

_THINNING_FILTER = "(track_points <= 1000 OR pos % 5 != 0 OR pos = track_points - 1)"

SMOOTH_MEDIAN = f"SELECT seq, vessel_id, {expand_template(RUNNING_MEDIAN + ' AS @')} FROM {TRAIN_POINTS}"
SMOOTH_KERNEL = (
    f"SELECT seq, vessel_id, {expand_template(_KERNEL + ' AS @')} FROM {TRAIN_POINTS}"
)
SMOOTH_CUBIC = f"SELECT seq, vessel_id, {expand_template(_CUBIC + ' AS @')} FROM {_with_row_numbers(TRAIN_POINTS)}"

COMPARE_SMOOTHERS = f"""
    WITH smoothed AS (
        SELECT 'median' AS method, * FROM ({SMOOTH_MEDIAN})
        UNION ALL SELECT 'cubic', * FROM ({SMOOTH_CUBIC}) UNION ALL SELECT 'kernel', * FROM ({SMOOTH_KERNEL})
    ), changes AS (
        SELECT method, unnest({list(MEASURES)}) AS measure, pos < 2 OR pos >= track_points - 2 AS at_edge,
            unnest([{expand_template("abs(smoothed.@ - original.@)")}]) AS change
        FROM smoothed JOIN {_with_row_numbers(TRAIN_POINTS)} original USING (seq)
    )
    SELECT method, measure, at_edge, count(*) AS points, avg(change) AS mean_change, max(change) AS max_change
    FROM changes WHERE isfinite(change) GROUP BY ALL
"""

THIN_DENSE_TRACKS = f"SELECT seq, vessel_id, pos, track_points FROM {_with_row_numbers(TRAIN_POINTS)} WHERE {_THINNING_FILTER}"

THIN_UNTIL_LIMIT = """
    WITH RECURSIVE thinned AS (
        SELECT vessel_id, list(seq ORDER BY seq) AS seqs, 0 AS passes FROM train_reports GROUP BY vessel_id
        UNION ALL
        SELECT vessel_id, list_filter(seqs, lambda seq, place: place % 5 != 1 OR place = length), passes + 1
        FROM (SELECT *, len(seqs) AS length FROM thinned) WHERE length > 1000
    )
    SELECT unnest(seqs) AS seq, vessel_id, unnest(range(len(seqs))) AS pos, passes FROM thinned WHERE len(seqs) <= 1000
"""

THIN_TO_TEN_MINUTES = f"""
    SELECT vessel_id, slot_start, count(*) OVER (PARTITION BY vessel_id, slot_start) AS reports,
        seq, ts, x, y, speed, heading
    FROM (SELECT *, time_bucket(INTERVAL 10 MINUTE, ts) AS slot_start FROM {TRAIN_POINTS} WHERE ts IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY vessel_id, slot_start ORDER BY ts, seq) = 1
"""


def with_steps(points: str) -> str:
    """Build a subquery that adds deltas, sets speed to 0 for stationary points and recomputes ``speed_diff``."""
    return f"""(
        SELECT * REPLACE (speed - lag(speed) OVER ({TRACK_WINDOW}) AS speed_diff)
        FROM (SELECT * REPLACE (CASE WHEN step = 0 THEN 0 ELSE speed END AS speed) FROM {with_deltas(points)})
    )"""


POINT_STEPS = f"""
    SELECT seq, vessel_id, x_diff, y_diff, heading_diff, seconds, step, speed, speed_diff, implied_speed
    FROM {with_steps(TRAIN_POINTS)}
"""

HOURLY_CHANGE_RATES = f"""
    SELECT seq, vessel_id, {expand_template("abs(3600 * @_diff / nullif(seconds, 0)) AS @_rate")} FROM {with_deltas(TRAIN_POINTS)}
"""


def cleaned(points: str) -> str:
    """Build a subquery that cleans the points and adds each track's first label as ``opening_label``."""
    return with_steps(f"""(
        SELECT * FROM (
            SELECT * REPLACE ({expand_template(RUNNING_MEDIAN + " AS @")}), first_value(label) OVER ({TRACK_WINDOW}) AS opening_label
            FROM {_with_row_numbers(f"(SELECT * FROM {points} WHERE speed < 13)")}
        ) WHERE {_THINNING_FILTER}
    )""")


CLEAN_TRACKS = f"""
    SELECT split, seq, vessel_id, ts, x, y, speed, heading, step, implied_speed, label FROM {cleaned(POINTS)}
"""
