"""DuckDB SQL fragments shared by the other ``*_sql`` modules. They favour readability over performance."""

MEASURES = ("x", "y", "speed", "heading")
TRACK_WINDOW = "PARTITION BY split, vessel_id ORDER BY seq"
CLASS_CODE = "CASE label WHEN '拖网' THEN 0 WHEN '围网' THEN 1 WHEN '刺网' THEN 2 END"
HAS_POSITION = "x IS NOT NULL AND y IS NOT NULL"
IS_DAYTIME = "hour(ts) BETWEEN 5 AND 19"

RATIO_COLUMNS = """
    x / nullif(y + 1e-4, 0) AS x_per_y,
    speed / nullif(x + 1e-4, 0) AS speed_per_x, speed / nullif(y + 1e-4, 0) AS speed_per_y
"""

SPEED_BANDS = """
    count(*) FILTER (speed > 0 AND speed <= 1) AS speed_bin1, count(*) FILTER (speed > 1 AND speed <= 2) AS speed_bin2,
    count(*) FILTER (speed > 2 AND speed <= 6) AS speed_bin3, count(*) FILTER (speed > 6 AND speed <= 8) AS speed_bin4,
    count(*) FILTER (speed > 8 AND speed <= 15) AS speed_bin5
"""


def expand_template(template: str, names: tuple[str, ...] = MEASURES) -> str:
    """Substitute each name for ``@`` in the template and join the results with commas."""
    return ", ".join(template.replace("@", name) for name in names)


FINITE_MEASURES = expand_template("CASE WHEN isfinite(@) THEN @ END AS @")

POINTS = f"""(
    SELECT split, seq, vessel_id, {FINITE_MEASURES}, report_time, label,
        CASE WHEN regexp_full_match(report_time, '[0-9]{{4}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN try_strptime('2000 ' || report_time, '%Y %m%d %H:%M:%S') END AS ts
    FROM (SELECT 'train' AS split, * FROM train_reports UNION ALL BY NAME SELECT 'test' AS split, * FROM test_reports)
)"""

TRAIN_POINTS = f"(SELECT * FROM {POINTS} WHERE split = 'train')"


def with_deltas(points: str) -> str:
    """Build a subquery that adds deltas from the previous row, step length and implied speed."""
    return f"""(
        SELECT *, sqrt(x_diff * x_diff + y_diff * y_diff) AS step,
            abs(3600 * step / nullif(seconds, 0)) AS implied_speed
        FROM (
            SELECT *, {expand_template("@ - lag(@) OVER track AS @_diff")}, epoch(ts - lag(ts) OVER track) AS seconds
            FROM {points} WINDOW track AS ({TRACK_WINDOW})
        )
    )"""
