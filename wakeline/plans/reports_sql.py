"""DuckDB SQL equivalents of the jobs in ``reports``."""

from wakeline.plans.inputs_sql import (
    CLASS_CODE,
    IS_DAYTIME,
    HAS_POSITION,
    POINTS,
    RATIO_COLUMNS,
    TRAIN_POINTS,
    expand_template,
)

STACK_REPORT_TABLES = f"""
    SELECT split, seq, vessel_id, x, y, speed, heading, ts, hour(ts)::INT AS report_hour, day(ts)::INT AS report_day,
        label, {CLASS_CODE} AS class_code
    FROM {POINTS}
"""

TRACK_QUALITY_REPORT = f"""
    SELECT split, vessel_id, count(*) AS reports, count(*) FILTER (x IS NULL OR y IS NULL) AS no_position,
        count(*) FILTER (speed IS NULL) AS no_speed, count(*) FILTER (speed >= 13) AS too_fast,
        count(*) FILTER (ts IS NULL) AS no_time,
        count(*) - count(DISTINCT (vessel_id, x, y, speed, heading, report_time)) AS repeats,
        vessel_id IN (SELECT vessel_id FROM train_reports INTERSECT SELECT vessel_id FROM test_reports) AS in_both
    FROM {POINTS} GROUP BY split, vessel_id
"""

FILTER_OUTLIER_REPORTS = f"""
    SELECT seq, vessel_id, CASE WHEN speed IS NULL OR speed >= 13 THEN 'bad_speed'
        WHEN y IS NULL OR y <= 4400000 OR y >= 7000000 THEN 'out_of_range' ELSE 'kept' END AS verdict
    FROM {TRAIN_POINTS}
"""

VESSEL_LABELS = f"""
    SELECT vessel_id, label, {CLASS_CODE} AS class_code, count(DISTINCT reported) AS distinct_labels,
        count(*) FILTER (reported IS DISTINCT FROM label) AS other_reports
    FROM (
        SELECT vessel_id, r.label AS reported, first_value(r.label) OVER (PARTITION BY vessel_id ORDER BY seq) AS label
        FROM train_reports r
    ) GROUP BY vessel_id, label
"""

RESCALE_POSITIONS = f"""
    SELECT seq, vessel_id, {expand_template("CASE WHEN @ > 0 THEN ln(@) END AS @_log", ("x", "y"))},
        {expand_template("try_cast(trunc(@) AS BIGINT) AS @_whole", ("x", "y"))}
    FROM {TRAIN_POINTS}
"""

REPORT_RATIOS = f"""
    SELECT seq, vessel_id, {RATIO_COLUMNS},
        CASE WHEN speed > 0 AND speed <= 15 THEN len(list_filter([1, 2, 6, 8], lambda edge: edge < speed))::INT
            END AS speed_band
    FROM {TRAIN_POINTS}
"""

STOPPED_REPORTS = f"SELECT seq, vessel_id, ts, x, y FROM {TRAIN_POINTS} WHERE speed = 0"

DAYTIME_REPORTS = f"SELECT seq, vessel_id, ts, x, y, speed, heading FROM {TRAIN_POINTS} WHERE {IS_DAYTIME}"

DENSE_TRACK_REPORTS = f"""
    SELECT seq, vessel_id, ts, x, y, speed, heading FROM {TRAIN_POINTS}
    QUALIFY count(*) OVER (PARTITION BY vessel_id) > 1000
"""

FIRST_REPORT_PER_POSITION = f"""
    SELECT vessel_id, x, y, seq, speed, heading, report_time, count(*) OVER place AS reports
    FROM {TRAIN_POINTS} WHERE {HAS_POSITION}
    WINDOW place AS (PARTITION BY vessel_id, x, y) QUALIFY seq = min(seq) OVER place
"""

# DuckDB formats doubles from 1e-4 up to 1e16 without scientific notation, which covers any coordinate in metres.
POSITION_CODES = f"""
    SELECT seq, vessel_id, (x + 0)::VARCHAR || '_' || (y + 0)::VARCHAR AS position_key,
        dense_rank() OVER (ORDER BY position_key) - 1 AS position_code
    FROM {TRAIN_POINTS} WHERE {HAS_POSITION}
"""

CENTER_ON_MEDIAN = f"""
    SELECT seq, vessel_id, {expand_template("@ - @_median AS @_centered")}
    FROM {TRAIN_POINTS}
    JOIN (SELECT vessel_id, {expand_template("median(@) AS @_median")} FROM {TRAIN_POINTS} GROUP BY vessel_id) USING (vessel_id)
"""

REPORTS_WITH_VESSEL_STATS = f"""
    SELECT seq, stats.* FROM train_reports JOIN (
        SELECT vessel_id, count(*) AS point_count, count(*) > 1000 AS is_dense,
            count(DISTINCT (x, y)) FILTER ({HAS_POSITION}) AS distinct_positions,
            avg(speed) FILTER ({IS_DAYTIME}) AS day_speed_mean, avg(heading) FILTER ({IS_DAYTIME}) AS day_heading_mean
        FROM {TRAIN_POINTS} GROUP BY vessel_id
    ) stats USING (vessel_id)
"""
