"""DuckDB SQL equivalents of the ``fleet`` jobs that produce exact results."""

from wakeline.plans.inputs_sql import (
    HAS_POSITION,
    SPEED_BANDS,
    TRAIN_POINTS,
    expand_template,
)
from wakeline.plans.reports_sql import VESSEL_LABELS

_LABELLED_POINTS = f"""
    {TRAIN_POINTS}
    JOIN (SELECT vessel_id, class_code FROM ({VESSEL_LABELS}) WHERE class_code IS NOT NULL) USING (vessel_id)
"""

GEAR_ACTIVITY_BY_HOUR = f"""
    SELECT class_code, hour(ts)::INT AS report_hour, count(DISTINCT vessel_id) AS vessels, count(*) AS reports,
        avg(speed) AS speed_mean, count(*) FILTER (speed = 0) AS stop_count, {SPEED_BANDS}
    FROM {_LABELLED_POINTS} WHERE ts IS NOT NULL AND speed < 13 GROUP BY class_code, report_hour
"""

GEAR_BY_AREA = f"""
    SELECT *,
        list_position([vessels_0, vessels_1, vessels_2], greatest(vessels_0, vessels_1, vessels_2)) - 1 AS leading_class
    FROM (
        SELECT floor(x / 10000)::BIGINT AS cell_x, floor(y / 10000)::BIGINT AS cell_y, count(*) AS reports,
            {expand_template("count(DISTINCT vessel_id) FILTER (class_code = @) AS vessels_@", tuple("012"))}
        FROM {_LABELLED_POINTS} WHERE {HAS_POSITION} GROUP BY cell_x, cell_y
    )
"""

# A connected component's ID is its smallest cell, so traversal starts only from cells with no smaller neighbour.
STOP_AREA_CLUSTERS = f"""
    WITH RECURSIVE stops AS MATERIALIZED (
        SELECT vessel_id, [floor(x / 1000)::BIGINT, floor(y / 1000)::BIGINT] AS cell
        FROM {TRAIN_POINTS} WHERE speed = 0 AND {HAS_POSITION}
    ), touching AS MATERIALIZED (
        SELECT * FROM (
            SELECT cell, [cell[1] + dx, cell[2] + dy] AS neighbour
            FROM (SELECT DISTINCT cell FROM stops), range(-1, 2) xs(dx), range(-1, 2) ys(dy)
        ) WHERE neighbour IN (SELECT cell FROM stops)
    ), reached AS (
        SELECT cell AS origin, cell FROM touching GROUP BY cell HAVING cell = min(neighbour)
        UNION
        SELECT origin, neighbour FROM reached JOIN touching USING (cell) WHERE neighbour > origin
    )
    SELECT area[1] AS cell_x, area[2] AS cell_y, count(DISTINCT cell) AS cells, count(*) AS stop_count,
        count(DISTINCT vessel_id) AS vessels
    FROM stops JOIN (SELECT cell, min(origin) AS area FROM reached GROUP BY cell) USING (cell) GROUP BY area
"""
