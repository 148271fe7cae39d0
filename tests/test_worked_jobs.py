"""Test jobs against hand-calculated results, using a small synthetic dataset of boundary cases."""

import math
from datetime import datetime

import pytest

from tests.odd_tables import write_tables
from tests.support import INF, NAN
from wakeline.cli import TABLE_JOBS

TRAWL = "拖网"
SEINE = "围网"
GILLNET = "刺网"

TRAIN_ROWS = [
    (1, 1, 0.0, 0.0, 0.0, 350.0, "0229 04:59:59", TRAWL),
    (2, 1, 3.0, 4.0, 2.0, 10.0, "0229 05:00:00", SEINE),
    (3, 1, 3.0, 4.0, 2.0, 10.0, "0229 05:00:00", None),
    (4, 1, -0.0, 0.0, 8.0, NAN, "0229 11:00:00", TRAWL),
    (5, 1, INF, 1.0, 13.0, 40.0, "0229 10:30:00", TRAWL),
    (6, 1, -6.0, 8.0, 0.0, 60.0, "0229 17:00:01", TRAWL),
    (7, 2, 9999.0, 0.0, 1.0, 90.0, "0301 19:59:59", GILLNET),
    (8, 2, 10000.0, 0.0, None, 70.0, "0301 20:00:00", GILLNET),
    (9, 3, None, 5.0, 0.0, None, "0230 12:00:00", f"{TRAWL} "),
]

SCORE_ROWS = [
    *[(1, "forest", 0, [0.5, 0.5, 0.0])] * 2,
    (1, "forest", 1, [0.0, 0.25, 0.75]),
    (1, "forest", 2, [NAN, 1.0, 1.0]),
    (1, "ovr_boost", 0, [0.25, 1.0, 0.5]),
    (1, "shallow_boost", 0, [0.0, 0.0, 1.0]),
    (1, "deep_boost", 0, [0.0, 0.25, 0.75]),
    (2, "forest", 0, [1.0, 0.0, 0.0]),
    (2, "ovr_boost", 0, [0.5, 0.5]),
]


def at(day, *time_parts):
    return datetime(2000, *{29: (2, 29), 1: (3, 1)}[day], *time_parts)


# Maps each job name to a SQL filter on its output and the expected rows.
WORKED_EXAMPLES = {
    "stack_report_tables": (
        "seq IN (1, 9)",
        [
            ("test", 1, 2, None, 1.0, 1.0, 1.0, None, None, None, None, None),
            ("train", 1, 1, 0, 0, 0, 350, at(29, 4, 59, 59), 4, 29, TRAWL, 0),
            ("train", 9, 3, None, 5, 0, None, None, None, None, f"{TRAWL} ", None),
        ],
    ),
    "track_quality_report": (
        "split = 'train'",
        [
            ("train", 1, 6, 1, 0, 1, 0, 1, False),
            ("train", 2, 2, 0, 1, 0, 0, 0, True),
            ("train", 3, 1, 1, 0, 0, 1, 0, False),
        ],
    ),
    "stopped_reports": (
        "true",
        [
            (1, 1, at(29, 4, 59, 59), 0, 0),
            (6, 1, at(29, 17, 0, 1), -6, 8),
            (9, 3, None, None, 5),
        ],
    ),
    "daytime_reports": (
        "seq NOT BETWEEN 3 AND 6",
        [(2, 1, at(29, 5), 3, 4, 2, 10), (7, 2, at(1, 19, 59, 59), 9999, 0, 1, 90)],
    ),
    "report_ratios": (
        "seq IN (1, 2, 5)",
        [
            (1, 1, 0, 0, 0, None),
            (2, 1, 3 / 4.0001, 2 / 3.0001, 2 / 4.0001, 1),
            (5, 1, None, None, 13 / 1.0001, 4),
        ],
    ),
    "first_report_per_position": (
        "vessel_id != 2",
        [
            (1, -6, 8, 6, 0, 60, "0229 17:00:01", 1),
            (1, 0, 0, 1, 0, 350, "0229 04:59:59", 2),
            (1, 3, 4, 2, 2, 10, "0229 05:00:00", 2),
        ],
    ),
    "center_on_median": (
        "seq IN (5, 8)",
        [(5, 1, None, -1.5, 11, 0), (8, 2, 0.5, 0, None, -10)],
    ),
    "reports_with_vessel_stats": (
        "seq IN (1, 8, 9)",
        [
            (1, 1, 6, False, 3, 5, 30),
            (8, 2, 2, False, 2, 1, 90),
            (9, 3, 1, False, 0, None, None),
        ],
    ),
    "thin_to_ten_minutes": (
        "seq NOT BETWEEN 4 AND 8",
        [
            (1, at(29, 4, 50), 1, 1, at(29, 4, 59, 59), 0, 0, 0, 350),
            (1, at(29, 5), 2, 2, at(29, 5), 3, 4, 2, 10),
        ],
    ),
    "hourly_change_rates": (
        "seq IN (2, 3, 5, 7)",
        [
            (2, 1, 10_800, 14_400, 7200, 340 * 3600),
            (3, 1, None, None, None, None),
            (5, 1, None, 2, 10, None),
            (7, 2, None, None, None, None),
        ],
    ),
    "report_interval_profile": (
        "true",
        [(1, 3, 1, 1, 1800, 23_401), (2, 1, 0, 0, 1, 1), (3, 0, 0, 0, None, None)],
    ),
    "voyage_profile": (
        "vessel_id != 2",
        [
            (1, 1, at(29, 4, 59, 59), at(29, 11), 4, 1, 3, 10),
            (1, 2, at(29, 17, 0, 1), at(29, 17, 0, 1), 1, 1, 0, 0),
        ],
    ),
    # Speeds 2 and 8 have the windows [0, 2, 2, 8, 13] and [2, 2, 8, 13, 0], whose fourth differences are -15 and -10.
    "compare_smoothers": (
        "NOT at_edge AND measure != 'y'",
        [
            ("cubic", "speed", False, 2, 75 / 70, 90 / 70),
            ("kernel", "speed", False, 2, 1.85, 2.1),
            ("median", "speed", False, 2, 3, 6),
        ],
    ),
    "cross_features": (
        "vessel_id = 2 AND feature LIKE 'modal%modal%'",
        [
            (2, "modal_x__minus__modal_y", 9999),
            (2, "modal_x__over__modal_y", None),
            (2, "modal_x__plus__modal_y", 9999),
            (2, "modal_x__times__modal_y", 0),
            (2, "modal_y__minus__modal_x", -9999),
        ],
    ),
    "gear_activity_by_hour": (
        "report_hour != 17",
        [
            (0, 4, 1, 1, 0, 1, 0, 0, 0, 0, 0),
            (0, 5, 1, 2, 2, 0, 0, 2, 0, 0, 0),
            (0, 11, 1, 1, 8, 0, 0, 0, 0, 1, 0),
            (2, 19, 1, 1, 1, 0, 1, 0, 0, 0, 0),
        ],
    ),
    "gear_by_area": (
        "true",
        [(-1, 0, 1, 1, 0, 0, 0), (0, 0, 5, 1, 0, 1, 0), (1, 0, 1, 0, 0, 1, 2)],
    ),
    # The cleaned tracks have 5, 1 and 1 points in the training split, and 1 in the test split.
    "feature_gear_contrast": (
        "feature = 'point_count'",
        [("point_count", 5, None, 1, 1)],
    ),
    "feature_split_shift": (
        "feature = 'point_count'",
        [("point_count", 7 / 3, 1, math.sqrt(16 / 3), None, -2 / 3)],
    ),
    "gear_confusion_report": (
        "model = 'forest'",
        [
            ("forest", 0, 1, 0, 1, 0.5, 0.5, 0.5),
            ("forest", 1, 1, 0, 0, 0, 0, 0),
            ("forest", 2, 0, 0, 0, 0, 0, 0),
        ],
    ),
    "stack_model_scores": (
        "true",
        [(1, 0, 0.25, 0.375, 0.375, 0.25, 1, 0.5, 0, 0, 1, 0, 0.25, 0.75)],
    ),
    "disputed_gear_labels": ("true", [(1, 0, 0, 1, 2, True)]),
}


@pytest.fixture(scope="module")
def results(spark, background, tmp_path_factory):
    tables = {
        "train_reports": TRAIN_ROWS[::-1],
        "test_reports": [(1, 2, NAN, 1.0, 1.0, 1.0, " 0229 10:00:00")],
        "archive_labels": [(1, TRAWL), (2, SEINE)],
        "archive_scores": SCORE_ROWS,
    }
    tables_dir = write_tables(spark, tmp_path_factory.mktemp("worked"), tables)

    def run_job(job):
        return sorted(
            TABLE_JOBS[job](spark, tables_dir).filter(WORKED_EXAMPLES[job][0]).collect()
        )

    return {job: background.submit(run_job, job) for job in WORKED_EXAMPLES}


@pytest.mark.parametrize("job", WORKED_EXAMPLES)
def test_job_returns_expected_rows(results, job):
    rows = [
        [pytest.approx(value) if isinstance(value, float) else value for value in row]
        for row in results[job].result()
    ]
    assert rows == list(map(list, WORKED_EXAMPLES[job][1]))


def test_dense_track_requires_more_than_1000_reports(spark, tmp_path):
    reports = [(seq, seq % 2, 1.0, 1.0, 1.0, 1.0, None, None) for seq in range(2001)]
    dense_df = TABLE_JOBS["dense_track_reports"](
        spark, write_tables(spark, tmp_path, {"train_reports": reports})
    )
    assert dense_df.groupBy("vessel_id").count().collect() == [(0, 1001)]
