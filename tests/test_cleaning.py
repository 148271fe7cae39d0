"""Tests for smoothing, downsampling, step metrics and cleaning, on whole tracks and tracks split into blocks."""

import pytest

from tests.support import START_TIME, collect_column, points, make_track
from wakeline.operators.cleaning import CleaningRules, clean_reports
from wakeline.operators.smoothing import smooth_tracks
from wakeline.operators.steps import with_steps
from wakeline.operators.thinning import Thinning, downsample_once, downsample_to_limit
from wakeline.operators.tracks import Tracks

NOISY_VALUES = [5.0, 1.0, 9.0, 3.0, 7.0, 2.0, 8.0]


@pytest.mark.parametrize(
    ("method", "jagged", "pair", "gapped"),
    [
        ("none", NOISY_VALUES, [5, 9], [None, 2, 2, 2, 2, 2]),
        ("median", [1, 3, 5, 3, 7, 3, 2], [0, 0], [None, None, None, 2, 2, 2]),
        (
            "cubic",
            [value / 70 for value in (300, 270, 330, 468, 256, 296, 521)],
            [5, 9],
            [None, None, None, 2, 2, 2],
        ),
        (
            "kernel",
            [3.1, 3.5, 5.6, 4.7, 5.5, 4.1, 4.3],
            [3.8, 4.6],
            [None, None, None, 2, 1.8, 1.4],
        ),
    ],
)
def test_smoothing_methods(spark, any_track_size, method, jagged, pair, gapped):
    tracks = Tracks.of(
        points(
            spark,
            make_track(1, x=NOISY_VALUES),
            make_track(2, x=[5.0, 9.0]),
            make_track(3, x=[None] + [2.0] * 5),
        )
    )
    assert collect_column(
        smooth_tracks(tracks, method, ["x"]).points, "x"
    ) == pytest.approx(jagged + pair + gapped)


def test_with_steps_zeroes_stationary_speed_and_does_not_wrap_heading_diff(
    spark, any_track_size
):
    moving_track = make_track(
        x=[0.0, 3.0, 3.0, 3.0, None],
        y=[0.0, 4.0, 4.0, 5.0, 5.0],
        heading=[359.0, 1.0, 1.0, 1.0, 1.0],
    )
    duplicate_ts_track = make_track(2, x=[0.0, 1.0], ts=[START_TIME, START_TIME])
    rows = (
        with_steps(Tracks.of(points(spark, moving_track, duplicate_ts_track)))
        .points.orderBy("seq")
        .collect()
    )
    assert [row.step for row in rows] == [None, 5, 0, 1, None, None, 1]
    assert [row.implied_speed for row in rows] == [None, 30, 0, 6, None, None, None]
    assert [row.speed for row in rows[:5]] == [2, 2, 0, 2, 2]
    assert [row.speed_diff for row in rows[:5]] == [None, 0, -2, 2, 0]
    assert rows[1].heading_diff == -358


def test_downsample_once_applies_above_limit_and_keeps_last_row(spark):
    tracks = Tracks.of(
        points(
            spark,
            *(make_track(length, x=[0.0] * length) for length in (1000, 1001, 1002))
        )
    )
    assert collect_column(
        downsample_once(tracks).groupBy("vessel_id").count(), "count", "vessel_id"
    ) == [1000, 801, 801]


@pytest.mark.parametrize("thinning", [Thinning(10, 5), Thinning(1, 2), Thinning(3, 7)])
def test_downsample_to_limit_matches_iterative_reference(spark, thinning):
    tracks = [
        make_track(length, x=[0.0] * length)
        for length in (1, 2, 10, 11, 12, 16, 57, 400)
    ]
    expected = []
    for rows in tracks:
        passes = 0
        while len(rows) > thinning.max_points:
            rows = [
                row for i, row in enumerate(rows[:-1]) if i % thinning.every
            ] + rows[-1:]
            passes += 1
        expected += [(row[1], i, passes) for i, row in enumerate(rows)]
    downsampled_df = downsample_to_limit(Tracks.of(points(spark, *tracks)), thinning)
    assert sorted(downsampled_df.select("seq", "pos", "passes").collect()) == expected


def test_downsampling_rejects_interval_below_two():
    with pytest.raises(ValueError, match="at least 2"):
        Thinning(every=1)


def test_cleaning_filters_smooths_downsamples_then_computes_steps(
    spark, any_track_size
):
    x = [99.0, 10.0, 20.0, 99.0, 30.0, 40.0, 50.0, 60.0, 70.0]
    reports = make_track(
        x=x,
        speed=[13.0 if value == 99 else 2.0 for value in x],
        label=["刺网", "围网"] + ["拖网"] * 7,
    )
    rules = CleaningRules(thinning=Thinning(max_points=6, every=2))
    rows = (
        clean_reports(points(spark, reports), rules=rules)
        .points.orderBy("seq")
        .collect()
    )
    assert [(row.x, row.step, row.speed) for row in rows] == [
        (20, None, 2),
        (40, 20, 2),
        (50, 10, 2),
        (50, 0, 0),
    ]
    assert rows[0].opening_label == "围网"
