"""Tests for track statistics and features against hand-computed values and pandas."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import points, make_track
from wakeline.functions import descriptions
from wakeline.operators import profiles
from wakeline.operators.cleaning import CleaningRules, clean_reports
from wakeline.operators.features import FEATURES, MANUAL_FEATURES, track_features
from wakeline.operators.selection import (
    PruningDecision,
    correlation_matrix,
    compute_pruning_decisions,
)
from wakeline.operators.summaries import statistics, summarise
from wakeline.operators.tracks import Tracks
from wakeline.sources.tables import create_small_dataframe

QUANTILE_KINDS = ("p01", "p05", "p25", "p75", "p95", "p99")


def summarise_samples(spark, samples, stat_names, trim=0):
    tracks = Tracks.of(
        points(
            spark,
            *(
                make_track(vessel_id, x=values)
                for vessel_id, values in enumerate(samples)
            ),
        )
    )
    return [
        list(row[1:])
        for row in sorted(
            summarise(tracks, statistics(["x"], stat_names), trim=trim).collect()
        )
    ]


def test_statistics_match_hand_computed_values(spark, any_track_size):
    samples = [[1.0, 2.0, 2.0, 3.0, 3.0, 7.0, 10.0], [6100000.1] * 7, [None] * 5]
    varied_stats, constant_stats, null_stats = summarise_samples(
        spark, samples, (*profiles.SHAPE_STATS, *QUANTILE_KINDS, "iqr")
    )
    shape_stats = [2, 10, 1, 4, 9, 3.265986, 3, 0.719531, 1.326169, 2.571429]
    quantiles = [1.06, 1.3, 2, 5, 9.1, 9.82, 3]
    assert varied_stats == pytest.approx(shape_stats + quantiles, abs=1e-6)
    assert constant_stats[:10] == [*[6100000.1] * 4, 0, 0, 6100000.1, 0, 0, 0]
    assert set(null_stats) == {None}


@pytest.mark.parametrize("trim", [0, 5])
def test_statistics_match_pandas(spark, any_track_size, trim):
    rng = np.random.default_rng(trim)
    samples = [
        6e6 + 100 * rng.geometric(0.2, 2 * trim + length)
        for length in (1, 2, 3, 4, 5, 30, 31)
    ]
    samples.append(np.concatenate([np.zeros(300), rng.normal(size=500)]))
    summaries = summarise_samples(
        spark,
        [values.tolist() for values in samples],
        profiles.SHAPE_STATS + QUANTILE_KINDS,
        trim,
    )
    for values, actual in zip(samples, summaries, strict=True):
        trimmed = pd.Series(np.sort(values)[trim : len(values) - trim])
        basic_stats = [
            trimmed.mode()[0],
            trimmed.max(),
            trimmed.min(),
            trimmed.mean(),
            np.ptp(trimmed),
            trimmed.std(),
            trimmed.median(),
        ]
        shape_stats = [
            trimmed.kurt(),
            trimmed.skew(),
            (trimmed - trimmed.mean()).abs().mean(),
        ]
        expected = [
            *basic_stats,
            *shape_stats,
            *trimmed.quantile(
                [int(stat_name[1:]) / 100 for stat_name in QUANTILE_KINDS]
            ),
        ]
        np.testing.assert_allclose(
            np.array(actual, dtype=float), expected, rtol=1e-9, atol=1e-9
        )


def test_modal_position_breaks_ties_by_smallest_x_then_y(spark, any_track_size):
    tied_track = make_track(
        1, x=[2.0, 2.0, 1.0, 1.0, 1.0, 1.0, 0.0], y=[1.0, 1.0, 6.0, 6.0, 5.0, 5.0, 0.0]
    )
    drifting_track = make_track(
        2, x=[1.0, 1.0, 2.0, 3.0, None], speed=[0.0, 0.0, 0.0, None, 0.0]
    )
    null_position_track = make_track(3, x=[None] * 5, speed=[0.0] * 5)
    summary_df = summarise(
        Tracks.of(points(spark, tied_track, drifting_track, null_position_track)),
        statistics(["x"], ["max"]),
        places=True,
    )
    assert sorted(summary_df.drop("x_max").collect()) == [
        (1, 1, 5, 2, 0),
        (2, 1, 1, 2, 2),
        (3, None, None, 0, 0),
    ]


def test_zero_width_bounding_box_has_large_finite_slope(spark):
    bounds_df = points(spark, make_track(y=[1.0, 3.0])).agg(
        *profiles.bounding_box_aggregates()
    )
    assert profiles.with_formulas(bounds_df, profiles.BOUNDING_BOX).select(
        "slope", "area"
    ).first() == (2000, 0)


def test_single_report_track_has_all_features(spark):
    row = (
        track_features(clean_reports(points(spark, make_track(x=[5.0]))))
        .first()
        .asDict()
    )
    assert list(row) == ["vessel_id", "label", *FEATURES]
    assert {name: row[name] for name in FEATURES if row[name] != 0} == {
        "stop_count": 1,
        "distinct_stops": 1,
        "modal_count": 1,
        "point_count": 1,
        **{f"{measure}_diff_mode": -1 for measure in ("x", "y", "speed", "heading")},
    }


def test_features_are_independent_of_key_columns_and_other_tracks(
    spark, any_track_size
):
    target_track = make_track(
        1, x=[float(i * i) for i in range(9)], speed=[0.0, 3.0, 7.0] * 3
    )
    rules = CleaningRules(smoother="none")
    feature_names = ["x_skew", "speed_diff_std", "implied_speed_max", "distinct_stops"]
    fleet_df = points(spark, target_track, make_track(2, x=[5.0] * 6)).selectExpr(
        "'412000001' AS mmsi",
        "vessel_id AS trip",
        "-seq AS report_id",
        "ts",
        "x",
        "y",
        "speed",
        "heading",
    )
    fleet_features_df = track_features(
        clean_reports(fleet_df, ["mmsi", "trip"], ["ts", "report_id"], rules),
        feature_names,
    )
    isolated_features_df = track_features(
        clean_reports(points(spark.newSession(), target_track), rules=rules),
        feature_names,
    )
    assert fleet_features_df.where("trip = 1").first()[2:] == pytest.approx(
        isolated_features_df.first()[2:]
    )


def test_feature_lists_have_expected_sizes_and_unknown_names_are_rejected(spark):
    assert (len(set(FEATURES)), len(set(MANUAL_FEATURES))) == (207, 96)
    with pytest.raises(ValueError, match="Unknown features: x_p50"):
        track_features(
            clean_reports(points(spark, make_track(x=[5.0]))), ["x_mean", "x_p50"]
        )


def test_pruning_keeps_first_duplicate_and_negatively_correlated_feature(spark):
    rows = [
        ([a, 2 * a, a + 1, -a, 7.0, 1e-9 * a, 1e-9 * a * a],)
        for a in (1.0, 2.0, 4.0, 8.0)
    ]
    feature_names = ["a", "double", "shifted", "mirror", "flat", "tiny_copy", "tiny"]
    assert compute_pruning_decisions(
        create_small_dataframe(spark, rows, "values array<double>"), feature_names
    ) == [
        PruningDecision("a", 1, "kept"),
        PruningDecision("double", 2, "duplicate", "a"),
        PruningDecision("shifted", 3, "duplicate", "a"),
        PruningDecision("mirror", 4, "kept"),
        PruningDecision("flat", 5, "constant"),
        PruningDecision("tiny_copy", 6, "duplicate", "a"),
        PruningDecision("tiny", 7, "kept"),
    ]


@pytest.mark.parametrize("rows", [[], [([1.0, 2.0],)]])
def test_correlations_are_nan_with_fewer_than_two_tracks(spark, rows):
    assert np.isnan(
        correlation_matrix(
            create_small_dataframe(spark, rows, "values array<double>"), ["a", "b"]
        )
    ).all()


def test_describe_points_peak_memory_is_below_input_size(monkeypatch):
    values = np.arange(2_000_000.0)
    track_length = 2000
    point_structs = pa.StructArray.from_arrays([values], ["x"])
    batch = pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, track_length), point_structs
    )
    monkeypatch.setattr(descriptions, "batched_function", lambda func, _: func)
    tracemalloc.start()
    try:
        stats = descriptions.describe_points(batch, ["x"])
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < values.nbytes
    np.testing.assert_array_equal(
        stats.field("x").field("mean"), values.reshape(-1, track_length).mean(axis=1)
    )
