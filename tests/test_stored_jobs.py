"""Tests that incremental features and predictions from the track store match a full batch run."""

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    read_csv_lines,
    get_data_folder,
    get_file_mtimes,
    run_sql,
    create_isolated_session,
)
from wakeline.cli import main
from wakeline.columns import LABELLED_TRACK_KEY
from wakeline.models.progress import TrainingSession
from wakeline.models.recipe import Recipe
from wakeline.operators.features import FEATURES, unpivot_features, unpack_features
from wakeline.plans import stored
from wakeline.plans.features_sql import VESSEL_FEATURES
from wakeline.plans.inputs import read_all_points
from wakeline.plans.stored import classify_store, compute_store_features
from wakeline.plans.training import predict_test_gear
from wakeline.session import MAX_GROUP_ROWS
from wakeline.sources.track_store import TrackStore


def ingest_and_compact(store, tables_dir, condition):
    store.receive(
        read_all_points(store.spark, tables_dir)
        .filter(condition)
        .selectExpr(f'"{condition}" AS delivery', "*")
    )
    store.compact()


@pytest.fixture
def described(monkeypatch):
    """Spy on ``track_features`` and record the vessel IDs passed to each call."""
    vessel_ids_per_call = []
    original_track_features = stored.track_features

    def track_features_spy(clean_tracks, feature_names):
        vessel_ids_per_call.append(
            {
                row.vessel_id
                for row in clean_tracks.points.select("vessel_id").distinct().collect()
            }
        )
        return original_track_features(clean_tracks, feature_names)

    monkeypatch.setattr(stored, "track_features", track_features_spy)
    return vessel_ids_per_call


def test_features_are_recomputed_only_for_updated_tracks_and_match_reference_sql(
    spark, tmp_path_factory, described
):
    tables_dir = write_edge_case_tables(spark, tmp_path_factory.mktemp("odd"))
    output_dir = tmp_path_factory.mktemp("output")
    store = TrackStore(
        create_isolated_session(spark, {MAX_GROUP_ROWS: 12}), f"{output_dir}/store"
    )
    is_late = "(pmod(vessel_id, 2) = 0 AND pmod(hash(seq), 2) = 0)"
    for condition in (f"NOT {is_late}", is_late):
        ingest_and_compact(store, tables_dir, condition)
        packed_df = compute_store_features(store, str(output_dir))
    assert [
        {vessel_id % 2 for vessel_id in vessel_ids} for vessel_ids in described
    ] == [{0, 1}, {0}]

    expected = run_sql(tables_dir, VESSEL_FEATURES)
    unpivoted_df = unpivot_features(
        unpack_features(packed_df, LABELLED_TRACK_KEY, FEATURES), LABELLED_TRACK_KEY
    )
    assert_same_rows(unpivoted_df.select(expected.column_names), expected)
    mtimes_before = get_file_mtimes(output_dir)
    assert (
        compute_store_features(store, str(output_dir)).count() == packed_df.count()
        and get_file_mtimes(output_dir) == mtimes_before
    )


def test_unlabelled_reports_are_scored_without_retraining_and_new_smoother_forces_recompute(
    spark, tmp_path, described
):
    tables_dir = get_data_folder("sf0.001")
    store = TrackStore(spark, f"{tmp_path}/store")
    output_dir = f"{tmp_path}/output"
    recipe = Recipe(features=("speed_mean", "x_std")).with_boosting(round_limit=2)
    ingest_and_compact(store, tables_dir, "split = 'train'")
    main(
        [
            "classify-store",
            store.path,
            f"{tmp_path}/result",
            output_dir,
            "--features=speed_mean,x_std",
            "--round-limit=2",
        ]
    )
    ingest_and_compact(store, tables_dir, "split = 'test'")
    predictions_df = classify_store(
        store,
        f"{tmp_path}/result",
        output_dir,
        recipe,
        training_session := TrainingSession(),
    ).filter("split = 'test'")

    expected_df = predict_test_gear(
        spark, tables_dir, recipe=recipe, result=f"{tmp_path}/expected"
    )
    assert training_session.rounds_fitted == 0 and described[1] == {
        row.vessel_id for row in expected_df.collect()
    }
    assert_same_rows(predictions_df.select(expected_df.columns), expected_df)
    assert read_csv_lines(tmp_path / "result") == read_csv_lines(tmp_path / "expected")
    compute_store_features(store, output_dir, recipe.with_smoother("none"))
    assert described[2] == described[0] | described[1]
