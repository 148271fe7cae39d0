"""Tests that compare the track store with cleaning the raw reports directly, using synthetic edge cases."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    counting_jobs,
    get_file_mtimes,
    get_physical_plan,
    run_sql,
    create_isolated_session,
)
from wakeline.cli import main
from wakeline.columns import VESSEL_SPLIT_KEY
from wakeline.operators.cleaning import CleaningRules, clean_reports
from wakeline.operators.features import track_features
from wakeline.operators.smoothing import smooth_tracks
from wakeline.operators.tracks import Tracks
from wakeline.plans.cleaning_sql import CLEAN_TRACKS
from wakeline.plans.inputs import read_all_points
from wakeline.session import MAX_GROUP_ROWS
from wakeline.sources import track_store
from wakeline.sources.tables import read_published
from wakeline.sources.track_store import (
    IncompleteStoreError,
    TrackStore,
    compute_track_distances,
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_edge_case_tables(spark, tmp_path_factory.mktemp("odd"))


def delivered(spark, tables):
    """Return all reports, with each track's rows distributed by hash across three deliveries."""
    return read_all_points(spark, tables).selectExpr(
        "string(pmod(hash(seq), 3)) AS delivery", "*"
    )


@pytest.fixture(scope="module")
def store(spark, tables, tmp_path_factory):
    """Build a store that treats tracks of over 12 rows as long, with one delivery ingested twice."""
    session = create_isolated_session(spark, {MAX_GROUP_ROWS: 12})
    store = TrackStore(session, f"{tmp_path_factory.mktemp('store')}/it's")
    reports_df = delivered(session, tables)
    for delivery_ids in ("'2'", "'2', '1', '0'"):
        store.receive(reports_df.where(f"delivery IN ({delivery_ids})"))
        assert store.compact()
    return store


def test_store_deduplicates_deliveries_and_cleaning_matches_reference_sql(
    store, tables
):
    assert_same_rows(store.reports(), delivered(store.spark, tables))
    expected = run_sql(tables, CLEAN_TRACKS)
    assert_same_rows(store.clean().points.select(expected.column_names), expected)
    tracks = compute_track_distances(store).toArrow().to_pandas()
    assert (tracks["reports"].sum(), tracks["clean_points"].sum()) == (
        store.reports().count(),
        expected.num_rows,
    )
    assert set(tracks["deliveries"]) == {1, 2, 3} and set(
        tracks.query("usable_reports == 0")["distance"]
    ) == {0}


def test_custom_rules_and_smoothing_match_results_from_raw_reports(store):
    whole_tracks = Tracks(VESSEL_SPLIT_KEY, ["seq"], store.reports())
    strict_rules = CleaningRules(speed_limit=6, smoother="none")
    assert_same_rows(
        *(
            smooth_tracks(tracks, "cubic").points
            for tracks in (store.tracks(), whole_tracks)
        )
    )
    assert_same_rows(
        store.clean(strict_rules).points,
        clean_reports(whole_tracks.points, VESSEL_SPLIT_KEY, rules=strict_rules).points,
    )


def test_store_features_match_features_from_raw_reports(spark, store, tables):
    expected_tracks = clean_reports(read_all_points(spark, tables), VESSEL_SPLIT_KEY)
    assert_same_rows(track_features(store.clean()), track_features(expected_tracks))


def test_cleaning_runs_no_count_jobs_and_only_shuffles_long_tracks_once(store):
    with counting_jobs(store.spark) as get_job_count:
        clean_tracks = store.clean()
        layout_and_schema_read_jobs = 2
        assert get_job_count() == layout_and_schema_read_jobs
    short_plan = get_physical_plan(
        clean_tracks.short.groupBy(*VESSEL_SPLIT_KEY).sum("step")
    )
    long_plan = get_physical_plan(clean_tracks.long.rows)
    assert (
        "Exchange" not in short_plan
        and "Sort " not in short_plan
        and "Bucketed: true" in short_plan
    )
    assert long_plan.count("Exchange hash") == 1 and "Aggregate" not in long_plan


def test_compaction_counts_and_repartitions_only_new_reports_until_bucket_count_doubles(
    spark, tables, tmp_path, monkeypatch
):
    store = TrackStore(spark, str(tmp_path))
    reports_df = delivered(spark, tables)
    catalogued_counts = []
    repartitioned_counts = []
    catalogue_of = track_store._catalogue_of
    repartition = type(reports_df).repartition

    def make_row_count_spy(func, row_counts):
        return lambda df, *args: row_counts.append(df.count()) or func(df, *args)

    def ingest_and_compact(delivery_id):
        store.receive(delivery_df := reports_df.where(col("delivery") == delivery_id))
        with monkeypatch.context() as patch:
            patch.setattr(
                track_store,
                "_catalogue_of",
                make_row_count_spy(catalogue_of, catalogued_counts),
            )
            patch.setattr(
                type(reports_df),
                "repartition",
                make_row_count_spy(repartition, repartitioned_counts),
            )
            store.compact()
        assert "Sort " not in get_physical_plan(store.clean().short)
        return delivery_df.count()

    delivery_sizes = [ingest_and_compact("0"), ingest_and_compact("1")]
    assert catalogued_counts == repartitioned_counts == delivery_sizes
    monkeypatch.setattr(
        track_store,
        "_ROWS_PER_BUCKET",
        reports_df.count() / 2 / spark.sparkContext.defaultParallelism,
    )
    assert (ingest_and_compact("2"), reports_df.count()) == (
        catalogued_counts[-1],
        repartitioned_counts[-1],
    )
    assert_same_rows(store.catalogue(), catalogue_of(reports_df, store.speed_limit))


def test_version_with_missing_rows_is_not_committed_and_rerun_recovers(
    spark, tables, tmp_path, monkeypatch
):
    store = TrackStore(spark, str(tmp_path))
    reports_df = delivered(spark, tables)
    original_write = TrackStore._write
    with pytest.raises(FileNotFoundError):
        store.catalogue()
    assert store.compact() and compute_track_distances(store).collect() == []
    with monkeypatch.context() as patch, pytest.raises(
        IncompleteStoreError, match="from delivery spring"
    ):
        patch.setattr(
            TrackStore,
            "_write",
            lambda self, df, *args: original_write(self, df.where("seq > 0"), *args),
        )
        main(["compact", tables, "spring", str(tmp_path)])
    assert store.reports().count() == 0
    main(["compact", tables, "spring", str(tmp_path)])
    assert (
        read_published(spark, f"{tmp_path}/travelled").agg(F.sum("reports")).first()[0]
        == reports_df.count()
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert not store.compact() and get_file_mtimes(tmp_path) == mtimes_before
