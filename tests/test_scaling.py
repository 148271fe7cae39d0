"""Tests for query plan efficiency and for data skew, where one vessel or value has a third of the rows."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, input_file_name, lag, lead

from tests.support import assert_same_rows, get_data_folder, get_physical_plan
from wakeline.operators import blocks, distributions
from wakeline.operators.blocks import BLOCK, split_into_blocks, is_in_home_block
from wakeline.operators.lookup import Lookup
from wakeline.operators.ranking import with_dense_codes
from wakeline.operators.thinning import Thinning, downsample_to_limit
from wakeline.operators.tracks import Tracks
from wakeline.plans.features import feature_split_shift
from wakeline.plans.fleet import approx_frequent_stops
from wakeline.plans.inputs import all_features
from wakeline.plans.profiles import bounding_box, dwell_summary, extra_features
from wakeline.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS, overriding

ROWS = 90_000
GROUP_LIMIT = 2000


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which vessel 0 has every third row and ``seq`` has ever-increasing gaps."""
    with overriding(spark, {MAX_GROUP_ROWS: GROUP_LIMIT}):
        yield spark.range(ROWS).selectExpr(
            "IF(id % 3 = 0, 0, 1 + id DIV 300) AS vessel_id", "id * id * id AS seq"
        )


@pytest.fixture(params=["broadcast", "paged"])
def any_number_of_marks(request, monkeypatch):
    """Run a test twice: with broadcast block boundaries, and with limits that force two levels of paging."""
    if request.param == "paged":
        monkeypatch.setattr(blocks, "MAX_BROADCAST_MARKS", 100)
        monkeypatch.setattr(blocks, "MARKS_PER_PAGE", 16)


def test_blocks_respect_group_limit_with_little_overlap(skewed, any_number_of_marks):
    blocks_df = split_into_blocks(skewed, ["vessel_id"], ["seq"], ROWS, reach=6)
    assert (
        blocks_df.groupBy("vessel_id", BLOCK).count().agg(F.max("count")).first()[0]
        <= GROUP_LIMIT
    )
    assert blocks_df.filter(is_in_home_block()).count() == ROWS
    assert blocks_df.count() < 1.05 * ROWS


def test_paged_and_broadcast_boundaries_produce_same_blocks(skewed, monkeypatch):
    expected_df = split_into_blocks(skewed, ["vessel_id"], ["seq"], ROWS, reach=2)
    monkeypatch.setattr(blocks, "MAX_BROADCAST_MARKS", 100)
    assert_same_rows(
        split_into_blocks(skewed, ["vessel_id"], ["seq"], ROWS, reach=2), expected_df
    )


def test_windows_over_blocks_match_windows_over_whole_tracks(
    skewed, any_number_of_marks
):
    def add_lag_and_lead(df, window):
        return df.withColumns(
            {"before": lag("seq", 3).over(window), "after": lead("seq", 3).over(window)}
        )

    split_tracks = Tracks.of(skewed)
    whole_tracks = Tracks(["vessel_id"], ["seq"], skewed)
    assert split_tracks.long.row_count == ROWS // 3
    assert_same_rows(
        *(
            tracks.along(add_lag_and_lead, reach=3, numbered=True).points
            for tracks in (split_tracks, whole_tracks)
        )
    )


def test_dense_codes_are_consistent_across_blocks_of_skewed_key(
    skewed, any_number_of_marks
):
    encoded_df = with_dense_codes(skewed, "vessel_id", "code", ["seq"])
    assert encoded_df.agg(
        count_if(col("code") == col("vessel_id")), count("*")
    ).first() == (ROWS, ROWS)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_above_broadcast_limit_falls_back_to_sort_merge_join(spark, skewed, how):
    lookup_df = spark.range(0, 400, 2).selectExpr("id AS vessel_id", "-id AS berth")
    with overriding(
        spark, {MAX_BROADCAST_ROWS: 3, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined_df = Lookup.of(lookup_df, ["vessel_id"]).join_onto(skewed, how)
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert_same_rows(joined_df, skewed.join(lookup_df, "vessel_id", how))


def test_lookup_with_few_rows_but_large_strings_is_not_broadcast(spark, skewed):
    notes_df = spark.range(2).selectExpr(
        "id AS vessel_id", "repeat('x', 10000) AS note"
    )
    with overriding(
        spark, {MAX_BROADCAST_ROWS: 100, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert "SortMergeJoin" in get_physical_plan(
            Lookup.of(notes_df, ["vessel_id"]).join_onto(skewed)
        )


@pytest.mark.parametrize("job", [dwell_summary, all_features])
def test_cleaning_and_aggregation_share_one_shuffle_and_push_down_speed_filter(
    spark, job
):
    plan = get_physical_plan(job(spark, get_data_folder("sf0.001")))
    assert (plan.count("Exchange "), plan.count("Window [")) == (1, 2)
    assert "LessThan(speed,13.0)" in plan


def test_track_statistics_are_computed_once_per_plan(spark):
    assert (
        get_physical_plan(feature_split_shift(spark, get_data_folder("sf0.001"))).count(
            "describe("
        )
        == 1
    )


def test_jobs_prune_unused_columns(spark):
    plan = get_physical_plan(bounding_box(spark, get_data_folder("sf0.001")))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<vessel_id:bigint,x:double,y:double>"
    ]


def test_frequent_stop_sketches_are_merged_in_two_stages(spark):
    exchanges = re.findall(
        r"Exchange (\w+)",
        get_physical_plan(approx_frequent_stops(spark, get_data_folder("sf0.001"))),
    )
    assert exchanges == ["SinglePartition", "hashpartitioning"]


def test_first_position_codes_are_joined_at_vessel_level(spark):
    plan = get_physical_plan(extra_features(spark, get_data_folder("sf0.001")))
    assert "seq#" not in plan and "SortMergeJoin" not in plan


def test_long_track_rows_are_not_recomputed_from_source(skewed):
    assert "Range" not in get_physical_plan(Tracks.of(skewed).numbered().long.rows)


def test_long_track_values_are_sorted_in_parallel_into_bounded_runs(skewed):
    values_df = skewed.filter("vessel_id = 0").selectExpr(
        "vessel_id", "IF(seq % 2 = 0, 0D, seq) AS x"
    )
    counts_df = distributions.count_values(values_df, ["vessel_id"], ["x"])
    runs_df = distributions._store_sorted_runs(
        counts_df, ["vessel_id", "measure"], 4 * distributions._VALUES_PER_SORT
    )
    stored_runs = (
        runs_df.select("_values", input_file_name().alias("file"))
        .orderBy("_run")
        .collect()
    )
    assert (
        len({run.file for run in stored_runs}) >= 4
        and max(len(run["_values"]) for run in stored_runs) <= GROUP_LIMIT
    )
    assert [value for run in stored_runs for value in run["_values"]] == sorted(
        row.value for row in counts_df.collect()
    )


@pytest.mark.parametrize("waves", [2, 6])
def test_short_track_partitions_scale_with_input_using_one_shuffle(
    spark, monkeypatch, waves
):
    monkeypatch.setattr("wakeline.operators.tracks._ROWS_PER_TASK", 1000)
    row_count = waves * 1000 * spark.sparkContext.defaultParallelism
    tracks = Tracks.of(
        spark.range(row_count).selectExpr("id DIV 4 AS vessel_id", "id AS seq")
    ).numbered()
    lagged_df = tracks.along(
        lambda df, window: df.withColumn("before", lag("pos").over(window)), reach=1
    ).points
    partition_sizes = lagged_df.filter("pos = seq % 4").rdd.glom().map(len).collect()
    assert sum(partition_sizes) == row_count and max(partition_sizes) < 1500
    assert get_physical_plan(lagged_df).count("Exchange ") == 1


def test_iterative_downsampling_bounds_partition_size_for_short_tracks(
    spark, monkeypatch
):
    monkeypatch.setattr("wakeline.operators.tracks._ROWS_PER_TASK", 1000)
    row_count = 4000 * spark.sparkContext.defaultParallelism
    tracks = Tracks.of(
        spark.range(row_count).selectExpr("id DIV 4 AS vessel_id", "id AS seq")
    )
    partitions = (
        downsample_to_limit(tracks, Thinning(max_points=3))
        .select("seq", "pos", "passes")
        .rdd.glom()
        .collect()
    )
    assert sorted(tuple(row) for partition in partitions for row in partition) == [
        (n, n % 4 - 1, 1) for n in range(row_count) if n % 4
    ]
    assert max(map(len, partitions)) < 1000


def test_iterative_downsampling_bounds_partition_size_for_long_track(
    spark, monkeypatch
):
    monkeypatch.setattr("wakeline.operators.tracks._ROWS_PER_TASK", 1000)
    row_count = 4000 * spark.sparkContext.defaultParallelism
    with overriding(spark, {MAX_GROUP_ROWS: 100}):
        tracks = Tracks.of(
            spark.range(row_count).selectExpr("0L AS vessel_id", "id AS seq")
        )
        partitions = (
            downsample_to_limit(tracks, Thinning(max_points=row_count - 1))
            .select("seq", "pos")
            .rdd.glom()
            .collect()
        )
    expected = [
        (seq, pos) for pos, seq in enumerate(n for n in range(row_count) if n % 5)
    ]
    assert (
        sorted(tuple(row) for partition in partitions for row in partition) == expected
    )
    assert max(map(len, partitions)) < 2000
