"""Tests comparing sketches with exact counts, and connected components with a depth-first search."""

import random
from itertools import pairwise

import numpy as np
import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_rows, get_data_folder, points, make_track
from wakeline.operators import sketches
from wakeline.operators.areas import label_connected_cells
from wakeline.plans import fleet
from wakeline.plans.inputs import read_train_points
from wakeline.sources.tables import create_small_dataframe
from wakeline.streaming.deliveries import PositionSummaries


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, spark, tmp_path_factory):
    if request.param == "sample":
        return get_data_folder("sf0.01")
    return write_edge_case_tables(spark, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def reports(spark, folder):
    return read_train_points(spark, folder).toArrow().to_pandas()


def test_approx_quantiles_are_within_one_percent_rank_error(spark, folder, reports):
    values = reports.melt(
        "vessel_id", ["x", "y", "speed", "heading"], "measure"
    ).dropna()
    values_by_key = {
        key: np.sort(group)
        for key, group in values.groupby(["vessel_id", "measure"])["value"]
    }
    rows = fleet.approx_quantile_profile(spark, folder).collect()
    assert len(rows) == len(sketches.PERCENTS) * len(values_by_key)
    assert all(
        lower[:2] != higher[:2] or lower.estimate <= higher.estimate
        for lower, higher in pairwise(sorted(rows))
    )
    for vessel_id, measure, percent, count, estimate in rows:
        sorted_values = values_by_key[vessel_id, measure]
        assert (
            count == len(sorted_values)
            and sorted_values[0] <= estimate <= sorted_values[-1]
        )
        assert np.sum(sorted_values < estimate) <= count * (percent + 1) / 100 + 1
        assert np.sum(sorted_values <= estimate) >= count * (percent - 1) / 100 - 1


def test_approx_distinct_positions_are_within_five_percent(spark, folder, reports):
    estimates = {
        row.vessel_id: row
        for row in fleet.approx_distinct_positions(spark, folder).collect()
    }
    assert len(estimates) == reports["vessel_id"].nunique()
    for vessel_id, group in reports.groupby("vessel_id"):
        assert estimates[vessel_id].point_count == len(group)
        for estimate, subset in zip(
            estimates[vessel_id][2:], (group, group[group["speed"] == 0])
        ):
            exact_count = len(subset[["x", "y"]].dropna().drop_duplicates())
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_merging_sketches_of_overlapping_batches_does_not_double_count_positions(spark):
    first_df, second_df = (
        points(spark, make_track(x=[float(x) for x in xs]))
        for xs in (range(6000), range(3000, 9000))
    )
    sketches_df = sketches.sketch_positions(first_df).union(
        sketches.sketch_positions(second_df)
    )
    merged = sketches.estimate_positions(
        sketches.merge_position_sketches(sketches_df)
    ).first()
    assert merged[1:] == (12_000, pytest.approx(9000, rel=0.03), 0)


def test_estimates_are_independent_of_duplicates_and_row_order(spark):
    base_df = spark.range(20_000, numPartitions=1).selectExpr(
        "1 AS vessel_id", "sqrt(id) AS x", "1D AS y", "0D AS speed"
    )
    variants = (
        base_df,
        base_df.sortWithinPartitions(base_df.x.desc()),
        base_df.union(base_df).repartition(5),
    )
    assert (
        len(
            {
                sketches.estimate_positions(sketches.sketch_positions(df)).first()[2:]
                for df in variants
            }
        )
        == 1
    )


def test_merging_duplicate_batch_into_stored_sketches_preserves_distinct_counts(
    spark, tmp_path
):
    first_df = fleet.approx_distinct_positions(
        spark, get_data_folder("sf0.001"), str(tmp_path)
    )
    second_df = fleet.approx_distinct_positions(
        spark, get_data_folder("sf0.001"), earlier=str(tmp_path)
    )
    assert sorted(second_df.collect()) == sorted(
        (vessel_id, 2 * count, *rest) for vessel_id, count, *rest in first_df.collect()
    )


def test_daily_summaries_merge_incrementally_and_replay_is_idempotent(spark, tmp_path):
    folder = get_data_folder("sf0.001")
    merged = [
        fleet.merge_position_sketches(spark, folder, str(tmp_path)).toArrow()
        for _ in range(2)
    ]
    assert_same_rows(*merged)
    assert_same_rows(
        merged[0].drop_columns("deliveries"),
        fleet.approx_distinct_positions(spark, folder),
    )
    new_batch_df = points(spark, make_track(8888888888, x=[1.0, 2.0])).selectExpr(
        "*", "'later' AS delivery"
    )
    summaries = PositionSummaries(spark, str(tmp_path))
    summaries.add(new_batch_df)
    delta = summaries.result().toArrow().to_pandas().sum() - merged[0].to_pandas().sum()
    assert (delta["deliveries"], delta["point_count"]) == (1, 2)


def assert_frequent_positions(actual_rows, positions):
    counts = positions.value_counts()
    total = len(positions)
    estimates = {(x, y): estimate for x, y, estimate, _ in actual_rows}
    assert {row[3] for row in actual_rows} == {total}
    assert (
        set(counts[counts >= 0.001 * total].index)
        <= set(estimates)
        <= set(counts[counts >= 0.0008 * total].index)
    )
    assert all(
        abs(estimate - counts[position]) <= 0.0002 * total
        for position, estimate in estimates.items()
    )


def test_approx_frequent_stops_are_within_error_bounds(spark, folder, reports):
    stops = reports.loc[reports["speed"] == 0, ["x", "y"]].dropna()
    assert_frequent_positions(
        fleet.approx_frequent_stops(spark, folder).collect(), stops
    )


def test_frequent_positions_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    positions_df = spark.range(400_000).selectExpr(
        "double(IF(id % 2 = 0, id, -floor(sqrt(id)))) AS x", "1e7 AS y"
    )
    assert_frequent_positions(
        sketches.frequent_positions(positions_df).collect(),
        positions_df.toArrow().to_pandas(),
    )


@pytest.mark.parametrize("tile_cells", [3, 256])
def test_connected_components_span_tile_boundaries(spark, tile_cells):
    rng = random.Random(5)
    cells = {
        (x, y) for x in range(-12, 12) for y in range(-12, 12) if rng.random() < 0.36
    }
    cells |= {(i, 300 - i) for i in range(60)} | {(256, 256), (255, 257), (0, 512)}
    expected = {}
    for root in sorted(cells):
        stack = [root]
        while stack:
            x, y = cell = stack.pop()
            if cell in cells and cell not in expected:
                expected[cell] = root
                stack += [(x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
    areas_df = label_connected_cells(
        create_small_dataframe(spark, list(cells), "cell_x bigint, cell_y bigint"),
        tile_cells,
    )
    assert sorted(areas_df.collect()) == sorted(
        (*cell, area) for cell, area in expected.items()
    )
