"""Test the Voronoi join and the learned index against brute-force search on synthetic vectors."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import with_conflicting_columns
from tests.support import INF, NAN
from wakeline.llm.graph_partitions import (
    RouterTree,
    balanced_partition,
    find_nearest_rows,
    train_router,
)
from wakeline.llm.learned_index import (
    IndexSettings,
    LearnedIndex,
    approximate_neighbours,
)
from wakeline.llm.vectors import (
    Cosine,
    IntegerInnerProduct,
    TileSize,
    exhaustive_search,
    recall,
    search_groups,
    normalise_rows,
)
from wakeline.llm.voronoi_join import quantise, route_by_bounds, top_inner_products
from wakeline.sources.tables import create_small_dataframe

SMALL_TILE = TileSize(queries=8, candidates=64)


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id bigint, embedding array<double>"),
        "vector",
        "groups",
    )


def make_clustered_vectors(count, spread=0.1):
    rng = np.random.default_rng(0)
    return normalise_rows(
        rng.normal(size=(12, 8))[rng.integers(12, size=count)]
        + spread * rng.normal(size=(count, 8))
    )


# Vectors of varying norms, a third of them identical, plus a zero vector, a duplicate row and two 7-dimensional vectors.
VALID_ROWS = list(
    enumerate(
        (
            make_clustered_vectors(200, 0.5) * np.linspace(0.01, 30, 200)[:, None]
        ).tolist()
    )
)
VALID_ROWS += [(200 + i, VALID_ROWS[190][1]) for i in range(100)] + [
    (300, [0.0] * 8),
    VALID_ROWS[180],
]
VALID_ROWS += [(330, [9.0] * 7), (331, [1.0] * 6 + [2.0]), (332, [1e7] + [0.0] * 7)]
INVALID_ROWS = [(None, [9.0] * 8), (310, None), (320, [])]
INVALID_ROWS += [
    (340 + 10 * i, [invalid_value] + [9.0] * 7)
    for i, invalid_value in enumerate((None, NAN, INF, -INF))
]


def brute_force_neighbours(rows, score_fn, k):
    expected = []
    for query_id, query in sorted(dict(rows).items()):
        candidates = [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        ranked = sorted(
            (-score_fn(query, vector), vec_id) for vec_id, vector in candidates
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return [row for row in expected if row[0] % 10 == 0]


def integer_product(left, right):
    return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(left, right))


def cosine(left, right):
    return math.sumprod(left, right) / (math.hypot(*left) * math.hypot(*right))


def assert_same_neighbours(actual, expected):
    actual = sorted(actual.collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-14
    )


@pytest.mark.parametrize(
    "usable",
    [VALID_ROWS, VALID_ROWS[:3] * 2, []],
    ids=["odd_rows", "fewer_than_k", "none"],
)
def test_voronoi_join_matches_brute_force(spark, usable):
    df = quantise(make_embeddings_df(spark, usable and usable + INVALID_ROWS), 256)
    actual = top_inner_products(
        df.filter("vec_id % 10 = 0"), df, 5, pivots=6, tile=SMALL_TILE
    )
    assert_same_neighbours(actual, brute_force_neighbours(usable, integer_product, 5))


def test_large_norm_vectors_are_searched_and_raise_only_if_returned_score_overflows(
    spark,
):
    rows = [
        (0, [1.0, 1.0]),
        (1, [1e7, 0.0]),
        (2, [1e30, -1e30]),
        (3, [-1e30, 0.0]),
        (4, [1.0, 1.0]),
    ]
    df = quantise(make_embeddings_df(spark, rows), 256)
    routed = route_by_bounds(df.filter("vec_id = 0"), df, 4, 1, SMALL_TILE)
    actual = search_groups(
        *routed, IntegerInnerProduct(), 3, TileSize(queries=1, candidates=1)
    )
    assert_same_neighbours(actual, brute_force_neighbours(rows, integer_product, 3))
    with pytest.raises(Exception, match="exceeds 64 bits"):
        search_groups(*routed, IntegerInnerProduct(), 4, SMALL_TILE).collect()


@pytest.mark.parametrize("stretch", [1, 100], ids=["alike", "one_far_longer"])
def test_bounds_prune_candidates_without_losing_nearest_neighbours(spark, stretch):
    vectors = make_clustered_vectors(1200)
    vectors[7] *= stretch
    df = quantise(make_embeddings_df(spark, list(enumerate(vectors.tolist()))), 256)
    queries, candidates = route_by_bounds(
        df.filter("vec_id % 10 = 0"), df, 5, 60, SMALL_TILE
    )
    query_groups, candidate_groups = (
        dict(side.select("vec_id", "groups").collect())
        for side in (queries, candidates)
    )
    assert (
        np.mean([len(groups) for groups in candidate_groups.values()])
        < len({group for (group,) in query_groups.values()}) / 3
    )
    quantised = np.floor(256 * vectors)
    for query_id, (group,) in query_groups.items():
        assert all(
            group in candidate_groups[neighbour_id]
            for neighbour_id in np.argsort(-quantised @ quantised[query_id])[:6]
        )


@pytest.mark.parametrize(
    "usable",
    [VALID_ROWS, VALID_ROWS[:3] * 2, []],
    ids=["odd_rows", "fewer_than_k", "none"],
)
def test_learned_index_is_exact_when_probing_all_partitions(spark, usable):
    df = make_embeddings_df(spark, usable and usable + INVALID_ROWS)
    actual = approximate_neighbours(
        df.filter("vec_id % 10 = 0"), df, 5, probes=64, tile=SMALL_TILE
    )
    assert_same_neighbours(
        actual,
        brute_force_neighbours([row for row in usable if any(row[1])], cosine, 5),
    )


def test_router_fitted_on_sample_reaches_target_recall_with_few_probes(spark):
    df = make_embeddings_df(
        spark, list(enumerate(make_clustered_vectors(6000, 0.4).tolist()))
    )
    queries = df.filter(col("vec_id") % 20 == 0)
    index = LearnedIndex.build(df, IndexSettings(sample_size=2000, partitions=32))
    assert index.vectors.count() == 6000 and index.probes <= 8
    exact = exhaustive_search(queries, df, Cosine(), 5)
    assert (
        recall(index.search(queries, 5, probes=1), exact)
        < 0.9
        <= recall(index.search(queries, 5), exact)
    )


def test_scanned_fraction_decreases_when_table_grows_tenfold(spark):
    scanned_fractions = []
    settings = IndexSettings(sample_size=2000, partitions=8, leaf_rows=600)
    for count in (3000, 30_000):
        df = make_embeddings_df(
            spark, list(enumerate(make_clustered_vectors(count, 0.4).tolist()))
        ).select("vec_id", "embedding")
        queries = df.filter(col("vec_id") % 50 == 0)
        index = LearnedIndex.build(df.checkpoint(), settings)
        assert (
            index.vectors.count() == index.sizes.sum() == count
            and index.sizes.max() <= settings.leaf_rows
        )
        assert (
            recall(
                index.search(queries, 5), exhaustive_search(queries, df, Cosine(), 5)
            )
            >= 0.9
        )
        scanned_fractions.append(index.scanned_share(queries, 5))
    assert scanned_fractions[1] < scanned_fractions[0] / 2


def test_partitions_are_balanced_and_learnable_with_low_edge_cut():
    points = make_clustered_vectors(1200, 0.4)
    graph = find_nearest_rows(points, points, 8)
    labels = balanced_partition(points, graph, 12)
    assert 90 <= np.bincount(labels).min() <= np.bincount(labels).max() <= 111
    assert np.mean(labels[graph] != labels[:, None]) < 0.2
    assert (
        np.mean(
            RouterTree(train_router(points, graph, labels, 12)).homes(points) == labels
        )
        > 0.8
    )
