"""Approximate nearest neighbours by cosine, with learned partitions (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a bounded sample is split into balanced partitions, and a small classifier learns to predict them.
Oversized partitions are split recursively, so a larger table has more *leaves* rather than larger ones. Each row is
assigned to its most probable leaf. A query probes several leaves, whose rows are reranked by exact cosine similarity.
See :mod:`wakeline.llm.vectors` for which rows are valid and how ties and duplicates are handled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, get, xxhash64

from wakeline.functions.batched import batched_function
from wakeline.llm.graph_partitions import (
    Router,
    RouterTree,
    balanced_partition,
    find_nearest_rows,
    train_router,
)
from wakeline.llm.rows import uniform
from wakeline.llm.vectors import (
    Cosine,
    TileSize,
    validate_dimensions,
    exhaustive_search,
    search_by_dimension,
    to_matrix,
    sample_vectors,
    search_groups,
    store_routed,
    normalise_rows,
    select_valid_vectors,
)
from wakeline.sources.tables import create_small_dataframe

# Minimum number of training points per partition, so a small table gets fewer partitions.
_POINTS_PER_PARTITION = 32


@dataclass(frozen=True)
class IndexSettings:
    """Size limits and target recall for fitting an index."""

    # Maximum sample size per router. An eighth of the root router's sample is held out to tune the probe count.
    sample_size: int = 8192
    partitions: int = 64
    graph_degree: int = 10
    # Queries probe as many leaves as the held-out vectors need to find this fraction of their graph neighbours.
    target_recall: float = 0.96
    # Leaves with more rows are split again. The limits below bound the routers, which are serialised with the tasks.
    leaf_rows: int = 4096
    max_levels: int = 3
    max_leaves: int = 2**15


@dataclass(frozen=True)
class LearnedIndex:
    """An index of all valid vectors with their leaf assignments, the leaf ``sizes`` and the router tree."""

    vectors: DataFrame
    sizes: np.ndarray
    routers: RouterTree
    probes: int

    @classmethod
    def build(
        cls, df: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "LearnedIndex":
        """Fit the routers on samples and index every row. With too few rows to train on, the index has one leaf.

        All vectors must have the same dimension. Mixed dimensions are rejected; see :func:`approximate_neighbours`.
        """
        dimensions, count = validate_dimensions(df, Cosine())
        vectors = select_valid_vectors(df, Cosine(), dimensions)
        sample = normalise_rows(
            sample_vectors(vectors, count, settings.sample_size, dimensions)
        )
        held_out, train_points = np.split(sample, [len(sample) // 8])
        routers = RouterTree(_fit_router(train_points, settings.partitions, settings))
        indexed, sizes = _assign_leaves(vectors, routers)
        for _ in range(1, settings.max_levels):
            if not (child_routers := _fit_child_routers(indexed, sizes, settings)):
                break
            routers = routers.grown(child_routers)
            indexed, sizes = _assign_leaves(vectors, routers)
        if routers.leaves == 1:
            return cls(indexed, sizes, routers, 1)
        if routers.below:
            # The root sample is too sparse to estimate how often near neighbours share a leaf at deeper levels.
            neighbour_leaves = _find_neighbour_leaves_in_table(
                held_out, indexed, settings
            )
        else:
            neighbour_leaves = _find_neighbour_leaves_in_sample(
                held_out, train_points, routers, settings
            )
        probe_ranks = routers.likeliest(held_out, routers.leaves).argsort(axis=1)[
            neighbour_leaves
        ]
        return cls(
            indexed,
            sizes,
            routers,
            int(np.quantile(probe_ranks, settings.target_recall, method="higher")) + 1,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int | None = None,
        tile: TileSize = TileSize(),
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and cosine ``score`` for the top ``k`` rows found per query.

        Extra leaves are probed if the requested ones could hold too few rows, so a query gets fewer than ``k``
        neighbours only if the whole index has no more.
        """
        return search_groups(
            store_routed(self._routed(queries, k, probes), "queries"),
            self.vectors,
            Cosine(),
            k,
            tile,
        )

    def scanned_share(
        self, queries: DataFrame, k: int, probes: int | None = None
    ) -> float:
        """Return the average fraction of the index that :meth:`search` scans per query."""
        routed = store_routed(
            self._routed(queries, k, probes).select("groups"), "routes"
        )
        probe_counts = (
            routed.select(explode("groups").alias("leaf"))
            .groupBy("leaf")
            .count()
            .collect()
        )
        return sum(int(self.sizes[leaf]) * count for leaf, count in probe_counts) / max(
            self.sizes.sum() * routed.count(), 1
        )

    def _routed(self, queries: DataFrame, k: int, probes: int | None) -> DataFrame:
        valid_queries = select_valid_vectors(
            queries, Cosine(), len(self.routers.router.centre)
        ).distinct()
        min_probes = int(np.searchsorted(np.cumsum(np.sort(self.sizes)), k + 1)) + 1
        routers = self.routers
        num_probes = max(probes or self.probes, min_probes)
        return valid_queries.withColumn(
            "groups",
            _route_to_leaves(lambda batch: routers.likeliest(batch, num_probes)),
        )


def approximate_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    settings: IndexSettings = IndexSettings(),
    probes: int | None = None,
    tile: TileSize = TileSize(),
) -> DataFrame:
    """Build and search a separate index for each vector dimension present in the queries."""

    def search(query_subset: DataFrame, corpus_subset: DataFrame) -> DataFrame:
        return LearnedIndex.build(corpus_subset, settings).search(
            query_subset, k, probes, tile
        )

    return search_by_dimension(queries, corpus, Cosine(), search)


def _fit_router(
    points: np.ndarray, num_partitions: int, settings: IndexSettings
) -> Router:
    num_partitions = min(num_partitions, len(points) // _POINTS_PER_PARTITION)
    if num_partitions < 2:
        return Router(
            np.zeros(points.shape[1]), np.zeros((points.shape[1], 1)), np.zeros(1)
        )
    graph = find_nearest_rows(points, points, settings.graph_degree + 1)
    return train_router(
        points, graph, balanced_partition(points, graph, num_partitions), num_partitions
    )


def _assign_leaves(
    vectors: DataFrame, routers: RouterTree
) -> tuple[DataFrame, np.ndarray]:
    """Store each vector with its leaf as the only element of ``groups``. Return the result and the leaf sizes."""
    assigned_leaf = _route_to_leaves(lambda batch: routers.homes(batch)[:, None])
    indexed = store_routed(vectors.withColumn("groups", assigned_leaf), "learned-index")
    sizes = np.zeros(routers.leaves, np.int64)
    for (leaf,), size in indexed.groupBy("groups").count().collect():
        sizes[leaf] = size
    return indexed, sizes


def _fit_child_routers(
    indexed: DataFrame, sizes: np.ndarray, settings: IndexSettings
) -> dict[int, Router]:
    """Fit a router for each oversized leaf that can be split. Each is fitted in a task, on a sample of its leaf."""

    def fit(sample: pa.Table) -> pa.Table:
        points = normalise_rows(to_matrix(sample.sort_by("turn")["vector"]))
        fields = vars(_fit_router(points, sample["parts"][0].as_py(), settings))
        return pa.table(
            {"leaf": sample["leaf"][:1]}
            | {name: [field.ravel()] for name, field in fields.items()}
        )

    oversized = [
        (leaf, size)
        for leaf, size in enumerate(sizes.tolist())
        if size > settings.leaf_rows
    ]
    if not oversized:
        return {}
    max_partitions = min(
        settings.partitions, 1 + (settings.max_leaves - len(sizes)) // len(oversized)
    )
    splits = [
        (leaf, size, min(math.ceil(2 * size / settings.leaf_rows), max_partitions))
        for leaf, size in oversized
    ]
    split_plan = broadcast(
        create_small_dataframe(
            indexed.sparkSession, splits, "leaf int, size bigint, parts int"
        )
    )
    members = indexed.withColumn("leaf", get("groups", 0)).join(split_plan, "leaf")
    sampled = members.filter(
        uniform("vec_id", "vector", "leaf") * col("size") < settings.sample_size
    )
    row_number = F.row_number().over(
        Window.partitionBy("leaf").orderBy(xxhash64("vector"))
    )
    numbered = (
        sampled.select("leaf", "parts", "vector")
        .distinct()
        .withColumn("turn", row_number)
    )
    schema = (
        "leaf int, centre array<double>, weights array<double>, biases array<double>"
    )
    fitted = (
        numbered.filter(col("turn") <= settings.sample_size)
        .groupBy("leaf")
        .applyInArrow(fit, schema)
    )
    return {
        leaf: Router(
            np.array(centre), np.reshape(weights, (len(centre), -1)), np.array(biases)
        )
        for leaf, centre, weights, biases in fitted.filter(
            F.size("biases") > 1
        ).collect()
    }


def _find_neighbour_leaves_in_sample(
    queries: np.ndarray,
    points: np.ndarray,
    routers: RouterTree,
    settings: IndexSettings,
) -> tuple:
    """Return ``(query indices, leaf ids)`` for each query's nearest neighbours among the sample points."""
    return (
        np.arange(len(queries))[:, None],
        routers.homes(points)[
            find_nearest_rows(queries, points, settings.graph_degree)
        ],
    )


def _find_neighbour_leaves_in_table(
    queries: np.ndarray, indexed: DataFrame, settings: IndexSettings
) -> tuple:
    """Like :func:`_find_neighbour_leaves_in_sample`, but search all rows and skip the top hit (the query's own row)."""
    query_df = create_small_dataframe(
        indexed.sparkSession,
        list(enumerate(queries)),
        "vec_id bigint, embedding array<double>",
    )
    corpus = indexed.selectExpr(
        "-1 - row_id AS vec_id", "vector AS embedding", "groups[0] AS leaf"
    )
    nearest = exhaustive_search(
        query_df, corpus, Cosine(), settings.graph_degree + 1
    ).filter("rank > 1")
    return tuple(
        np.array(
            corpus.join(broadcast(nearest), "vec_id")
            .select("query_id", "leaf")
            .collect()
        ).T
    )


def _route_to_leaves(select_leaves: Callable[[np.ndarray], np.ndarray]) -> Column:
    def route_batch(vectors: pa.Array) -> pa.Array:
        leaf_ids = select_leaves(to_matrix(vectors)).astype(np.int32)
        return pa.ListArray.from_arrays(
            np.arange(len(leaf_ids) + 1) * leaf_ids.shape[1], leaf_ids.ravel()
        )

    return batched_function(route_batch, "array<int>")("vector")
