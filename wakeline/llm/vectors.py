"""Shared vector search utilities: input validation, similarity metrics and top-k search within groups.

Input tables have ``vec_id`` and ``embedding`` columns. A row is excluded if its id is null, or its vector is null, empty
or has a null or non-finite component. A query is compared only with vectors of the same dimension, and never matches a
row with its own id. Duplicate candidates count separately, duplicate queries are deduplicated, and ties go to the
smaller id.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    create_map,
    desc,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from wakeline.llm.arrays import enumerate_runs
from wakeline.llm.rows import uniform
from wakeline.llm.staging import persist_result

_OVERFLOW_MESSAGE = "The score of a neighbour exceeds 64 bits"


class SimilarityMetric(Protocol):
    """A score for a pair of vectors, where higher means more similar."""

    score_type: str

    def admits(self, vector: Column) -> Column:
        """Return whether the metric is defined for a finite vector."""

    def estimates(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return all-pairs estimates in [-1, 1] that preserve each query's score order, up to rounding error."""

    def scores(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        pairs: tuple[np.ndarray, np.ndarray],
    ) -> np.ndarray:
        """Return exact scores for the given index pairs, independent of the other vectors in the arrays."""


class Cosine:
    """Double-precision cosine similarity. Undefined for zero vectors."""

    score_type = "double"

    def admits(self, vector: Column) -> Column:
        return exists(vector, lambda component: component != 0)

    def estimates(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        return normalise_rows(queries) @ normalise_rows(candidates).T

    def scores(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        pairs: tuple[np.ndarray, np.ndarray],
    ) -> np.ndarray:
        left = _rescale_vectors(queries)
        right = _rescale_vectors(candidates)
        left_norms, right_norms = (
            np.sqrt(sum(column * column for column in matrix.T))
            for matrix in (left, right)
        )
        return _inner_products(left, right, pairs) / (
            left_norms[pairs[0]] * right_norms[pairs[1]]
        )


class IntegerInnerProduct:
    """The inner product of whole numbers. A search fails if it would have to return one that exceeds 64 bits."""

    score_type = "long"

    def admits(self, vector: Column) -> Column:
        return lit(True)

    def estimates(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        return (
            normalise_rows(queries)
            @ candidates.T
            / max(np.linalg.norm(candidates, axis=1).max(), 1)
        )

    def scores(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        pairs: tuple[np.ndarray, np.ndarray],
    ) -> np.ndarray:
        left_norms, right_norms = (
            np.linalg.norm(matrix, axis=1) for matrix in (queries, candidates)
        )
        may_overflow = np.flatnonzero(
            left_norms[pairs[0]] * right_norms[pairs[1]] > 2.0**62
        )
        left, right = (
            np.clip(matrix, -(2.0**62), 2.0**62).astype(np.int64)
            for matrix in (queries, candidates)
        )
        scores = _inner_products(left, right, pairs)
        if len(may_overflow):
            scores = scores.astype(object)
            to_py_int = np.frompyfunc(int, 1, 1)
            scores[may_overflow] = _inner_products(
                to_py_int(queries),
                to_py_int(candidates),
                (pairs[0][may_overflow], pairs[1][may_overflow]),
            )
        return scores


@dataclass(frozen=True)
class TileSize:
    """Approximate number of queries and candidates that one task compares at a time."""

    queries: int = 512
    candidates: int = 4096


def select_valid_vectors(
    df: DataFrame, metric: SimilarityMetric, dimensions: int | None = None
) -> DataFrame:
    """Return ``vec_id`` and a double-precision ``vector`` for each valid row."""
    vector = col("vector")
    is_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    has_valid_size = (
        F.size(vector) > 0 if dimensions is None else F.size(vector) == dimensions
    )
    vectors = df.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    return vectors.filter(
        col("vec_id").isNotNull() & has_valid_size & is_finite & metric.admits(vector)
    )


def squared_length(vector: Column) -> Column:
    return aggregate(
        vector, lit(0.0), lambda acc, component: acc + component * component
    )


def validate_dimensions(df: DataFrame, metric: SimilarityMetric) -> tuple[int, int]:
    """Check that all valid vectors have the same dimension, and return that dimension and the vector count."""
    size = F.size("vector")
    min_dim, max_dim, count = (
        select_valid_vectors(df, metric)
        .agg(F.min(size), F.max(size), F.count("*"))
        .first()
    )
    if min_dim != max_dim:
        raise ValueError(
            f"Vectors of {min_dim} and of {max_dim} components must be searched apart"
        )
    return max_dim or 1, count


def search_by_dimension(
    queries: DataFrame,
    candidates: DataFrame,
    metric: SimilarityMetric,
    search: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Run ``search(queries, candidates)`` separately for each distinct query dimension and union the results."""
    sizes = (
        select_valid_vectors(queries, metric)
        .select(F.size("vector"))
        .distinct()
        .collect()
    )
    predicates = (F.size("embedding") == size for (size,) in sorted(sizes) or [(1,)])
    return reduce(
        DataFrame.union,
        (
            search(queries.filter(predicate), candidates.filter(predicate))
            for predicate in predicates
        ),
    )


def sample_vectors(
    vectors: DataFrame, total_count: int, sample_size: int, dimensions: int
) -> np.ndarray:
    """Sample up to ``sample_size`` distinct vectors out of ``total_count``, in a deterministic pseudo-random order."""
    oversampled = (
        vectors.filter(uniform("vec_id", "vector") * total_count < sample_size + 100)
        .select("vector")
        .distinct()
    )
    sample = (
        oversampled.orderBy(xxhash64("vector")).limit(sample_size).toArrow()["vector"]
    )
    return sample.combine_chunks().flatten().to_numpy().reshape(-1, dimensions)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(len(vectors), -1)


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit L2 norm, leaving zero vectors unchanged."""
    scaled = _rescale_vectors(vectors)
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1)


def store_routed(routed: DataFrame, name: str) -> DataFrame:
    """Materialise vectors with a unique ``row_id``, so that even duplicate rows can hash to different tiles."""
    return persist_result(
        routed.withColumn("row_id", monotonically_increasing_id()), name
    )


def search_groups(
    queries: DataFrame,
    candidates: DataFrame,
    metric: SimilarityMetric,
    k: int,
    tile: TileSize,
) -> DataFrame:
    """Return each query's top ``k`` candidates among those that share one of its ``groups``.

    Both inputs have ``vec_id``, ``vector``, ``row_id`` and ``groups``. A pair may share at most one group, and the group
    count must not grow with the data. Groups of any size are split into tiles, each returning its top ``k`` per query.
    """

    def count_blocks(df: DataFrame, block_size: int) -> dict[int, int]:
        sizes = (
            df.select(explode("groups").alias("group"))
            .groupBy("group")
            .count()
            .collect()
        )
        return {group: -(-size // block_size) for group, size in sizes}

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        exploded = df.select(
            "vec_id", "vector", "row_id", explode("groups").alias("group")
        )
        exploded = exploded.withColumn(
            side,
            pmod(xxhash64("row_id"), _group_block_count(block_counts[side])).cast(
                "int"
            ),
        )
        exploded = exploded.withColumn(
            other_side,
            explode(sequence(lit(0), _group_block_count(block_counts[other_side]) - 1)),
        )
        return exploded.select(
            struct("group", *block_counts).alias("tile"), "vec_id", "vector", "row_id"
        ).groupBy("tile")

    if k < 1:
        raise ValueError("A search must ask for at least one neighbour")
    block_counts = {
        "asking": count_blocks(queries, tile.queries),
        "offered": count_blocks(candidates, tile.candidates),
    }
    schema = f"query_id long, query_row long, vec_id long, score {metric.score_type}"
    tiles = group_by_tile(queries, "asking", "offered").cogroup(
        group_by_tile(candidates, "offered", "asking")
    )
    matches = tiles.applyInArrow(
        lambda query_block, candidate_block: _search_tile(
            query_block, candidate_block, metric, k
        ),
        schema,
    )
    rank = row_number().over(
        Window.partitionBy("query_row").orderBy(desc("score"), "vec_id")
    )
    top_k = matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
    return top_k.withColumn("score", coalesce("score", raise_error(_OVERFLOW_MESSAGE)))


def exhaustive_search(
    queries: DataFrame,
    candidates: DataFrame,
    metric: SimilarityMetric,
    k: int,
    tile: TileSize = TileSize(),
) -> DataFrame:
    """Run a tiled brute-force search over all candidates. This provides the ground truth for :func:`recall`."""

    def search(*dfs: DataFrame) -> DataFrame:
        query_df, candidate_df = (
            select_valid_vectors(df, metric).withColumn("groups", lit([0]))
            for df in dfs
        )
        materialised = store_routed(query_df.distinct(), "queries"), store_routed(
            candidate_df, "vectors"
        )
        return search_groups(*materialised, metric, k, tile)

    return search_by_dimension(queries, candidates, metric, search)


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours present in ``results``, or 1 if ``ground_truth`` is empty."""
    hits = results.select("query_id", "vec_id", lit(1.0).alias("hit")).distinct()
    hit_rate = (
        ground_truth.join(hits, ["query_id", "vec_id"], "left")
        .agg(avg(coalesce("hit", lit(0.0))))
        .first()[0]
    )
    return 1.0 if hit_rate is None else hit_rate


def _group_block_count(block_counts: Mapping[int, int]) -> Column:
    """Look up the block count for the row's ``group``, defaulting to 1."""
    multi_block_groups = {
        group: count for group, count in block_counts.items() if count > 1
    }
    counts = create_map(
        *(lit(value) for entry in multi_block_groups.items() for value in entry)
    ).cast("map<int, int>")
    return coalesce(counts[col("group")], lit(1))


def _search_tile(
    query_block: pa.Table, candidate_block: pa.Table, metric: SimilarityMetric, k: int
) -> pa.Table:
    """Shortlist candidates with one matrix product, allowing for rounding error, then rerank by exact score."""
    query_idx, candidate_idx = np.empty((2, 0), np.intp)
    scores = np.empty(0, metric.score_type)
    query_ids = query_block["vec_id"].to_numpy()
    candidate_ids = candidate_block["vec_id"].to_numpy()
    if len(query_block) and len(candidate_block):
        queries = to_matrix(query_block["vector"])
        candidates = to_matrix(candidate_block["vector"])
        estimates = metric.estimates(queries, candidates)
        estimates[query_ids[:, None] == candidate_ids] = -np.inf
        kth = max(len(candidate_block) - k, 0)
        query_idx, candidate_idx = np.nonzero(
            estimates > np.partition(estimates, kth, axis=1)[:, [kth]] - 1e-9
        )
        scores = metric.scores(queries, candidates, (query_idx, candidate_idx))
        score_ranks = np.unique(scores, return_inverse=True)[1]
        top_k = np.lexsort((candidate_ids[candidate_idx], -score_ranks, query_idx))[
            enumerate_runs(np.bincount(query_idx))[1] < k
        ]
        query_idx = query_idx[top_k]
        candidate_idx = candidate_idx[top_k]
        scores = scores[top_k]
    query_columns = dict(
        query_id=query_ids[query_idx],
        query_row=query_block["row_id"].to_numpy()[query_idx],
    )
    return pa.table(
        query_columns
        | dict(vec_id=candidate_ids[candidate_idx], score=_to_int64_scores(scores))
    )


def _to_int64_scores(scores: np.ndarray) -> pa.Array:
    """Convert scores to Arrow, handling int64 overflow.

    A score above the int64 range would always reach the result, so it raises. One below becomes null and ranks last.
    """
    if scores.dtype != object:
        return pa.array(scores)
    if scores.max() >= 2**63:
        raise OverflowError(_OVERFLOW_MESSAGE)
    return pa.array(
        [score if score >= -(2**63) else None for score in scores], pa.int64()
    )


def _inner_products(
    left: np.ndarray, right: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Accumulate inner products in component order, so equal vectors get bit-identical scores in every tile."""
    return sum(
        left_col[pairs[0]] * right_col[pairs[1]]
        for left_col, right_col in zip(left.T.copy(), right.T.copy())
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which adds no rounding error, to avoid overflow or underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
