"""Exact top-k search by integer inner product, using a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Candidates are mapped onto the unit sphere with an extra coordinate, and queries are normalised. The largest inner
products then correspond to the smallest distances, so the triangle inequality applies:

1. Assign each query and candidate to the *cell* of its nearest pivot.
2. Summarise each cell by its query radius and the distances of the few candidates closest to its pivot.
3. Use the summaries to bound, for each cell, the distance from its pivot to any neighbour of its queries.
4. Group nearby cells, replicate each candidate only to the groups whose bounds it falls within, and search each group
   in tiles.

A few high-norm outliers would concentrate all other candidates near the sphere's pole, so they are excluded from the
mapping and replicated to every group.

See :mod:`wakeline.llm.vectors` for input validation, tie-breaking and duplicate handling.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    lit,
    percentile_approx,
    row_number,
    sqrt,
    transform,
    when,
)

from wakeline.functions.batched import batched_function
from wakeline.llm.arrays import lengths_to_offsets
from wakeline.llm.vectors import (
    IntegerInnerProduct,
    TileSize,
    validate_dimensions,
    search_by_dimension,
    to_matrix,
    sample_vectors,
    search_groups,
    squared_length,
    store_routed,
    normalise_rows,
    select_valid_vectors,
)

# Pivots are the centroids from a few k-means iterations, run on this many sampled queries per pivot.
_SAMPLE_PER_PIVOT = 16
_CENTROID_ITERATIONS = 5

# A candidate is an outlier if its norm exceeds _OUTLIER_FACTOR times the _USUAL_SHARE quantile of all candidate norms.
_OUTLIER_FACTOR, _USUAL_SHARE = 1.25, 0.99

# Added to every bound. Much larger than the rounding error of the distances involved.
_BOUND_TOLERANCE = 1e-5


@dataclass(frozen=True)
class VoronoiCells:
    """The cell pivots and the maximum norm of the non-outlier candidates."""

    pivots: np.ndarray
    longest: float

    def distances(self, vectors: np.ndarray, are_queries: bool) -> np.ndarray:
        """Return vector-to-pivot distances after mapping onto the sphere. Only candidates use the extra coordinate."""
        if are_queries:
            return _distances(normalise_rows(vectors), self.pivots)
        squared_distances = (
            1
            - 2 * (vectors / self.longest) @ self.pivots.T
            + np.sum(self.pivots**2, axis=1)
        )
        return np.sqrt(np.maximum(squared_distances, 0))

    def locate(self, vectors: DataFrame, are_queries: bool) -> DataFrame:
        """Add the ``cell`` of each vector and its ``distance`` from that cell's pivot."""

        def find_nearest_pivot(batch: pa.Array) -> pa.Array:
            distances = self.distances(to_matrix(batch), are_queries)
            return pa.StructArray.from_arrays(
                [distances.argmin(axis=1), distances.min(axis=1)], ["cell", "distance"]
            )

        assigned = vectors.withColumn(
            "located",
            batched_function(find_nearest_pivot, "cell long, distance double")(
                "vector"
            ),
        )
        return assigned.select("vec_id", "vector", "located.*")


def quantise(df: DataFrame, scale: int) -> DataFrame:
    """Replace each component ``x`` of ``embedding`` with ``floor(scale * x)``, or with null if it is not finite."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        # Larger doubles are already integers, and may overflow the integer type that ``floor`` returns.
        return when(F.abs(scaled) < 2.0**52, floor(scaled)).when(
            F.abs(scaled) < float("inf"), scaled
        )

    return df.withColumn("embedding", transform("embedding", quantise_component))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    pivots: int = 256,
    tile: TileSize = TileSize(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` largest inner products per query.

    Components must be integer-valued; see :func:`quantise`. Zero vectors are valid and score 0 against every vector.
    Any magnitude is accepted, and the search fails only if a score it would return overflows 64 bits.
    """

    def search(*dfs: DataFrame) -> DataFrame:
        return search_groups(
            *route_by_bounds(*dfs, k, pivots, tile), IntegerInnerProduct(), k, tile
        )

    return search_by_dimension(queries, candidates, IntegerInnerProduct(), search)


def route_by_bounds(
    queries: DataFrame, candidates: DataFrame, k: int, pivots: int, tile: TileSize
) -> tuple[DataFrame, DataFrame]:
    """Return both inputs with ``groups``: one group per query, and for each candidate every group that may need it."""
    dimensions, _ = validate_dimensions(candidates, IntegerInnerProduct())
    query_df = select_valid_vectors(
        queries, IntegerInnerProduct(), dimensions
    ).distinct()
    candidate_df = select_valid_vectors(candidates, IntegerInnerProduct(), dimensions)
    sample = sample_vectors(
        query_df, query_df.count(), pivots * _SAMPLE_PER_PIVOT, dimensions
    )
    norm = sqrt(squared_length(col("vector")))
    norm_quantile = (
        candidate_df.agg(percentile_approx(norm, _USUAL_SHARE)).first()[0] or 1.0
    )
    max_norm = (
        candidate_df.where(norm <= _OUTLIER_FACTOR * norm_quantile)
        .agg(F.max(norm))
        .first()[0]
        or 1.0
    )
    cells = VoronoiCells(_choose_pivots(normalise_rows(sample), pivots), max_norm)
    query_df = store_routed(cells.locate(query_df, are_queries=True), "queries")
    nearest_candidates = _innermost(
        cells.locate(candidate_df.where(norm <= max_norm), are_queries=False), k + 1
    )

    summary = query_df.groupBy("cell").agg(
        F.max("distance").alias("radius"), F.count("*").alias("queries")
    )
    summary = (
        summary.toArrow()
        .to_pandas()
        .set_index("cell")
        .reindex(range(len(cells.pivots)), fill_value=0)
    )
    knn_bound = (
        _pivot_distance_bounds(cells.pivots, nearest_candidates, k + 1)
        + summary.radius.to_numpy()
    )
    search_radius = np.where(
        summary.queries > 0, summary.radius + knn_bound + _BOUND_TOLERANCE, -1.0
    )
    cell_to_group = _group_cells(cells.pivots, summary.queries.to_numpy(), tile.queries)
    membership = np.eye(cell_to_group.max() + 1, dtype=np.float32)[cell_to_group]

    def find_target_groups(batch: pa.Array) -> pa.Array:
        is_needed = (
            cells.distances(to_matrix(batch), are_queries=False) <= search_radius
        ).astype(np.float32) @ membership > 0
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_needed.sum(axis=1)),
            is_needed.nonzero()[1].astype(np.int32),
        )

    target_groups = batched_function(find_target_groups, "array<int>")("vector")
    all_groups = lit(np.unique(cell_to_group))
    groups = when(norm <= max_norm, target_groups).otherwise(all_groups)
    return (
        query_df.withColumn("groups", array(lit(cell_to_group)[col("cell")])),
        store_routed(candidate_df.withColumn("groups", groups), "routes"),
    )


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.sum(points**2, axis=1, keepdims=True)
        - 2 * points @ pivots.T
        + np.sum(pivots**2, axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    pivots = sample[:count].copy() if len(sample) else np.zeros((1, sample.shape[1]))
    for _ in range(_CENTROID_ITERATIONS):
        centroids = (
            pd.DataFrame(sample)
            .groupby(_distances(sample, pivots).argmin(axis=1))
            .mean()
        )
        pivots[centroids.index] = centroids
    return pivots


def _innermost(candidates: DataFrame, count: int) -> pd.DataFrame:
    """Collect each cell's ``count`` candidates nearest its pivot, prefiltered per task and deduplicated by id."""
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance", "vec_id"))
    nearest = candidates.select(
        "vec_id", "cell", "distance", rank.alias("place")
    ).where(col("place") <= count)
    return nearest.toArrow().to_pandas().drop_duplicates("vec_id")


def _pivot_distance_bounds(
    pivots: np.ndarray, nearest_candidates: pd.DataFrame, count: int
) -> np.ndarray:
    """Return a radius around each pivot that is guaranteed to contain ``count`` candidates with distinct ids."""
    if len(nearest_candidates) < count:
        return np.full(len(pivots), np.inf)
    upper_bounds = (
        _distances(pivots, pivots)[:, nearest_candidates.cell]
        + nearest_candidates.distance.to_numpy()
    )
    return np.partition(upper_bounds, count - 1, axis=1)[:, count - 1]


def _group_cells(
    pivots: np.ndarray, query_counts: np.ndarray, group_size: int
) -> np.ndarray:
    """Greedily group each seed cell with its nearest unassigned cells, up to about ``group_size`` queries per group."""
    groups = np.zeros(len(pivots), np.int32)
    unassigned = np.flatnonzero(query_counts)
    for group in range(len(pivots)):
        if not len(unassigned):
            break
        unassigned = unassigned[
            np.argsort(
                _distances(pivots[unassigned[:1]], pivots[unassigned])[0], kind="stable"
            )
        ]
        members, unassigned = np.split(
            unassigned,
            [
                max(
                    np.searchsorted(
                        np.cumsum(query_counts[unassigned]), group_size, "right"
                    ),
                    1,
                )
            ],
        )
        groups[members] = group
    return groups
