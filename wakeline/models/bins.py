"""Quantile binning of features, so that candidate split thresholds are not recomputed for every tree.

Each fold's model has its own bin edges: ``edges[fold, f, b]`` is the upper bound of bin ``b`` of feature ``f``. Edges
are quantiles of the training folds only, so held-out tracks do not leak into the model's thresholds.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

from wakeline.functions.batched import batched_function
from wakeline.models.matrix import IDENTITY_COLUMNS, Matrix
from wakeline.sources.workspace import cut_lineage

# Stay below 128 groups, where Spark falls back from hash-based to sort-based aggregation of the sketches and spills.
_FEATURES_PER_BATCH = 104


def bin_edges(matrix: Matrix, bin_count: int) -> np.ndarray:
    """Compute the bin edges for every fold."""
    # Fixed partitioning and sort order make the approximate quantiles deterministic.
    partitioned = matrix.rows.dropna(subset="fold").repartition(
        matrix.partition_count, "vessel_id"
    )
    labelled = cut_lineage(
        partitioned.sortWithinPartitions("vessel_id").select("fold", "values")
    )
    probabilities = ", ".join(f"{i / bin_count}D" for i in range(1, bin_count))
    quantiles = expr(
        f"percentile_approx(value, array({probabilities}), {10 * bin_count})"
    )

    def compute_fold_edges(fold: int) -> list[list[float]]:
        train_df = labelled.filter(col("fold") != fold)
        edges = []
        for start in range(1, len(matrix.features) + 1, _FEATURES_PER_BATCH):
            values = train_df.select(
                posexplode(F.slice("values", start, _FEATURES_PER_BATCH)).alias(
                    "place", "value"
                )
            )
            edges += [
                feature_edges
                for _, feature_edges in sorted(
                    values.groupBy("place").agg(quantiles).collect()
                )
            ]
        return edges

    return np.array(matrix.in_parallel(compute_fold_edges, range(matrix.fold_count)))


def with_bins(df: DataFrame, edges: np.ndarray) -> DataFrame:
    """Return one row per track and ``model`` (the held-out fold), with ``IDENTITY_COLUMNS`` and ``bins``."""
    fold_count, feature_count, _ = edges.shape

    def to_bins(values: pa.Array) -> pa.Array:
        columns = values.flatten().to_numpy().reshape(len(values), feature_count).T
        bins = np.array(
            [
                [np.searchsorted(*pair) for pair in zip(fold_edges, columns)]
                for fold_edges in edges
            ],
            np.int16,
        )
        by_model = pa.ListArray.from_arrays(
            np.arange(0, bins.size + 1, feature_count), bins.transpose(2, 0, 1).ravel()
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(by_model) + 1, fold_count), by_model
        )

    binned = df.select(
        *IDENTITY_COLUMNS,
        batched_function(to_bins, "array<array<smallint>>")("values").alias("bins"),
    )
    return binned.select(*IDENTITY_COLUMNS, posexplode("bins").alias("model", "bins"))
