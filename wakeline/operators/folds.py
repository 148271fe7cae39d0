"""Assign vessels to cross-validation folds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from wakeline.operators.ranking import count_in_earlier_buckets

FOLD_COUNT = 5
FOLD_SEED = 2019

# Vessels are hashed into this many buckets per stratum, so no single task sorts a whole class.
_SHUFFLE_BUCKETS = 4096


def with_folds(
    vessels: DataFrame,
    strata: Sequence[str] = (),
    num_folds: int = FOLD_COUNT,
    seed: int = FOLD_SEED,
) -> DataFrame:
    """Add ``fold`` by assigning vessels round-robin in pseudorandom order, one stratum at a time.

    Fold sizes differ by at most one, overall and within each stratum. ``strata`` must have low cardinality. The order
    comes from a seeded hash of the unique ``vessel_id``, so it doesn't depend on partitioning or input row order.
    """
    vessel_hash = xxhash64(lit(seed), "vessel_id")
    bucket_cols = [*strata, "_pile"]
    bucketed = vessels.withColumn("_pile", pmod(vessel_hash, lit(_SHUFFLE_BUCKETS)))
    with_offsets = count_in_earlier_buckets(bucketed, bucket_cols, lit(True), "_dealt")
    row_index = (
        col("_dealt")
        + row_number().over(
            Window.partitionBy(*bucket_cols).orderBy(vessel_hash, "vessel_id")
        )
        - 1
    )
    return with_offsets.select(
        *vessels.columns, (row_index % num_folds).cast("int").alias("fold")
    )
