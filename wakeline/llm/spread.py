"""Skew-resistant joins, group aggregates and prefix sums for data where one key can hold most of the rows.

Keys must not be null. Most functions scan their input twice, so it should be materialised or cheap to recompute.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from wakeline.sources.workspace import cut_lineage

_SALT = "_salt"
_RANGE = "_range"
_OFFSET = "_offset"

# After salting the N most frequent keys, no remaining key holds more than about 1/N of the rows.
_MAX_HOT_KEYS = 1000


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``rows`` to a lookup table that has one row per key.

    Rows are salted by ``spread_by``, and each lookup row is replicated only for the salts that occur with its key.
    """
    salted = _with_salt(rows, spread_by)
    salted_lookup = salted.select(key, _SALT).distinct().join(table, key)
    return salted.join(salted_lookup, [key, _SALT], how).drop(_SALT)


def join_spread_by_sample(
    rows: DataFrame, sample: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join like :func:`salted_join`, but scan ``rows`` once and salt only the hot keys found in ``sample``."""
    key_counts = sample.groupBy(xxhash64(key).alias("hash")).count().filter("count > 1")
    hot_hashes = ", ".join(
        f"{row.hash}L"
        for row in key_counts.orderBy(desc("count")).limit(_MAX_HOT_KEYS).collect()
    )
    salt_count = expr(
        f"IF(xxhash64({key}) IN ({hot_hashes or 'NULL'}), {_partition_count(rows)}L, 1L)"
    )
    salted_lookup = table.withColumn(_SALT, explode(sequence(lit(0), salt_count - 1)))
    return (
        rows.withColumn(_SALT, pmod(xxhash64(spread_by), salt_count))
        .join(salted_lookup, [key, _SALT], "left")
        .drop(_SALT)
    )


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    spread_by: str,
    **aggregates: tuple[Callable[..., Column], Column | str],
) -> DataFrame:
    """Add aggregates over each row's group, given as ``name=(function, column)`` with ``sum``, ``min`` or ``max``."""
    salted = _with_salt(rows, spread_by)
    partials = salted.groupBy(key, _SALT).agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items())
    )
    key_window = Window.partitionBy(key)
    totals = partials.withColumns(
        {
            name: agg_fn(name).over(key_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(totals, [key, _SALT]).drop(_SALT)


def with_exclusive_prefix_sum(
    rows: DataFrame,
    output_col: str,
    value: Column,
    order: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of each ``within`` group. ``order`` must be unique per group.

    The input is range-partitioned on these columns alone, so a retried task sends each row to the same partition.
    Only the first group in a partition can start in an earlier one, so fewer offsets are broadcast than there are
    shuffle partitions.
    """
    num_partitions = _partition_count(rows)
    partitioned = rows.repartitionByRange(num_partitions, *within, *order)
    materialised = cut_lineage(partitioned.withColumn(_RANGE, spark_partition_id()))
    partition_cols = [_RANGE, *within]
    preceding_ranges = (
        Window.partitionBy(*within)
        .orderBy(_RANGE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = materialised.groupBy(partition_cols).agg(F.sum(value).alias(_OFFSET))
    offsets = totals.withColumn(_OFFSET, F.sum(_OFFSET).over(preceding_ranges)).filter(
        col(_OFFSET).isNotNull()
    )
    joined = materialised.repartitionById(num_partitions, col(_RANGE)).join(
        broadcast(offsets), partition_cols, "left"
    )
    prefix_sum = coalesce(F.sum(value).over(preceding_rows), lit(0)) + coalesce(
        _OFFSET, lit(0)
    )
    return joined.withColumn(output_col, prefix_sum).drop(_RANGE, _OFFSET)


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn(
        _SALT, pmod(xxhash64(spread_by), lit(_partition_count(rows)))
    )


def _partition_count(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
