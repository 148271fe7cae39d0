"""Ranking and first-row selection without sorting a whole table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lag, struct

from wakeline.operators.blocks import (
    BLOCK,
    count_in_earlier_blocks,
    split_into_blocks,
    is_in_home_block,
)
from wakeline.sources.tables import create_small_dataframe, stage_table


def first_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_cols: Sequence[str],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Return ``order_cols`` and ``passthrough_cols`` from each key's first row, with the key's row count as ``reports``.

    ``order_cols`` must be unique within a key. Partial aggregation reduces hot keys before the shuffle.
    """
    first_row = F.min(struct(*order_cols, *passthrough_cols)).alias("_first")
    groups = df.groupBy(*keys).agg(first_row, count("*").alias("reports"))
    return groups.select(*groups.columns[: len(keys)], "_first.*", "reports")


def count_in_earlier_buckets(
    df: DataFrame, bucket_cols: Sequence[str], condition: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``: the number of rows matching ``condition`` in all preceding buckets.

    One count per bucket is collected to the driver, so the number of buckets must be fixed, not grow with the data.
    """
    counts = df.groupBy(*bucket_cols).agg(count_if(condition).alias(output_col))
    sorted_counts = sorted(counts.collect())
    offsets = [
        (*row[:-1], end - row[-1])
        for row, end in zip(sorted_counts, accumulate(row[-1] for row in sorted_counts))
    ]
    return df.join(
        broadcast(
            create_small_dataframe(df.sparkSession, offsets, counts.schema.toDDL())
        ),
        list(bucket_cols),
    )


def with_dense_codes(
    df: DataFrame, input_col: str, output_col: str, row_id: Sequence[str]
) -> DataFrame:
    """Add ``output_col``: the 0-based dense rank of ``input_col``, which must not contain nulls.

    The table is sorted in blocks, and each block counts the values that first appear in it. The unique ``row_id``
    lets a frequent value span multiple blocks.
    """
    order_cols = [input_col, *row_id]
    window = Window.partitionBy(BLOCK).orderBy(*order_cols)
    blocks = split_into_blocks(df, (), order_cols, df.count(), reach=1)
    flagged = blocks.withColumn(
        "_is_new", ~lag(input_col).over(window).eqNullSafe(col(input_col))
    ).filter(is_in_home_block())
    running_count = count_if("_is_new").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    staged = stage_table(
        flagged.select(*df.columns, BLOCK, "_is_new", running_count.alias("_seen")),
        "sorted-blocks",
    )
    with_offsets = count_in_earlier_blocks(staged, (), col("_is_new"), output_col)
    return with_offsets.select(
        *df.columns, (col(output_col) + col("_seen") - 1).alias(output_col)
    )
