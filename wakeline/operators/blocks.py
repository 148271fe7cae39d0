"""Range-partition ordered groups that are too large for one task into consecutive blocks.

Randomly sampled rows serve as *markers*. A row's block is derived from the number of markers at or before it, so blocks
are balanced however the sort keys are distributed. Markers are real rows, so an overlap of ``n`` markers includes at
least ``n`` rows of the adjacent block, giving window functions the neighbouring rows they need. Sampling affects only
how the work is partitioned, never the result.

When there are too many markers to broadcast, they are grouped into *pages*, as in a skip list: a random subsample maps
each row to its page, which is attached with a shuffle join. This keeps blocks within the group row limit at any scale.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    rand,
    sort_array,
    struct,
)

from wakeline.operators.lookup import Lookup
from wakeline.session import max_group_rows
from wakeline.sources.workspace import cut_lineage

BLOCK = "_block"
HOME_BLOCK = "_home_block"
LAST_BLOCK = "_last_block"
GROUP_POSITION = "_place_in_group"

# Small blocks hash evenly across tasks. They can grow to half the group row limit to avoid paging the markers.
_BLOCK_ROWS = 10_000
_MARKERS_PER_BLOCK = 128

MAX_BROADCAST_MARKS = 2**17
MARKS_PER_PAGE = 1024


def split_into_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int,
    reach: int = 0,
) -> DataFrame:
    """Assign each row a ``BLOCK`` within its group. ``row_count`` is an upper bound on the total number of rows.

    If ``reach`` is positive, rows near a boundary are replicated into the blocks around their ``HOME_BLOCK``, up to
    ``LAST_BLOCK``, so that every row has ``reach`` neighbours on either side within its home block.
    """
    unpaged_rows = max(
        _BLOCK_ROWS, row_count * _MARKERS_PER_BLOCK / MAX_BROADCAST_MARKS
    )
    block_rows = math.ceil(min(unpaged_rows, max_group_rows(rows.sparkSession) / 2))
    markers_per_block = min(_MARKERS_PER_BLOCK, math.ceil(block_rows / 2))

    keyed = rows.withColumn(
        "_place", struct(*order) if len(order) > 1 else col(order[0])
    )
    markers = keyed.filter(rand(seed=0) < markers_per_block / block_rows).select(
        *keys, "_place"
    )
    ranked = _count_preceding_markers(
        keyed, markers, keys, math.ceil(row_count * markers_per_block / block_rows)
    )
    return ranked.selectExpr(
        *rows.columns, *_block_columns("_passed", markers_per_block, reach)
    )


def split_by_position(rows: DataFrame, reach: int = 0) -> DataFrame:
    """Like :func:`split_into_blocks`, but use each row's zero-based ``GROUP_POSITION`` instead of sampled markers."""
    block_rows = math.ceil(min(_BLOCK_ROWS, max_group_rows(rows.sparkSession) / 2))
    return rows.selectExpr("*", *_block_columns(GROUP_POSITION, block_rows, reach))


def _block_columns(rank_col: str, block_size: int, reach: int) -> list[str]:
    first = f"greatest({rank_col} - {reach}, 0) DIV {block_size}"
    last = f"({rank_col} + {reach}) DIV {block_size}"
    explode_sql = f"explode(sequence({first}, {last})) AS {BLOCK}"
    return [
        f"{rank_col} DIV {block_size} AS {HOME_BLOCK}",
        f"{last} AS {LAST_BLOCK}",
        explode_sql,
    ]


def _count_preceding_markers(
    rows: DataFrame, markers: DataFrame, keys: Sequence[str], max_markers: int
) -> DataFrame:
    """Add ``_passed``, the number of markers in the row's group at or before its sort key (``_place``)."""
    sorted_markers = sort_array(collect_list("_place")).alias("_marks")
    if max_markers <= MAX_BROADCAST_MARKS:
        lookup = cut_lineage(markers.groupBy(*keys).agg(sorted_markers))
        rows = (
            rows.join(broadcast(lookup), list(keys), "left")
            if keys
            else rows.withColumn("_marks", lookup.scalar())
        )
        # Leave headroom, since the random sample can be larger than expected.
        return _binary_search_markers(rows, 2 * max_markers)

    markers = cut_lineage(markers)
    page_starts = cut_lineage(
        markers.filter(rand(seed=max_markers) < 1 / MARKS_PER_PAGE)
    )

    def with_page(df: DataFrame) -> DataFrame:
        ranked = _count_preceding_markers(
            df, page_starts, keys, math.ceil(max_markers / MARKS_PER_PAGE)
        )
        return ranked.withColumnRenamed("_passed", "_page")

    page_keys = [*keys, "_page"]
    pages = cut_lineage(
        with_page(markers)
        .groupBy(page_keys)
        .agg(sorted_markers, count("*").alias("_held"))
    )
    page_offset = F.sum("_held").over(Window.partitionBy(*keys).orderBy("_page")) - col(
        "_held"
    )
    offsets = pages.select(*page_keys, page_offset.alias("_earlier"))
    max_page_size = pages.agg(F.max("_held")).first()[0] or 0
    page_ranked = _binary_search_markers(
        with_page(rows).join(
            cut_lineage(pages.join(offsets, page_keys)), page_keys, "left"
        ),
        max_page_size,
    )
    return page_ranked.withColumn(
        "_passed", expr("_passed + coalesce(_earlier, 0)")
    ).drop("_page", "_held", "_earlier")


def _binary_search_markers(rows: DataFrame, max_markers: int) -> DataFrame:
    """Binary search the sorted ``_marks`` array, using one projection per step to stay in generated code."""
    rows = rows.withColumn("_passed", lit(0))
    for power in reversed(range(max_markers.bit_length())):
        stride = 2**power
        can_advance = f"get(_marks, _passed + {stride - 1}) <= _place"
        rows = rows.withColumn(
            "_passed", expr(f"_passed + IF({can_advance}, {stride}, 0)")
        )
    return rows.drop("_marks")


def is_in_home_block() -> Column:
    """Return a predicate that is true for a row in its home block and false for its overlap copies."""
    return col(BLOCK) == col(HOME_BLOCK)


def merge_blocks(rows: DataFrame) -> DataFrame:
    """Drop the overlap copies and helper columns added by :func:`split_into_blocks`."""
    return rows.filter(is_in_home_block()).drop(BLOCK, HOME_BLOCK, LAST_BLOCK)


def sum_of_earlier_blocks(value_col: str, keys: Sequence[str]) -> Column:
    """Return the sum of ``value_col`` over the group's preceding blocks. Expects one row per block."""
    return F.sum(value_col).over(Window.partitionBy(*keys).orderBy(BLOCK)) - col(
        value_col
    )


def count_in_earlier_blocks(
    rows: DataFrame, keys: Sequence[str], condition: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the number of rows matching ``condition`` in the group's preceding blocks."""
    counts = rows.groupBy(*keys, BLOCK).agg(count_if(condition).alias(output_col))
    offsets = counts.withColumn(
        output_col, sum_of_earlier_blocks(output_col, keys)
    ).filter(col(output_col) > 0)
    return (
        Lookup.of(offsets, [*keys, BLOCK])
        .join_onto(rows, "left")
        .fillna({output_col: 0})
    )
