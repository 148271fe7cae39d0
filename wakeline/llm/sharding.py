"""Build size-balanced shards with longest-processing-time (LPT) scheduling (Graham, 1969).

Groups of rows that must stay together are processed largest first, and each is assigned to the least-loaded shard using
a min-heap. Equal-sized groups are interchangeable, so the scheduler only needs a histogram of group sizes. Sizes that
sum to ``n`` have fewer than ``sqrt(2 n) + 1`` distinct values. Group and row assignment is distributed.
"""

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
)

from wakeline.llm.rows import pack_rows, unpack_rows
from wakeline.llm.spread import salted_join, with_exclusive_prefix_sum
from wakeline.sources.workspace import cut_lineage


def assign_shards(
    df: DataFrame, shard_count: int, group: Column, size: Column, order: Column
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's consecutive index within its shard. Both are zero-based.

    Rows with the same ``group``, including null, are contiguous in one shard and sorted by ``order``. Pass a digest
    for long group values. A null or negative ``size`` counts as 0. Duplicate rows each get their own slot. Load ties
    go to the lowest shard id. The loads of any two shards differ by at most the size of the largest group.
    """
    if shard_count < 1:
        raise ValueError("There must be at least one shard")
    packed = pack_rows(
        df,
        group=struct(group.alias("value")),
        size=greatest(size.cast("long"), lit(0)),
        order=order,
    )
    packed = cut_lineage(packed.withColumn("row_id", monotonically_increasing_id()))
    group_loads = packed.groupBy("group").agg(F.sum("size").alias("load"))
    assigned = salted_join(
        packed,
        _assign_groups_to_shards(group_loads, shard_count),
        "group",
        spread_by="row_id",
    )
    indexed = with_exclusive_prefix_sum(
        assigned, "slot", lit(1), order=["group", "order", "row_id"], within=["shard"]
    )
    return unpack_rows(indexed, shard=col("shard"), slot=col("slot"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to new ``shard=<n>`` partitions, with file names sorting in slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


class ShardLoads:
    """A min-heap of ``(load, shard)`` pairs."""

    def __init__(self, shard_count: int):
        self.heap = [(0, shard) for shard in range(shard_count)]

    def deal(self, load: int, count: int) -> Counter[int]:
        """Assign each of ``count`` groups of size ``load`` to the least-loaded shard. Return the counts per shard."""
        if load == 0:
            return Counter({self.heap[0][1]: count})
        assigned = self._level_up(load, count) if count > len(self.heap) else Counter()
        for _ in range(count - assigned.total()):
            min_load, shard = self.heap[0]
            heapq.heapreplace(self.heap, (min_load + load, shard))
            assigned[shard] += 1
        return assigned

    def _level_up(self, load: int, count: int) -> Counter[int]:
        """Assign groups in bulk, filling all shards to the highest load level reachable with ``count`` groups."""

        def count_groups_needed(level: int) -> Counter[int]:
            return Counter(
                {
                    shard: -((shard_load - level) // load)
                    for shard_load, shard in self.heap
                    if shard_load < level
                }
            )

        levels = range(self.heap[0][0], self.heap[0][0] + load * count + 1)
        assigned = count_groups_needed(
            levels[
                bisect_right(
                    levels, count, key=lambda level: count_groups_needed(level).total()
                )
                - 1
            ]
        )
        self.heap = sorted(
            (shard_load + load * assigned[shard], shard)
            for shard_load, shard in self.heap
        )
        return assigned


def _assign_groups_to_shards(group_loads: DataFrame, shard_count: int) -> DataFrame:
    """Return each group's shard. Among groups of equal load, ``shards[i]`` gets the rank range ending at ``ends[i]``."""

    def assign_largest_first(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        loads = ShardLoads(shard_count)
        for batch in batches:
            assigned = list(
                map(loads.deal, batch["load"].to_pylist(), batch["count"].to_pylist())
            )
            shards = pa.array(
                [list(counts) for counts in assigned], pa.list_(pa.int32())
            )
            ends = pa.array(
                [list(accumulate(counts.values())) for counts in assigned],
                pa.list_(pa.int64()),
            )
            yield pa.record_batch(
                {"load": batch["load"], "shards": shards, "ends": ends}
            )

    ranked = with_exclusive_prefix_sum(
        group_loads, "turn", lit(1), order=["group"], within=["load"]
    )
    histogram = (
        ranked.groupBy("load").count().repartition(1).sortWithinPartitions(desc("load"))
    )
    allocations = histogram.mapInArrow(
        assign_largest_first, "load long, shards array<int>, ends array<long>"
    )
    shard = expr("shards[size(filter(ends, last -> last <= turn))]")
    return salted_join(ranked, allocations, "load", spread_by="turn").select(
        "group", shard.alias("shard")
    )
