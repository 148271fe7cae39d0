"""Exact counts of token id pairs, stored as dense vectors indexed by minimal perfect hash functions.

Pairs are sharded by their first id, and one task builds each shard's hash function from its distinct pairs. Partial
counts are then scattered into vectors by slot, and each shard's vectors are summed with a tree aggregation.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
)

from wakeline.llm.arrays import lengths_to_offsets
from wakeline.llm.perfect_hash import PerfectHash
from wakeline.llm.staging import persist_result, staging
from wakeline.sources.tables import publish_table, read_published

# A pair is packed into one integer, with the second id in this many low bits.
ID_BITS = 32

_FUNCTION_SCHEMA = "shard long, " + ", ".join(
    f"{name} array<long>" for name in PerfectHash._fields
)
_VECTOR_SCHEMA = "shard long, branch long, counts array<long>"

# Maps a shard to its PerfectHash fields, its counts, and a mask of the counts that are the maximum for their first id.
ShardTables = Mapping[int, tuple[np.ndarray, ...]]


@dataclass(frozen=True)
class CountLayout:
    """Partitioning and batch size settings. They don't affect the resulting counts."""

    pairs_per_shard: int = 2**15
    # Approximate number of partial counts per vector, and the fan-in of the tree aggregation.
    rows_per_vector: int = 2**18
    vectors_per_sum: int = 16
    # Number of pairs per broadcast batch. A batch may exceed this by at most one shard.
    pairs_per_portion: int = 2**22


@dataclass(frozen=True)
class PairCounts:
    """Pair counts persisted as ``shards``, each with its hash function, keys and counts."""

    shards: DataFrame
    shard_count: int
    layout: CountLayout

    @classmethod
    def of(
        cls, partial_counts: DataFrame, layout: CountLayout = CountLayout()
    ) -> "PairCounts":
        """Sum ``count`` by ``pair``. The input is evaluated only once."""
        with staging(partial_counts.sparkSession, "pair-counts") as stage:
            partial = stage(partial_counts.withColumn("task", spark_partition_id()))
            distinct = stage(partial.select("pair").distinct())
            shard_count = math.ceil(distinct.count() / layout.pairs_per_shard) or 1
            shard = (shiftright("pair", ID_BITS) % shard_count).alias("shard")
            hash_fns = stage(
                distinct.select(shard, "pair")
                .groupBy("shard")
                .applyInArrow(_build_perfect_hash, _FUNCTION_SCHEMA)
            )

            branch_count = (
                math.ceil(partial.count() / shard_count / layout.rows_per_vector) or 1
            )
            salted = partial.select(
                shard,
                (col("task") % branch_count).cast("long").alias("branch"),
                "pair",
                "count",
            )
            replicas = hash_fns.withColumn(
                "branch", explode(sequence(lit(0).cast("long"), lit(branch_count - 1)))
            )
            leaves = salted.groupBy("shard", "branch").cogroup(
                replicas.groupBy("shard", "branch")
            )
            vectors = leaves.applyInArrow(_scatter_counts, _VECTOR_SCHEMA)
            while branch_count > 1:
                branch_count = math.ceil(branch_count / layout.vectors_per_sum)
                grouped = vectors.withColumn(
                    "branch", col("branch") % branch_count
                ).groupBy("shard", "branch")
                vectors = grouped.applyInArrow(_add_vectors, _VECTOR_SCHEMA)
            shards = hash_fns.join(vectors.drop("branch").hint("merge"), "shard")
            return cls(persist_result(shards, "pair-counts"), shard_count, layout)

    @classmethod
    def from_saved(
        cls, spark: SparkSession, path: str, layout: CountLayout = CountLayout()
    ) -> "PairCounts":
        """Load the latest counts written by :meth:`save`, along with their prebuilt hash functions."""
        shards = read_published(spark, path)
        return cls(shards, shards.schema["shard"].metadata["count"], layout)

    def save(self, path: str) -> None:
        """Publish the shards as a new table version."""
        publish_table(
            self.shards.withMetadata("shard", {"count": self.shard_count}), path
        )

    def plus(self, other: "PairCounts") -> "PairCounts":
        """Merge the counts of two corpora without realigning them. Either may be empty."""
        return self.of(self._pairs().union(other._pairs()), self.layout)

    def as_rows(self) -> DataFrame:
        """Return one row per pair, with ``a_id``, ``b_id`` and ``count``."""
        return self._pairs().selectExpr(
            f"pair >> {ID_BITS} AS a_id", f"pair % {2**ID_BITS} AS b_id", "count"
        )

    def best_partners(self) -> DataFrame:
        """Map each observed ``a_id`` to its most frequent ``b_id``, breaking ties by the lowest ``b_id``.

        ``share`` is the pair's fraction of the total count for the ``a_id``, and serves as a confidence score.
        """
        best = F.min(struct((-col("count")).alias("rarity"), "b_id", "count")).alias(
            "best"
        )
        by_id = self.as_rows().groupBy("a_id").agg(best, F.sum("count").alias("total"))
        return by_id.selectExpr(
            "a_id", "best.b_id", "best.count", "best.count / total AS share"
        )

    def portions(self) -> list[list[int]]:
        """Group the shard ids into batches small enough to broadcast. Always returns at least one batch."""
        sizes = sorted(self.shards.select("shard", F.size("keys")).collect())
        offsets = dict(
            zip(
                (shard for shard, _ in sizes),
                lengths_to_offsets([size for _, size in sizes]).tolist(),
            )
        )
        batches = groupby(
            offsets, lambda shard: offsets[shard] // self.layout.pairs_per_portion
        )
        return [list(shard_ids) for _, shard_ids in batches] or [[]]

    def load(self, shard_ids: list[int]) -> ShardTables:
        """Collect one batch from :meth:`portions` to the driver, for use with :func:`lookup_pair_counts`."""
        tables = {}
        for shard, (*hash_fields, counts) in _iter_shard_arrays(
            self.shards.filter(col("shard").isin(shard_ids)).toArrow()
        ):
            _, first_id_index = np.unique(
                PerfectHash(*hash_fields).keys >> ID_BITS, return_inverse=True
            )
            max_counts = np.zeros_like(counts)
            np.maximum.at(max_counts, first_id_index, counts)
            tables[shard] = (*hash_fields, counts, counts == max_counts[first_id_index])
        return tables

    def _pairs(self) -> DataFrame:
        return self.shards.select(inline(arrays_zip("keys", "counts"))).toDF(
            "pair", "count"
        )


def lookup_pair_counts(
    pairs: np.ndarray, shard_tables: ShardTables, shard_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's count and whether it is the maximum for its first id; 0 and false if not in ``shard_tables``."""
    pair_counts = np.zeros(len(pairs), np.int64)
    is_best = np.zeros(len(pairs), bool)
    shard_ids = (pairs >> ID_BITS) % shard_count
    order = np.argsort(shard_ids)
    offsets = lengths_to_offsets(np.bincount(shard_ids, minlength=shard_count))
    for shard, (*hash_fields, counts, best_mask) in shard_tables.items():
        indices = order[offsets[shard] : offsets[shard + 1]]
        slots = PerfectHash(*hash_fields).slots(pairs[indices])
        matched = indices[slots >= 0]
        slots = slots[slots >= 0]
        pair_counts[matched], is_best[matched] = counts[slots], best_mask[slots]
    return pair_counts, is_best


def _build_perfect_hash(pairs: pa.Table) -> pa.Table:
    hash_fn = PerfectHash.of(pairs["pair"].to_numpy())
    return pa.table(
        {
            "shard": pairs["shard"][:1],
            **{name: [field] for name, field in hash_fn._asdict().items()},
        }
    )


def _scatter_counts(partial: pa.Table, copy: pa.Table) -> pa.Table:
    ((_, hash_fields),) = _iter_shard_arrays(copy.drop_columns("branch"))
    hash_fn = PerfectHash(*hash_fields)
    slots = hash_fn.slots(partial["pair"].to_numpy())
    counts = np.zeros_like(hash_fn.keys)
    if (slots < 0).any():
        raise KeyError("A counted pair is missing from its hash function")
    np.add.at(counts, slots, partial["count"].to_numpy())
    return copy.select(["shard", "branch"]).append_column("counts", pa.array([counts]))


def _add_vectors(vectors: pa.Table) -> pa.Table:
    total = sum(vector.values.to_numpy() for vector in vectors["counts"])
    return vectors.select(["shard", "branch"])[:1].append_column(
        "counts", pa.array([total])
    )


def _iter_shard_arrays(shards: pa.Table) -> Iterator[tuple[int, list[np.ndarray]]]:
    for shard, *fields in zip(*shards.columns):
        yield shard.as_py(), [field.values.to_numpy() for field in fields]
