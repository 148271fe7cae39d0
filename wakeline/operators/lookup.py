"""Join a lookup table with unique keys onto a large table whose join keys may be skewed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from wakeline.columns import quoted
from wakeline.session import max_broadcast_rows
from wakeline.sources.workspace import cut_lineage

# After excluding the N most frequent keys, no remaining key accounts for more than 1/N of the rows.
_MAX_HOT_KEYS = 10_000

# Bytes of string or binary data that count as one extra row when estimating broadcast size.
_BYTES_PER_ROW = 128


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table with unique ``keys`` and at most ``size`` rows."""

    table: DataFrame
    keys: Sequence[str]
    size: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Materialise the table and estimate its size as the row count plus an allowance for string and binary data."""
        materialised = cut_lineage(table)
        text_cols = (
            quoted(name)
            for name, dtype in materialised.dtypes
            if dtype in ("string", "binary")
        )
        text_bytes = (
            " + ".join(f"coalesce(sum(octet_length({name})), 0)" for name in text_cols)
            or "0"
        )
        return cls(
            materialised,
            keys,
            materialised.selectExpr(
                f"count(*) + ({text_bytes}) DIV {_BYTES_PER_ROW}"
            ).first()[0],
        )

    def join_onto(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Run a skew-aware ``df.join(table, keys, how)`` for an inner, left, semi or anti join.

        A small lookup table is broadcast. For a large one, only the hot keys' entries are broadcast, so their rows
        avoid a shuffle, while the remaining rows use an evenly distributed shuffle join. This scans ``df`` three
        times, so it should be cheap to read.
        """
        keys = list(self.keys)
        broadcast_limit = max_broadcast_rows(df.sparkSession)
        if self.size <= broadcast_limit:
            return df.join(broadcast(self.table), keys, how)
        key_counts = df.groupBy(keys).count().orderBy(desc("count"))
        hot_keys = broadcast(
            cut_lineage(
                key_counts.limit(min(broadcast_limit, _MAX_HOT_KEYS)).select(keys)
            )
        )
        hot_entries = broadcast(self.table.join(hot_keys, keys, "left_semi"))
        hot_joined = df.join(hot_keys, keys, "left_semi").join(hot_entries, keys, how)
        cold_joined = df.join(hot_keys, keys, "left_anti").join(self.table, keys, how)
        return hot_joined.unionByName(cold_joined)
