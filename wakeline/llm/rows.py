"""Helpers for building row keys and passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    unhex,
    xxhash64,
)

ROW = "_row"


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def digest(content: Column) -> Column:
    """Return a 16-byte content hash for use as a join or grouping key."""
    return unhex(substring(sha2(content, 256), 1, 32))


def document_key() -> Column:
    """Return a non-null composite key of ``doc_id`` and text hash, which distinguishes rows that differ in either."""
    return struct(
        col("doc_id").alias("doc_id"), xxhash64(text_bytes()).alias("text_hash")
    )


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in the open interval (0, 1). The result is deterministic across retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2**52


def pack_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack all input columns into a single ``ROW`` struct, and add the temporary columns alongside it."""
    return df.select(
        struct("*").alias(ROW),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unpack_rows(packed: DataFrame, **results: Column) -> DataFrame:
    """Restore the packed columns and append the result columns, replacing any input column of the same name."""
    # Compute the results first, or a reference to a temporary column could resolve to an unpacked one of the same name.
    computed = packed.select(
        ROW, *(column.alias(f"{ROW}_{name}") for name, column in results.items())
    )
    input_names = packed.schema[ROW].dataType.names
    columns = {
        name.lower() if name.lower() in results else name: col(ROW)[name]
        for name in input_names
    }
    columns |= {name: col(f"{ROW}_{name}") for name in results}
    return computed.select(*(column.alias(name) for name, column in columns.items()))
