"""Helpers for building small synthetic test corpora."""

import os
import random
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeline.sources.tables import create_small_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Extra columns whose names collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "_row",
    "_salt",
    "_range",
    "key",
    "bytes",
    "node",
    "group",
    "rank",
    "word",
    "count",
    "guess",
    "odd.name",
)


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows. ``lang``, ``source`` and ``n_chars`` are null if omitted."""
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def sort_rows_null_safe(rows: Sequence) -> list[tuple]:
    """Return the rows as tuples, sorted by ``repr`` so that nulls are comparable."""
    return sorted(map(tuple, rows), key=repr)


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)
