"""Compute corpus word counts and score documents with an add-one smoothed unigram model.

Text is tokenised on ASCII whitespace, with A to Z lowercased. Each document ends with one end-of-sequence (EOS) token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    length,
    lit,
    log10,
    log2,
)

from wakeline.llm.arrays import byte_lengths, slices_by_bytes
from wakeline.llm.rows import ROW, document_key, pack_rows, text_bytes, unpack_rows
from wakeline.llm.spread import join_spread_by_sample
from wakeline.llm.staging import persist_result

# Limits on row count and word length for the frequent-word lookup table, which is shipped in the task closure.
FREQUENT_WORDS = 200_000
_LONGEST_FREQUENT_WORD = 64

SLICE_BYTES = 2**23

# Fraction of documents sampled to detect skewed join keys among the remaining words. It never affects a score.
_SAMPLE_FRACTION = 0.01


@dataclass(frozen=True)
class WordCounts:
    """A persisted ``table`` of each ``word`` and its ``count``, plus corpus totals. The table excludes EOS tokens."""

    table: DataFrame
    words: int
    distinct_words: int
    documents: int

    @classmethod
    def of(cls, docs: DataFrame) -> "WordCounts":
        """Count the words across all rows. A null text contributes only its EOS token."""

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in slices_by_bytes(batch["text"], SLICE_BYTES):
                    _, words = split_words(batch["text"][chunk])
                    yield pa.record_batch(
                        words.value_counts().flatten(), ["word", "count"]
                    )

        partial_counts = docs.select(text_bytes().alias("text")).mapInArrow(
            count_words, "word binary, count long"
        )
        table = persist_result(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            "word-counts",
        )
        total_words, distinct_words = table.agg(F.sum("count"), count("*")).first()
        return cls(table, total_words or 0, distinct_words, docs.count())

    @property
    def tokens(self) -> int:
        return self.words + self.documents

    @property
    def distinct_tokens(self) -> int:
        return self.distinct_words + (self.documents > 0)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenise binary texts, returning each word's document index and a flat array of the words."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string())))
    words = tokens.flatten().view(pa.binary())
    is_word = byte_lengths(words) > 0
    return np.repeat(np.arange(len(texts)), tokens.value_lengths().to_numpy())[
        is_word
    ], words.filter(is_word)


def with_word_scores(
    docs: DataFrame,
    counts: WordCounts,
    max_frequent_words: int = FREQUENT_WORDS,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score`` (add-one smoothed log10 probability).

    A null or blank text has only its EOS token. With empty counts, every token is unknown and has probability 1.
    Duplicate rows get the same result. Frequent words use a map-side lookup; only the rest are shuffled, in a join
    that spreads skewed words across tasks. The text column is shuffled only if ``keep_text`` is set.
    """
    short_words = counts.table.filter(length("word") <= _LONGEST_FREQUENT_WORD)
    lookup = _get_frequent_words(short_words, max_frequent_words)
    keyed_docs = docs.select(document_key().alias("key"), text_bytes().alias("text"))
    key_ddl = f"key {keyed_docs.schema['key'].dataType.simpleString()}"
    schema = (
        f"{key_ddl}, word binary, uses long, rows long, known long, log_counts double"
    )
    terms, sampled_terms = (
        df.mapInArrow(lambda batches: _lookup_frequent_words(batches, lookup), schema)
        for df in (keyed_docs, keyed_docs.sample(_SAMPLE_FRACTION, seed=0))
    )
    rare_count = coalesce("count", lit(0))
    doc_totals = (
        join_spread_by_sample(
            terms, sampled_terms, counts.table, "word", spread_by="key"
        )
        .groupBy("key")
        .agg(
            expr("sum(uses) DIV sum(rows) + 1").alias("n_tokens"),
            expr("sum(known + IF(count > 0, uses, 0)) DIV sum(rows)").alias("known"),
            (
                F.sum(col("log_counts") + col("uses") * log10(rare_count + 1))
                / F.sum("rows")
            ).alias("log_counts"),
        )
    )
    packed = pack_rows(docs, key=document_key())
    packed = (
        packed if keep_text else packed.withColumn(ROW, col(ROW).dropFields("text"))
    )
    scored = packed.join(persist_result(doc_totals, "word-scores"), "key")
    log_total = math.log10(counts.tokens + counts.distinct_tokens + 1)
    return unpack_rows(
        scored,
        n_tokens=col("n_tokens"),
        n_known=col("known") + int(counts.documents > 0),
        base_score=col("log_counts")
        + math.log10(counts.documents + 1)
        - col("n_tokens") * log_total,
    )


def _get_frequent_words(table: DataFrame, limit: int) -> pa.Table:
    """Collect the most frequent words, using the lowest power-of-two count threshold that keeps at most ``limit``."""
    log2_bucket = floor(log2("count"))
    histogram = sorted(
        table.groupBy(log2_bucket).agg(count("*")).collect(), reverse=True
    )
    bucket_count = np.searchsorted(
        np.cumsum([word_count for _, word_count in histogram]), limit, "right"
    )
    return table.filter(
        log2_bucket.isin([bucket for bucket, _ in histogram[:bucket_count]])
    ).toArrow()


def _lookup_frequent_words(
    batches: Iterator[pa.RecordBatch], lookup: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document aggregating its frequent words, plus one for each of its other distinct words.

    An aggregate row has a placeholder join key: a space followed by the document key. It matches no word and avoids skew.
    """
    known_words = lookup["word"].combine_chunks()
    log_counts = np.log10(lookup["count"].to_numpy() + 1.0)
    for batch in (
        batch[chunk]
        for batch in batches
        for chunk in slices_by_bytes(batch["text"], SLICE_BYTES)
    ):
        doc_indices, words = split_words(batch["text"])
        word_ids = pc.index_in(words, known_words).fill_null(-1).to_numpy()
        is_frequent = word_ids >= 0
        known = np.bincount(doc_indices[is_frequent], minlength=len(batch))
        sums = np.bincount(
            doc_indices[is_frequent], log_counts[word_ids[is_frequent]], len(batch)
        ).astype(np.float64)
        placeholders = pa.array(
            [
                " {doc_id} {text_hash:x}".format_map(key)
                for key in batch["key"].to_pylist()
            ],
            pa.binary(),
        )
        yield pa.record_batch(
            dict(
                key=batch["key"],
                word=placeholders,
                uses=known,
                rows=np.ones_like(known),
                known=known,
                log_counts=sums,
            )
        )
        rare = words.filter(~is_frequent).dictionary_encode()
        pairs, freqs = np.unique(
            doc_indices[~is_frequent] << 32 | rare.indices.to_numpy(),
            return_counts=True,
        )
        key, word, zeros = (
            batch["key"].take(pairs >> 32),
            rare.dictionary.take(pairs & 0xFFFFFFFF),
            np.zeros_like(freqs),
        )
        yield pa.record_batch(
            dict(
                key=key,
                word=word,
                uses=freqs,
                rows=zeros,
                known=zeros,
                log_counts=zeros * 0.0,
            )
        )
