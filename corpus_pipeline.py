"""Convert raw documents to training token ids: language filtering, two deduplication passes, mixing and tokenization.

Each stage takes the session, the previous stage's output and the input table directory. All but the last return
the ``documents`` schema. Every stage accepts nulls in any column, duplicate rows, extra columns and empty tables,
and processes each text without truncation.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, when

from wakeline.llm.jobs import (
    TRAINING_MIX,
    encode_with_digests,
    load_codec,
    read_documents,
)
from wakeline.llm.language import UNDETERMINED, fit_language_model, filter_by_language
from wakeline.llm.mixing import WORD_PATTERN, mix_sources
from wakeline.llm.near_duplicates import drop_near_duplicates
from wakeline.llm.repeats import remove_repeated_substrings
from wakeline.llm.rows import ROW, pack_rows, unpack_rows
from wakeline.llm.staging import persist_result, staging

# The predicted language must be at least as likely as all others combined.
MIN_LANGUAGE_SCORE = 0.5

_log = logging.getLogger(__name__)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and keep texts that are mainly in one known language.

    Drops null texts, empty texts and texts without letters. A missing ``lang`` alone does not drop a row. If no text
    containing a letter is labelled, there is no training data, so all rows are kept and a warning is logged.
    """
    model = fit_language_model(docs)
    if list(model.languages) == [UNDETERMINED]:
        _log.warning(
            "No document has a language to learn from, so none is filtered by language"
        )
        return docs
    return filter_by_language(docs, model, MIN_LANGUAGE_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Texts without words are never clustered and are kept. Rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte substring, update ``n_chars``, and drop texts left without any words.

    Rows with nothing removed pass through unchanged, even if their text is null or empty.
    """
    packed = pack_rows(docs, doc_id=col("doc_id"), text=col("text"))
    deduped = remove_repeated_substrings(
        packed.withColumn(ROW, col(ROW).withField("text", lit("")))
    )
    is_unchanged = size("removed") == 0
    n_chars = when(is_unchanged, col(ROW)["n_chars"]).otherwise(length("text"))
    return unpack_rows(
        deduped.filter(is_unchanged | col("text").rlike(WORD_PATTERN)),
        text=col("text"),
        n_chars=n_chars,
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to 1.5 times the input word count, with source weights cycling through 3, 1, 2.

    Each document appears at most twice and keeps its original id. A null source is ordered last.
    """
    return mix_sources(docs, TRAINING_MIX)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row of the mix and decode it again. Null or empty texts produce no tokens."""
    return encode_with_digests(docs, load_codec())


STAGES = [
    ("language_id", filter_languages),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mix_to_weights", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written as Parquet to the shared directory and read back."""
    docs = read_documents(spark, sf_dir)
    *preprocessing_stages, (_, final_transform) = STAGES
    with staging(spark, "corpus-stages") as materialize:
        for _, transform in preprocessing_stages:
            docs = materialize(transform(spark, docs, sf_dir))
        return persist_result(final_transform(spark, docs, sf_dir), "corpus")
