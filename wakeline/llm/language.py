"""Identify languages with a string kernel and one-versus-rest kernel ridge regression.

The kernel counts the character n-grams, up to a maximum length, that two passages share, normalised so that
self-similarity is 1. The Nystroem approximation expresses each language's score in terms of kernel values against a
few hundred *landmark* passages. Tasks compute partial sums of the normal equations, so the driver only has to solve a
small system.

Presence features saturate on long texts, so each text is split into passages and scored by their length-weighted mean.
Short texts score low for every language, so the final score is a softmax that compares the top language with the rest.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, create_map, lit, row_number

from wakeline.llm.arrays import make_text_udf
from wakeline.llm.rows import pack_rows, text_bytes, uniform, unpack_rows
from wakeline.llm.staging import staging

UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_HASH_FACTOR = np.uint32(0x9E3779B1)
_MATMUL_BATCH_SIZE = 64

# Baseline raw score for a language not seen in training. A full passage scores about 1 for its true language.
_UNKNOWN_LANGUAGE_SCORE = 0.2
_TEMPERATURE = 0.1

# The training sample has a bounded size, so a fixed partition count is sufficient.
_TRAINING_TASKS = 12


@dataclass(frozen=True)
class SpectrumKernel:
    """The blended-spectrum presence kernel over lower-cased n-grams, which are hashed to ``hash_bits`` bits."""

    longest_gram: int = 4
    hash_bits: int = 15
    passage_chars: int = 2000

    def passages(self, texts: pa.Array) -> Iterator[tuple[int, str]]:
        """Split UTF-8 texts into evenly sized passages, yielding ``(text_index, passage)`` for those with a letter."""
        for text_index, content in enumerate(texts.to_pylist()):
            text = content.decode(errors="replace")
            n_chunks = math.ceil(len(text) / self.passage_chars)
            chunks = (
                text[len(text) * i // n_chunks : len(text) * (i + 1) // n_chunks]
                for i in range(n_chunks)
            )
            yield from (
                (text_index, passage) for passage in chunks if _LETTER.search(passage)
            )

    def embed(self, passages: Sequence[str]) -> np.ndarray:
        """Return one L2-normalised feature row per passage. The dot product of two rows is their kernel value."""
        presence = np.zeros((len(passages), 2**self.hash_bits), bool)
        for row, passage in zip(presence, passages):
            code_points = np.frombuffer(
                f" {passage.lower()} ".encode("utf-32-le"), np.uint32
            )
            ngram_hashes = np.zeros(len(code_points) + 1, np.uint32)
            for offset in range(self.longest_gram):
                ngram_hashes = (ngram_hashes[:-1] + code_points[offset:]) * _HASH_FACTOR
                row[
                    (ngram_hashes >> np.uint32(32 - self.hash_bits)).astype(np.intp)
                ] = True
        return presence * np.array(
            [[np.count_nonzero(row) ** -0.5] for row in presence], np.float32
        )


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sample size limits, regularisation and kernel settings for training."""

    # Maximum number of whole documents randomly sampled per language.
    documents_per_language: int = 1000
    # Total landmark count, split evenly across languages with at least one each.
    landmarks: int = 384
    ridge: float = 0.1
    kernel: SpectrumKernel = SpectrumKernel()


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` is the product of the landmark features and their coefficients, so scoring is one matrix multiplication.
    """

    languages: Sequence[str]
    kernel: SpectrumKernel
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language and its score for each text."""
        scores = np.zeros((len(texts), len(self.languages)))
        char_counts = np.zeros(len(texts))
        for batch in batched(self.kernel.passages(texts), _MATMUL_BATCH_SIZE):
            text_indices, passages = zip(*batch)
            lengths = np.array([len(passage) for passage in passages])
            np.add.at(
                scores,
                list(text_indices),
                self.kernel.embed(passages) @ self.weights * lengths[:, None],
            )
            np.add.at(char_counts, list(text_indices), lengths)
        predictions = np.where(
            char_counts > 0,
            np.array(self.languages, object)[scores.argmax(axis=1)],
            UNDETERMINED,
        )
        odds = np.exp(
            (scores / np.maximum(char_counts, 1)[:, None] - _UNKNOWN_LANGUAGE_SCORE)
            / _TEMPERATURE
        )
        score = np.where(
            predictions != UNDETERMINED, odds.max(axis=1) / (odds.sum(axis=1) + 1), 0.0
        )
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(score)],
            ["lang_pred", "score"],
        )


def fit_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Fit on documents with a ``lang`` label and at least one letter. With none, the model always predicts ``und``."""
    labelled_df = docs.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER.pattern)
    ).select(
        col("lang").cast("string").alias("lang"),
        text_bytes().alias("text"),
        uniform("doc_id", "text").alias("draw"),
    )
    counts = dict(labelled_df.groupBy("lang").count().collect())
    kernel, languages = config.kernel, sorted(counts)
    if not languages:
        return LanguageModel(
            [UNDETERMINED], kernel, np.zeros((2**kernel.hash_bits, 1), np.float32)
        )
    with staging(docs.sparkSession, "language-sample") as stage:
        sample_df = stage(
            _sample_per_language(labelled_df, counts, config.documents_per_language)
        )
        landmarks = _select_landmarks(
            sample_df.filter(
                col("place") <= max(config.landmarks // len(languages), 1)
            ),
            kernel,
        )
        gram, moments = _build_normal_equations(sample_df, landmarks, languages, kernel)
    features = kernel.embed(landmarks)
    coefficients = np.linalg.lstsq(
        gram + config.ridge * (features @ features.T), moments, rcond=1e-10
    )[0]
    return LanguageModel(
        languages, kernel, features.T @ coefficients.astype(np.float32)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` between 0 and 1, based only on the text.

    Texts that are null or contain no letters get ``und`` and a score of 0. Ties go to the language that sorts first by
    code point. Duplicate rows are preserved.
    """
    return unpack_rows(
        _with_prediction(docs, model),
        lang_pred=col("guess.lang_pred"),
        score=col("guess.score"),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows predicted as one of ``languages`` with a score of at least ``min_score``, unchanged.

    ``languages`` defaults to all languages in the model. Texts that are null, empty or contain no letters are dropped.
    Duplicate rows are either all kept or all dropped.
    """
    allowed_languages = [
        lang
        for lang in (model.languages if languages is None else languages)
        if lang != UNDETERMINED
    ]
    is_accepted = col("guess.lang_pred").isin(allowed_languages) & (
        col("guess.score") >= min_score
    )
    return unpack_rows(_with_prediction(docs, model).filter(is_accepted))


def _with_prediction(docs: DataFrame, model: LanguageModel) -> DataFrame:
    return pack_rows(
        docs,
        guess=make_text_udf(model.predict, "lang_pred string, score double")(
            text_bytes()
        ),
    )


def _sample_per_language(
    labelled_df: DataFrame, counts: dict[str, int], size: int
) -> DataFrame:
    """Sample the ``size`` rows with the lowest ``draw`` per language, filtering out most others before the shuffle."""
    rates = create_map(
        *(
            lit(entry)
            for lang, count in counts.items()
            for entry in (lang, (size + 200) / count)
        )
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    candidates_df = labelled_df.filter(col("draw") < rates[col("lang")])
    return candidates_df.withColumn("place", rank).filter(col("place") <= size)


def _select_landmarks(docs: DataFrame, kernel: SpectrumKernel) -> list[str]:
    """Collect one landmark passage per document, deduplicated and sorted."""

    def get_last_passages(texts: pa.Array) -> pa.Array:
        passages = dict(kernel.passages(texts))
        return pa.array(
            [passages.get(text_index, "") for text_index in range(len(texts))],
            pa.string(),
        )

    return sorted(
        {
            row[0]
            for row in docs.select(
                make_text_udf(get_last_passages, "string")("text")
            ).collect()
        }
    )


def _build_normal_equations(
    sample_df: DataFrame,
    landmarks: Sequence[str],
    languages: Sequence[str],
    kernel: SpectrumKernel,
) -> list[np.ndarray]:
    """Compute ``K'K`` and ``K'Y``, where K is the passage-landmark kernel matrix and Y the one-hot language labels."""
    shape = (len(landmarks), len(landmarks) + len(languages))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmark_features = kernel.embed(landmarks)
        sums = np.zeros(shape)
        for batch in batches:
            one_hot_labels = np.eye(len(languages))[
                [languages.index(lang) for lang in batch["lang"].to_pylist()]
            ]
            for minibatch in batched(
                kernel.passages(batch["text"]), _MATMUL_BATCH_SIZE
            ):
                text_indices, passages = zip(*minibatch)
                kernel_matrix = (kernel.embed(passages) @ landmark_features.T).astype(
                    np.float64
                )
                sums += kernel_matrix.T @ np.hstack(
                    [kernel_matrix, one_hot_labels[list(text_indices)]]
                )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partials = (
        sample_df.select("lang", "text")
        .repartition(_TRAINING_TASKS)
        .mapInArrow(sum_partition, "sums binary")
        .collect()
    )
    return np.hsplit(
        sum(np.frombuffer(row.sums).reshape(shape) for row in partials),
        [len(landmarks)],
    )
