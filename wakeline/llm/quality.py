"""Score text quality with logistic regression on hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al., 2013), which uses per-coordinate learning rates and L1
regularization to produce sparse weights. Examples are partitioned into shards. In each epoch, one task per shard trains
from the same initial state, and the resulting states are averaged (McDonald, Hall and Mann, 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, floor, xxhash64

from wakeline.llm.arrays import (
    flatten_binary_array,
    lengths_to_offsets,
    slices_by_bytes,
    make_text_udf,
    hash_windows,
)
from wakeline.llm.rows import pack_rows, text_bytes, unpack_rows
from wakeline.llm.staging import staging
from wakeline.sources.tables import (
    publish_table,
    read_published,
    create_small_dataframe,
)
from wakeline.sources.workspace import cut_lineage

_SLICE_BYTES = 2**21
_MODEL_SCHEMA = (
    "longest_gram int, hash_bits int, features array<long>, weights array<double>"
)

# A power of two, so that floating-point rounding can't move a score across a threshold.
_THRESHOLD_STEPS = 64

# Per-shard state deltas are split into this many chunks, which are summed in parallel.
_STATE_PARTITIONS = 64

# A word is a run of one byte class: letters, digits, punctuation or newlines. Non-ASCII bytes count as letters.
_GAP, _LETTER, _DIGIT, _LINE_END, _MARK = range(5)
_BYTE_CLASSES = np.select(
    [
        [chr(value) in " \t\v\f\r" for value in range(256)],
        [value > 127 or chr(value).isalpha() for value in range(256)],
        [chr(value).isdigit() for value in range(256)],
        [chr(value) == "\n" for value in range(256)],
    ],
    [_GAP, _LETTER, _DIGIT, _LINE_END],
    _MARK,
).astype(np.uint8)

# Must be odd, so that its powers are invertible modulo 2**64.
_HASH_BASE = 0x100000001B3


@dataclass(frozen=True)
class HashedNGrams:
    """Case-sensitive n-gram features of up to ``longest_gram`` words, hashed to ``hash_bits`` bits.

    N-grams that begin and end with the same word share one feature, so repetition is detected even for unseen words.
    """

    longest_gram: int = 2
    hash_bits: int = 20

    @property
    def bias(self) -> int:
        """The index of the bias feature, which follows the hashed features and has value 1 for every text."""
        return 2**self.hash_bits

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectorize texts, given as bytes, into CSR arrays: row offsets, feature indices and values.

        Each value is the square root of the feature's relative frequency in the text, so the n-gram features have unit
        L2 norm regardless of text length.
        """
        text_ids, words = _hash_words(texts)
        keys = [np.arange(len(texts)) << 32 | self.bias]
        for width in range(1, min(self.longest_gram, len(words)) + 1):
            features = (
                hash_windows(words, width) >> np.uint64(64 - self.hash_bits)
            ).astype(np.int64)
            if width > 1:
                features[words[width - 1 :] == words[: len(features)]] = width
            keys.append(
                (text_ids[width - 1 :] << 32 | features)[
                    text_ids[width - 1 :] == text_ids[: len(features)]
                ]
            )
        runs = pc.run_end_encode(np.sort(np.concatenate(keys)))
        unique_keys = runs.values.to_numpy()
        counts = np.diff(runs.run_ends.to_numpy(), prepend=0)
        rows = unique_keys >> 32
        features = unique_keys & 0xFFFFFFFF
        totals = np.where(features == self.bias, 1, np.bincount(rows, counts)[rows] - 1)
        return lengths_to_offsets(np.bincount(rows)), features, np.sqrt(counts / totals)


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training limits and the standard FTRL-Proximal hyperparameters."""

    # Maximum size of the random training sample of labelled documents. Documents are not truncated.
    max_examples: int = 50_000
    examples_per_shard: int = 2000
    epochs: int = 4
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 0.01
    grams: HashedNGrams = HashedNGrams()

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from the adjusted gradient sums ``z`` and the sums of squared gradients ``n``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self, z: np.ndarray, n: np.ndarray, texts: pa.Array, labels: np.ndarray
    ) -> None:
        """Update ``z`` and ``n`` in place, one example at a time."""
        offsets, features, values = self.grams.vectors(texts)
        for (start, end), label in zip(pairwise(offsets.tolist()), labels.tolist()):
            indices = features[start:end]
            x = values[start:end]
            z_old, n_old = z[indices], n[indices]
            weights = self.weights(z_old, n_old)
            gradient = (_logistic(np.sum(weights * x)) - label) * x
            n[indices] = n_new = n_old + gradient * gradient
            z[indices] = (
                z_old
                + gradient
                - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
            )


@dataclass(frozen=True)
class QualityModel:
    """A sparse logistic regression model, storing only the ``features`` with nonzero ``weights``."""

    grams: HashedNGrams
    features: np.ndarray
    weights: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model as a new version of a single-row table, whose size is bounded by ``hash_bits``."""
        row = (
            self.grams.longest_gram,
            self.grams.hash_bits,
            self.features,
            self.weights,
        )
        publish_table(create_small_dataframe(spark, [row], _MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load the latest model written by :meth:`save`, for example to score an unlabelled corpus."""
        *ngram_params, features, weights = read_published(spark, path).first()
        return cls(
            HashedNGrams(*ngram_params), np.array(features, np.int64), np.array(weights)
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        """Predict the probability of label 1 for each text, given as bytes."""
        dense_weights = np.zeros(self.grams.bias + 1)
        dense_weights[self.features] = self.weights
        offsets, features, values = self.grams.vectors(texts)
        return pa.array(
            _logistic(np.add.reduceat(dense_weights[features] * values, offsets[:-1]))
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train a model on the documents whose ``doc_id`` has a ``label_col`` value of 0 or 1 in ``labels``.

    Other labels and null ids are ignored, and null texts are treated as empty. Each id yields one example, using its
    mean label and its text with the lowest hash. With no examples, every text scores 0.5. The result doesn't depend on
    how the inputs are partitioned.
    """
    matched = _valid_labels(labels, label_col).join(
        docs.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"
    )
    sample = cut_lineage(
        matched.orderBy(xxhash64("doc_id"), "doc_id").limit(training.max_examples)
    )
    shard_count = math.ceil(sample.count() / training.examples_per_shard)
    if not shard_count:
        return QualityModel(training.grams, np.zeros(0, np.int64), np.zeros(0))
    texts = docs.select("doc_id", text_bytes().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("text"))
    )
    sharded = (
        texts.withColumn("turn", row_number)
        .filter("turn = 1")
        .repartition(shard_count, xxhash64("doc_id"))
    )
    examples = cut_lineage(
        sharded.sortWithinPartitions(xxhash64("doc_id")).select("text", "label")
    )

    state = np.zeros((2, training.grams.bias + 1))
    for _ in range(training.epochs):
        state += _run_epoch(examples, state, training) / shard_count
    weights = training.weights(*state)
    return QualityModel(training.grams, np.flatnonzero(weights), weights[weights != 0])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the text is high quality, and ``predicted``, which is 1 if ``score >= 0.5``.

    The score depends only on the text, which is not truncated. Null and blank texts are scored from the bias alone.
    Duplicate rows are preserved, and identical texts get identical scores.
    """
    scored = pack_rows(
        docs, score=make_text_udf(model.scores, "double", _SLICE_BYTES)(text_bytes())
    )
    return unpack_rows(
        scored, score=col("score"), predicted=(col("score") >= 0.5).cast("int")
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the unchanged rows whose :func:`score_quality` score is at least ``threshold``."""
    scored = pack_rows(
        docs, score=make_text_udf(model.scores, "double", _SLICE_BYTES)(text_bytes())
    )
    return unpack_rows(scored.filter(col("score") >= threshold))


def evaluate_thresholds(
    scored: DataFrame, labels: DataFrame, label_col: str = "quality"
) -> DataFrame:
    """Return the ``kept`` row count, ``precision`` and ``recall`` per threshold (``bar``), from 0 to 1 in steps of 1/64.

    Use held-out labels. They are handled as in :func:`fit_quality_model` and counted once per row with a matching id.
    Unlabelled rows count only towards ``kept``. A metric is null if its denominator is zero, as with empty input.
    """
    step = floor(col("score") * _THRESHOLD_STEPS).alias("step")
    doc_counts = scored.select("doc_id", step).groupBy("doc_id", "step").count()
    by_step = doc_counts.join(
        _valid_labels(labels, label_col), "doc_id", "left"
    ).groupBy("step")
    histogram = by_step.agg(
        *map(
            expr,
            (
                "sum(count)",
                "sum(count) FILTER (WHERE label >= 0)",
                "sum(count * label)",
            ),
        )
    )
    cumulative = np.zeros((_THRESHOLD_STEPS + 1, 3))
    for max_step, *counts in histogram.collect():
        cumulative[: max_step + 1] += [count or 0 for count in counts]
    positives = cumulative[0, -1]
    rows = [
        (
            i / _THRESHOLD_STEPS,
            int(kept),
            true_pos / labelled if labelled else None,
            true_pos / positives if positives else None,
        )
        for i, (kept, labelled, true_pos) in enumerate(cumulative)
    ]
    return create_small_dataframe(
        scored.sparkSession,
        rows,
        "bar double, kept bigint, precision double, recall double",
    )


def _valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    return (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label_col).alias("label"))
    )


def _run_epoch(
    examples: DataFrame, state: np.ndarray, training: QualityTrainingConfig
) -> np.ndarray:
    """Train for one epoch and return the state deltas summed over all shards. Their size is bounded by ``hash_bits``."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        for batch in batches:
            for row_slice in slices_by_bytes(batch["text"], _SLICE_BYTES):
                training.learn(
                    *local_state,
                    batch["text"][row_slice],
                    batch["label"][row_slice].to_numpy(),
                )
        deltas = np.array_split(
            (local_state - broadcast_state.value).astype(np.float32).ravel(),
            _STATE_PARTITIONS,
        )
        yield pa.record_batch(
            {
                "part": range(_STATE_PARTITIONS),
                "changes": [delta.tobytes() for delta in deltas],
            }
        )

    def sum_deltas(deltas: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(delta, np.float32).astype(np.float64)
            for delta in sorted(deltas["changes"].to_pylist())
        )
        return pa.table({"part": deltas["part"][:1], "changes": [total.tobytes()]})

    schema = "part long, changes binary"
    with staging(examples.sparkSession, "epoch") as stage:
        summed = stage(
            examples.mapInArrow(train_shard, schema)
            .groupBy("part")
            .applyInArrow(sum_deltas, schema)
        ).collect()
    broadcast_state.destroy()
    return np.concatenate(
        [np.frombuffer(row.changes) for row in sorted(summed)]
    ).reshape(state.shape)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's text index and polynomial hash, computed from prefix sums over all bytes."""
    content, offsets = flatten_binary_array(texts)
    byte_classes = _BYTE_CLASSES[content]
    is_boundary = np.ones(len(content) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = byte_classes[boundaries[:-1]] != _GAP
    starts = boundaries[:-1][is_word]
    ends = boundaries[1:][is_word]
    powers, inverses = (
        np.cumprod(np.full(len(content), base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(powers * content)])
    return (
        np.searchsorted(offsets, starts, "right") - 1,
        (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts],
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
