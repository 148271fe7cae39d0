"""Test lattice scores against brute-force enumeration of segmentations, and word scores against direct counts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import create_isolated_session
from wakeline.llm import word_counts
from wakeline.llm.subword_model import SubwordModel, with_lattice_scores
from wakeline.llm.word_counts import WordCounts, with_word_scores

PIECE_SCORES = {bytes([byte]): -9.0 for byte in range(256)}
PIECE_SCORES |= {
    b" ": -2,
    b"a": -1,
    b"b": -2,
    b" a": -1.5,
    b"ab": -2.5,
    b"aba": -3,
    b" bab": -4,
    "é".encode(): -5,
}
MODEL = SubwordModel.from_scores(PIECE_SCORES)
PIECE_PROBABILITIES = dict(zip(PIECE_SCORES, np.exp(MODEL.scores)))

TRAINING_ROWS = [
    (1, "Ab aba\tab"),
    (1, "Ab aba\tab"),
    (None, "bab É é"),
    (2, None),
    (3, " "),
]


def iter_segmentations(word_bytes):
    if not word_bytes:
        yield []
    for end in range(1, len(word_bytes) + 1):
        if word_bytes[:end] in PIECE_PROBABILITIES:
            yield from (
                [word_bytes[:end], *rest]
                for rest in iter_segmentations(word_bytes[end:])
            )


def score_segmentations(word):
    return [
        (pieces, math.prod(map(PIECE_PROBABILITIES.get, pieces)))
        for pieces in iter_segmentations(b" " + word)
    ]


def split_words(text):
    return (text or "").encode().lower().split()


def enumerated_score(text):
    log_marginals = (
        count * math.log10(sum(p for _, p in score_segmentations(word)))
        for word, count in Counter(split_words(text)).items()
    )
    return sum(log_marginals) + MODEL.end_score / math.log(10)


@settings(deadline=None)
@given(st.lists(st.text("aabbAé中 \n\0", max_size=12), min_size=1))
def test_forward_algorithm_sums_over_all_segmentations(texts):
    scores = MODEL.log10_probabilities(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    assert scores.to_pylist() == pytest.approx(list(map(enumerated_score, texts)))


def test_long_word_does_not_underflow_or_drop_lattice_edges():
    word = b"aba" * 12_000
    forward_scores = [0.0]
    for end in range(1, len(word) + 2):
        pieces = (
            (start, (b" " + word)[start:end]) for start in range(max(end - 4, 0), end)
        )
        forward_scores.append(
            np.logaddexp.reduce(
                [
                    forward_scores[offset] + math.log(PIECE_PROBABILITIES[piece])
                    for offset, piece in pieces
                    if piece in PIECE_PROBABILITIES
                ]
            )
        )
    expected = (forward_scores[-1] + MODEL.end_score) / math.log(10)
    assert MODEL.log10_probabilities(pa.array([word])).to_pylist() == [
        pytest.approx(expected, rel=1e-10)
    ]


def test_adaptation_adds_expected_piece_counts_from_full_corpus(spark):
    piece_counts = Counter(
        {piece: 2 * probability for piece, probability in PIECE_PROBABILITIES.items()}
    )
    for word in (word for _, text in TRAINING_ROWS for word in split_words(text)):
        for pieces, probability in score_segmentations(word):
            for piece in pieces:
                piece_counts[piece] += probability / sum(
                    p for _, p in score_segmentations(word)
                )
    expected = np.array(
        [*piece_counts.values(), 2 * math.exp(MODEL.end_score) + len(TRAINING_ROWS)]
    )
    adapted = MODEL.adapted_to(
        WordCounts.of(documents(spark, TRAINING_ROWS)), prior_pieces=2
    )
    np.testing.assert_allclose(
        np.exp([*adapted.scores, adapted.end_score]), expected / expected.sum()
    )


@pytest.mark.parametrize(
    ("training", "frequent_words"), [(TRAINING_ROWS, 2), (TRAINING_ROWS, 0), ([], 2)]
)
def test_edge_case_rows_get_lattice_and_word_scores(spark, training, frequent_words):
    rows = [
        *TRAINING_ROWS,
        (1, "unseen ab"),
        (None, None),
        (4, ""),
        (5, "ab bab b " * 100_000),
    ]
    counts = WordCounts.of(documents(spark, training))
    docs = with_lattice_scores(
        with_conflicting_columns(documents(spark, rows), "score", "n_tokens", "known"),
        MODEL,
    )
    scored = with_word_scores(docs, counts, frequent_words).collect()
    train_counts = Counter(
        token for _, text in training for token in [*split_words(text), "end"]
    )
    assert (counts.tokens, counts.distinct_tokens, len(scored)) == (
        train_counts.total(),
        len(train_counts),
        len(rows),
    )
    for row in scored:
        tokens = [*split_words(row.text), "end"]
        base_score = sum(
            math.log10(
                (train_counts[token] + 1)
                / (train_counts.total() + len(train_counts) + 1)
            )
            for token in tokens
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in train_counts for token in tokens),
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, enumerated_score(row.text))
        )
    assert_conflicting_columns_preserved(scored)


def test_skewed_join_on_long_word_is_spread_across_partitions(spark, monkeypatch):
    joined_dfs = []
    original_join = word_counts.join_spread_by_sample
    hot_key = "x" * 100

    def record_join(*args, **kwargs):
        joined_dfs.append(original_join(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(word_counts, "join_spread_by_sample", record_join)
    session = create_isolated_session(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    )
    docs = documents(session, [(doc_id, hot_key) for doc_id in range(3000)])
    assert with_word_scores(docs, WordCounts.of(docs)).groupBy(
        "n_known"
    ).count().collect() == [(2, 3000)]
    rows_per_partition = (
        joined_dfs[0]
        .filter(length("word") == len(hot_key))
        .groupBy(spark_partition_id())
        .count()
    )
    assert rows_per_partition.agg(F.max("count")).first()[0] < 3000 / 2


def test_empty_corpus_leaves_model_unchanged_and_returns_no_rows(spark):
    counts = WordCounts.of(documents(spark, []))
    np.testing.assert_allclose(MODEL.adapted_to(counts).scores, MODEL.scores)
    assert (
        with_word_scores(
            with_lattice_scores(documents(spark, []), MODEL), counts
        ).collect()
        == []
    )


def test_sentencepiece_model_is_normalized_and_scores_language_above_noise():
    model = SubwordModel.from_sentencepiece(get_tokenizer_path("piece_bpe_32k.model"))
    assert np.exp(model.scores).sum() + math.exp(model.end_score) == pytest.approx(1)
    sentence = b"the boats return to the harbour in the evening"
    sentence_score, noise_score = model.log10_probabilities(
        pa.array([sentence, generate_text(0, 20).encode()[: len(sentence)]])
    ).to_pylist()
    assert noise_score < 1.5 * sentence_score < 0
