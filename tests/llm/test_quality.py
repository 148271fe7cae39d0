"""Test the quality classifier against pure Python FTRL and on held-out data. Low-quality texts are synthetic."""

import math
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_folder
from wakeline.llm import jobs
from wakeline.llm.quality import (
    HashedNGrams,
    QualityModel,
    QualityTrainingConfig,
    evaluate_thresholds,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from wakeline.sources.tables import create_small_dataframe

SHARDED_TRAINING = QualityTrainingConfig(examples_per_shard=25, epochs=3)


def text_of(number):
    return generate_text(number, 40).replace(" ", " the " if number % 3 else "$$$ ")


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, quality int")


def to_binary_array(texts):
    return pa.array([text.encode() for text in texts], pa.binary())


@pytest.fixture(scope="module")
def examples(spark):
    docs = documents(spark, [(doc_id, text_of(doc_id)) for doc_id in range(90)])
    return docs, labels(spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)])


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality_model(*examples, training=SHARDED_TRAINING)


def test_vectors_encode_unigram_and_bigram_frequencies_regardless_of_batching():
    texts = [
        "a b a b, A 12x é!!\n\nend",
        "",
        " \t",
        "a",
        "end a",
        "a a b b",
        generate_text(0, 300, "ab"),
    ]
    vectorizer = HashedNGrams(hash_bits=30)
    offsets, features, values = vectorizer.vectors(to_binary_array(texts))
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        tokens = re.findall(r"[^\W\d_]+|\d+|\n+|[^\w\s]+", text)
        counts = Counter(
            [
                *tokens,
                *(pair if pair[0] != pair[1] else None for pair in pairwise(tokens)),
            ]
        )
        expected = [
            1,
            *(math.sqrt(count / counts.total()) for count in counts.values()),
        ]
        assert sorted(values[start:end]) == pytest.approx(sorted(expected))
        assert list(features[start:end]) == list(
            vectorizer.vectors(to_binary_array([text]))[1]
        )


def test_updates_match_per_coordinate_ftrl_proximal():
    config = QualityTrainingConfig()
    texts = [text_of(doc_id) for doc_id in range(12)]
    targets = np.arange(12) % 3 > 0
    z, n = defaultdict(float), defaultdict(float)
    for text, target in zip(texts, targets):
        row = dict(zip(*config.grams.vectors(to_binary_array([text]))[1:]))
        inverse_rates = {
            i: (config.beta + math.sqrt(n[i])) / config.alpha + config.l2 for i in row
        }
        w = {
            i: (
                0
                if abs(z[i]) <= config.l1
                else (math.copysign(config.l1, z[i]) - z[i]) / inverse_rates[i]
            )
            for i in row
        }
        error = 1 / (1 + math.exp(-sum(w[i] * x for i, x in row.items()))) - target
        for i, x in row.items():
            z[i] += (
                error * x
                - (math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i]))
                / config.alpha
                * w[i]
            )
            n[i] += (error * x) ** 2
    state = np.zeros((2, config.grams.bias + 1))
    config.learn(*state, to_binary_array(texts), targets)
    np.testing.assert_allclose(
        state[:, list(z)], [list(z.values()), [n[i] for i in z]], atol=1e-12
    )


def test_model_trained_on_shards_classifies_unseen_texts(spark, model):
    rows = score_quality(
        documents(spark, [(n, text_of(n)) for n in range(100, 160)]), model
    ).collect()
    assert [row.predicted for row in rows] == [int(row.doc_id % 3 > 0) for row in rows]


def test_fit_is_unaffected_by_partitioning_duplicates_and_invalid_labels(
    spark, examples, model
):
    docs, labels_df = examples
    docs = docs.union(docs).union(
        documents(spark, [(None, "no id"), (500, "null label"), (501, "odd label")])
    )
    labels_df = labels_df.union(labels_df).union(
        labels(spark, [(None, 0), (500, None), (501, 7), (502, 0)])
    )
    refitted = fit_quality_model(
        with_conflicting_columns(docs, "label", "quality").repartition(7),
        labels_df,
        training=SHARDED_TRAINING,
    )
    assert list(refitted.features) == list(model.features)
    np.testing.assert_allclose(refitted.weights, model.weights, atol=1e-9)


def test_training_sample_is_capped_at_max_examples(spark):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 1)) for doc_id in range(50)]
    )
    config = QualityTrainingConfig(max_examples=5, l1=0.0, epochs=1)
    assert (
        len(
            fit_quality_model(
                docs, labels(spark, [(n, 1) for n in range(50)]), training=config
            ).features
        )
        == 5 + 1
    )


def test_scores_edge_case_rows_without_truncating_long_texts(spark, model):
    ending_in_junk = text_of(1) * 20 + text_of(3) * 5000
    texts = [None, "", " ", text_of(1), text_of(1), ending_in_junk]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "score"
    )
    rows = score_quality(docs, model).collect()
    assert (
        0 < rows[0].score == rows[1].score == rows[2].score < 1
        and rows[3].score == rows[4].score
    )
    assert [row.predicted for row in rows[3:]] == [1, 1, 0]
    assert_conflicting_columns_preserved(rows)
    assert (
        score_quality(documents(spark, [(1, None)]), model).first().score
        == rows[0].score
    )
    assert score_quality(documents(spark, []), model).collect() == []


def test_model_fitted_on_empty_input_scores_one_half_and_predicts_positive(spark):
    empty_model = fit_quality_model(
        documents(spark, []),
        labels(spark, []),
        training=QualityTrainingConfig(epochs=1),
    )
    assert score_quality(documents(spark, [(1, "a")]), empty_model).select(
        "score", "predicted"
    ).collect() == [(0.5, 1)]


def test_job_reaches_balanced_accuracy_target_on_held_out_documents(spark):
    folder = get_data_folder("sf0.1")
    predictions = jobs.classify_quality(spark, folder).toArrow().to_pandas()
    assert sorted(predictions["doc_id"]) == sorted(
        pd.read_parquet(f"{folder}/documents.parquet")["doc_id"]
    )
    held_out = predictions[predictions["held_out"]].merge(
        pd.read_parquet(f"{folder}/labels.parquet")
    )
    assert (held_out["predicted"] == held_out["quality"]).groupby(
        held_out["quality"]
    ).mean().mean() >= 0.95


def test_load_restores_latest_saved_model_with_identical_scores(spark, model, tmp_path):
    texts = to_binary_array(["", *map(text_of, range(100, 110))])
    for saved in (
        model,
        QualityModel(HashedNGrams(3, 10), np.zeros(0, np.int64), np.zeros(0)),
    ):
        saved.save(spark, str(tmp_path))
        loaded = QualityModel.load(spark, str(tmp_path))
        assert (loaded.grams, loaded.scores(texts)) == (
            saved.grams,
            saved.scores(texts),
        )


def test_filter_keeps_rows_at_or_above_threshold_unchanged(spark, model):
    rows = [
        (1, text_of(1)),
        (1, text_of(1)),
        (3, text_of(3)),
        (None, text_of(2) * 3000),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score")
    filtered_rows = filter_by_quality(docs, model).collect()
    assert [(row.doc_id, row.score) for row in filtered_rows] == [
        (1, "mine"),
        (1, "mine"),
        (None, "mine"),
    ]
    assert_conflicting_columns_preserved(filtered_rows)
    empty_model = QualityModel(HashedNGrams(), np.zeros(0, np.int64), np.zeros(0))
    assert (
        filter_by_quality(documents(spark, [(1, None), (2, "")]), empty_model).count()
        == 2
    )
    assert filter_by_quality(documents(spark, []), model).collect() == []


def test_evaluate_thresholds_reports_row_count_precision_and_recall(spark):
    rows = [(1, 1.0), (2, 0.5), (2, 0.5), (3, 0.49), (4, 0.0), (5, 0.7), (None, 0.7)]
    scored_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, score double"),
        "step",
        "label",
    )
    labels_df = labels(
        spark, [(1, 1), (2, 0), (3, 1), (3, 1), (4, 0), (5, None), (6, 1)]
    )
    by_threshold = {
        threshold: metrics
        for threshold, *metrics in evaluate_thresholds(scored_df, labels_df).collect()
    }
    assert [by_threshold[threshold] for threshold in (0, 0.25, 0.5, 1)] == [
        [7, 2 / 5, 1],
        [6, 2 / 4, 1],
        [5, 1 / 3, 0.5],
        [1, 1, 0.5],
    ]
    assert {
        row[1:]
        for row in evaluate_thresholds(scored_df.where("false"), labels_df).collect()
    } == {(0, None, None)}
