"""Test language identification on three synthetic languages with different alphabets."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wakeline.llm.language import (
    LanguageTrainingConfig,
    SpectrumKernel,
    fit_language_model,
    identify_languages,
    filter_by_language,
)

ALPHABETS = {"aa": "aeilmnst", "bb": "aeioukrz", "cc": "абвгдежз"}
LABELLED_ROWS = [
    (doc_id, generate_text(doc_id, 40, ALPHABETS[lang]), lang)
    for doc_id, lang in enumerate([*ALPHABETS] * 20)
]
INVALID_ROWS = [
    (None, None, "dd"),
    (60, "123 !", "dd"),
    (61, "", "dd"),
    (62, generate_text(0, 40), None),
]


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(
        documents(spark, LABELLED_ROWS * 2 + INVALID_ROWS), "draw", "place"
    )
    return fit_language_model(
        docs, LanguageTrainingConfig(documents_per_language=30, landmarks=24)
    )


def test_kernel_counts_shared_ngrams():
    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[start : start + length]
            for length in range(1, 5)
            for start in range(len(padded) - length + 1)
        }

    left, right = SpectrumKernel(hash_bits=22).embed(["Banana bandana", "ÄN ananas"])
    left_ngrams = extract_ngrams("Banana bandana")
    right_ngrams = extract_ngrams("ÄN ananas")
    assert left @ right == pytest.approx(
        len(left_ngrams & right_ngrams)
        / math.sqrt(len(left_ngrams) * len(right_ngrams))
    )


def test_fit_matches_exact_kernel_ridge_regression_when_all_passages_are_landmarks(
    spark,
):
    config = LanguageTrainingConfig(landmarks=len(LABELLED_ROWS))
    x_train, x_test = (
        config.kernel.embed(texts)
        for texts in ([row[1] for row in LABELLED_ROWS], [generate_text(99, 30)])
    )
    y_train = np.array(
        [[row[2] == lang for lang in ALPHABETS] for row in LABELLED_ROWS], float
    )
    expected = (
        x_test
        @ x_train.T
        @ np.linalg.solve(
            x_train @ x_train.T + config.ridge * np.eye(len(y_train)), y_train
        )
    )
    np.testing.assert_allclose(
        x_test @ fit_language_model(documents(spark, LABELLED_ROWS), config).weights,
        expected,
        atol=1e-4,
    )


def test_identifies_unseen_documents_from_text_only(spark, model):
    unseen_rows = [
        (None, generate_text(100 + i, 12, ALPHABETS[lang]), "wrong", lang)
        for i, lang in enumerate([*ALPHABETS] * 9)
    ]
    unseen_rows += [
        unseen_rows[0],
        *((1, text, "aa", "und") for text in (None, "", " 12 + 3 €")),
    ]
    rows = identify_languages(
        with_conflicting_columns(documents(spark, unseen_rows), "score"), model
    ).collect()
    assert model.languages == list(ALPHABETS) and len(rows) == len(unseen_rows)
    assert all(
        row.lang_pred == row.source and (0 < row.score <= 1) == (row.source != "und")
        for row in rows
    )
    assert_conflicting_columns_preserved(rows)


def test_long_text_is_scored_without_truncation(model):
    text = generate_text(0, 20_000, ALPHABETS["aa"]) + generate_text(
        1, 60_000, ALPHABETS["cc"]
    )
    assert model.predict(pa.array([text.encode()])).to_pylist() == [
        {"lang_pred": "cc", "score": pytest.approx(0.75, abs=0.25)}
    ]


def test_filter_drops_rejected_rows_and_leaves_others_unchanged(spark, model):
    docs = documents(
        spark, [*LABELLED_ROWS[:3], (3, None), (4, "42"), (5, "未知的语言，没有学过")]
    )
    assert sorted(filter_by_language(docs, model, 0.5).collect()) == sorted(
        docs.filter("doc_id < 3").collect()
    )
    assert [
        row.doc_id for row in filter_by_language(docs, model, 0.5, ["bb"]).collect()
    ] == [1]


def test_same_threshold_keeps_single_words_and_rejects_mixed_language_text(
    spark, model
):
    mixed_text = " ".join(
        generate_text(7, 40, alphabet) for alphabet in ALPHABETS.values()
    )
    docs = documents(spark, [(1, "абв"), (2, "kruz"), (3, mixed_text)])
    assert [row.doc_id for row in filter_by_language(docs, model, 0.5).collect()] == [
        1,
        2,
    ]


def test_ties_resolve_to_first_language(model):
    tied_model = replace(model, weights=model.weights[:, [0, 2, 2]])
    assert tied_model.predict(pa.array(["абв где".encode()])).field(
        "lang_pred"
    ).to_pylist() == ["bb"]


def test_supports_more_languages_than_landmarks(spark):
    small_model = fit_language_model(
        documents(spark, LABELLED_ROWS), LanguageTrainingConfig(landmarks=2)
    )
    texts = pa.array(
        [generate_text(200, 40, alphabet).encode() for alphabet in ALPHABETS.values()]
    )
    assert small_model.predict(texts).field("lang_pred").to_pylist() == list(ALPHABETS)


def test_predicts_undetermined_without_training_data(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert [
        row[-2:]
        for row in identify_languages(
            documents(spark, LABELLED_ROWS[:1]), empty_model
        ).collect()
    ] == [("und", 0)]
    assert identify_languages(documents(spark, []), empty_model).collect() == []
