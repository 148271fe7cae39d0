"""Tests for fold assignment, macro-F1, early stopping and the stacking model."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import read_csv_lines, get_data_folder, fit_reference_softmax
from wakeline.functions.gear import GEAR_LABELS, SCORES
from wakeline.operators.evaluation import (
    confusion_counts,
    pooled_macro_f1,
    apply_early_stopping,
)
from wakeline.operators.folds import with_folds
from wakeline.operators.scores import stacked_names
from wakeline.plans import archive, training
from wakeline.sources.tables import create_small_dataframe


def get_fold_size_range(folds):
    sizes = Counter(folds)
    return max(sizes.values()) - min(sizes[fold] for fold in range(5))


def test_folds_are_balanced_shuffled_and_independent_of_partitioning(spark):
    vessels_df = spark.range(20_003).selectExpr(
        "id AS vessel_id", "IF(id < 3, 2, int(id % 7 < 2)) AS class_code"
    )
    rows = sorted(with_folds(vessels_df, ["class_code"]).collect())
    folds = np.array([row.fold for row in rows])
    assert get_fold_size_range(folds) <= 1
    assert all(
        get_fold_size_range(row.fold for row in rows if row.class_code == code) <= 1
        for code in range(3)
    )
    assert all(0.18 < np.mean(folds[lag:] == folds[:-lag]) < 0.22 for lag in (1, 5, 35))
    assert (
        sorted(with_folds(vessels_df.repartition(3), ["class_code"]).collect()) == rows
    )
    assert sorted(with_folds(vessels_df, ["class_code"], seed=1).collect()) != rows


def test_fold_jobs_assign_every_vessel_with_known_gear(spark):
    stratified = training.stratified_folds(spark, get_data_folder("sf0.01")).collect()
    shuffled = training.shuffled_folds(spark, get_data_folder("sf0.01")).collect()
    assert sorted(row[:2] for row in stratified) == sorted(row[:2] for row in shuffled)
    assert get_fold_size_range(row.fold for row in shuffled) <= 1
    assert all(
        get_fold_size_range(row.fold for row in stratified if row.class_code == code)
        <= 1
        for code in range(3)
    )


@pytest.mark.parametrize(
    ("truths", "picks", "expected"),
    [
        ([0, 0, 0, 1, 1, 2], [0, 0, 1, 1, 2, 2], 0.655556),
        ([0, 0], [0, 0], 1),
        ([0, 0], [0, 2], 1 / 3),
    ],
)
def test_macro_f1_weights_observed_classes_equally(spark, truths, picks, expected):
    counts = confusion_counts(
        create_small_dataframe(
            spark, list(zip(truths, picks)), "class_code int, pick int"
        ),
        [],
    )
    assert pooled_macro_f1(counts) == pytest.approx(expected, abs=1e-6)


def test_early_stopping(spark):
    cases = {
        "too_late": ([0.5, 0.4, 0.5, 0.9], (1, 0.5, 3, True)),
        "just_in_time": ([0.5, 0.4, 0.6, 0.1], (3, 0.6, 4, False)),
        "noise": ([0.5, 0.5 + 1e-13], (1, 0.5, 2, False)),
        "limited": ([0.1, 0.2, 0.3, 0.4, 0.5, 0.6], (5, 0.5, 5, False)),
    }
    rows = [
        (name, *point)
        for name, (scores, _) in cases.items()
        for point in enumerate(scores, start=1)
    ]
    curves_df = create_small_dataframe(
        spark, rows[::-1], "name string, round_no int, f1 double"
    )
    results = apply_early_stopping(
        curves_df, ["name"], col("f1"), patience=2, round_limit=5
    ).collect()
    assert {row.name: row[1:] for row in results} == {
        name: expected for name, (_, expected) in cases.items()
    }


def test_stacker_converges_to_reference_optimum(spark):
    stacked_scores, predictions = (
        job(spark, get_data_folder("sf0.01")).orderBy("vessel_id").toArrow().to_pandas()
        for job in (archive.stack_model_scores, archive.fit_score_stacker)
    )
    expected = fit_reference_softmax(
        stacked_scores[stacked_names()].to_numpy(),
        stacked_scores["class_code"].to_numpy(),
    )
    np.testing.assert_allclose(predictions[list(SCORES)], expected, rtol=1e-5)
    assert list(predictions["predicted"]) == [
        GEAR_LABELS[code] for code in expected.argmax(axis=1)
    ]


def test_result_files_are_partitioned_by_model(spark, tmp_path):
    rows = archive.average_fold_scores(
        spark, get_data_folder("sf0.001"), str(tmp_path)
    ).collect()
    for model in {row.model for row in rows}:
        expected_lines = sorted(
            f"{row.vessel_id},{row.predicted}" for row in rows if row.model == model
        )
        assert read_csv_lines(tmp_path / "result" / f"model={model}") == expected_lines
