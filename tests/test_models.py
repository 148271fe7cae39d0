"""Tests for tree models on a small synthetic feature table in which two of six features predict the class."""

import threading
import weakref
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.small_fleet import (
    FEATURE_NAMES,
    ONE_ROUND_RECIPE,
    FAST_RECIPE,
    to_pandas_by_vessel,
    make_fleet_matrix,
    compute_held_out_f1,
    compute_model_scores,
    make_packed_df,
)
from tests.support import assert_same_rows, get_file_mtimes
from wakeline.functions.gear import SCORES
from wakeline.models.boosting import fit_boosted_folds, fit_folds
from wakeline.models.matrix import Matrix
from wakeline.models.progress import training_log
from wakeline.models.recipe import SHALLOW, load_recipe
from wakeline.models.resumable import ResumableTraining
from wakeline.models.store import load_models, save_models
from wakeline.models.tree_fitting import fit_together
from wakeline.models.trees import LEAF


@pytest.fixture(scope="module")
def matrix(spark):
    return make_fleet_matrix(spark)


@pytest.fixture(scope="module")
def fitted(matrix):
    return fit_folds(matrix, FAST_RECIPE)


def test_scoring_uses_out_of_fold_model_or_falls_back_to_ensemble_mean(matrix, fitted):
    models, _ = fitted
    values = np.stack(to_pandas_by_vessel(matrix.rows)["values"])
    scores = to_pandas_by_vessel(models.score_matrix(matrix.rows))
    fold_scores = np.stack(
        [compute_model_scores(models.models[fold], values) for fold in range(3)], axis=1
    )
    expected = [
        row.mean(axis=0) if np.isnan(fold) else row[int(fold)]
        for row, fold in zip(fold_scores, scores["fold"])
    ]
    np.testing.assert_allclose(scores[list(SCORES)], expected)
    assert compute_held_out_f1(scores) > 0.85


def test_models_are_truncated_at_earliest_best_round(spark, matrix, fitted):
    models, fits = fitted
    scores = to_pandas_by_vessel(models.score_matrix(matrix.rows))
    for fold, fold_log in (
        training_log(spark, fits)
        .orderBy("round_no")
        .toArrow()
        .to_pandas()
        .groupby("fold")
    ):
        assert (
            len(models.models[fold].rounds)
            == np.argmax(fold_log["macro_f1"]) + 1
            == np.argmax(fold_log["is_best"]) + 1
        )
        assert set(fold_log["confusion"].map(sum)) == {np.sum(scores["fold"] == fold)}
        assert compute_held_out_f1(scores[scores["fold"] == fold]) == pytest.approx(
            fold_log["macro_f1"].max()
        )


def test_held_out_labels_and_features_do_not_leak_into_training(matrix, fitted):
    perturbations = {
        "class_code": "(class_code + 1) % 3",
        "values": "transform(values, value -> 9 * value + 1)",
    }
    perturbed_df = matrix.rows.withColumns(
        {
            name: expr(f"IF(fold = 0, {sql}, {name})")
            for name, sql in perturbations.items()
        }
    )
    (fit,) = fit_boosted_folds(
        replace(matrix, rows=perturbed_df), ONE_ROUND_RECIPE.boosting, [0]
    )
    for tree, original in zip(
        fit.rounds[0], fitted[0].models[0].rounds[0], strict=True
    ):
        np.testing.assert_allclose(tree.value, original.value)


def test_boosting_fits_each_tree_once_and_respects_early_stopping(matrix, monkeypatch):
    fitted_rounds = []
    patch_target = "wakeline.models.boosting.fit_together"
    monkeypatch.setattr(
        patch_target,
        lambda rows, rounds: fitted_rounds.extend(rounds) or fit_together(rows, rounds),
    )
    (stalled_fit,) = fit_boosted_folds(
        matrix,
        replace(FAST_RECIPE.boosting, learning_rate=1e-6, round_limit=1000, patience=2),
        [0],
    )
    assert (
        len(stalled_fit.curve),
        len(stalled_fit.model.rounds),
        len(fitted_rounds),
    ) == (3, 1, 3)
    (improving_fit,) = fit_boosted_folds(
        matrix, replace(SHALLOW, max_depth=1, round_limit=5, patience=1), [0]
    )
    assert (
        len(improving_fit.curve),
        len(improving_fit.model.rounds),
        len(fitted_rounds),
    ) == (5, 5, 3 + 5)


def test_split_counts_sum_to_internal_node_count(spark, fitted):
    models, _ = fitted
    counts = models.split_counts(spark).toArrow().to_pandas()
    assert len(counts) == 3 * len(FEATURE_NAMES)
    for fold, model in models.models.items():
        internal_node_count = sum(
            np.sum(tree.feature != LEAF) for trees in model.rounds for tree in trees
        )
        assert counts.loc[counts["fold"] == fold, "splits"].sum() == internal_node_count
    totals = counts.groupby("feature")["splits"].sum()
    assert list(counts["total_splits"]) == list(totals[counts["feature"]])
    assert list(counts["importance_rank"]) == list(
        totals.rank(method="min", ascending=False)[counts["feature"]]
    )


def test_save_load_round_trip_preserves_scores(spark, matrix, fitted, tmp_path):
    models, _ = fitted
    with pytest.raises(FileNotFoundError):
        load_models(spark, f"{tmp_path}/models")
    save_models(spark, models, f"{tmp_path}/models")
    reloaded = load_models(spark, f"{tmp_path}/models")
    assert (
        reloaded.features,
        reloaded.recipe,
        load_recipe(spark, f"{tmp_path}/models"),
    ) == (FEATURE_NAMES, FAST_RECIPE, FAST_RECIPE)
    assert_same_rows(
        reloaded.score_matrix(matrix.rows), models.score_matrix(matrix.rows)
    )


def test_resumed_training_fits_only_missing_folds(spark, matrix, fitted, tmp_path):
    def fail_on_rebuild():
        pytest.fail("The features were built again")

    training = ResumableTraining(spark, str(tmp_path))
    assert training.run(lambda: matrix, FAST_RECIPE, folds=[0]) == [0]
    first_fold_mtimes = get_file_mtimes(tmp_path / "fit=0")
    # Simulate partial output from an interrupted write.
    (tmp_path / "fit=1/try=cut/scores").mkdir(parents=True)
    (tmp_path / "fit=1/try=cut/scores/part-0.parquet").write_bytes(b"PAR1")

    assert training.run(fail_on_rebuild, FAST_RECIPE) == [1, 2]
    assert get_file_mtimes(tmp_path / "fit=0") == first_fold_mtimes
    scores_df = training.held_out_scores()
    assert set(scores_df.select("fold", "attempt").collect()) == {
        (0, 1),
        (1, 2),
        (2, 2),
    }
    assert_same_rows(
        scores_df.drop("attempt", "best_round"),
        fitted[0].score_matrix(matrix.rows.dropna()),
    )
    assert sorted(training.models().models) == [0, 1, 2]

    mtimes_before = get_file_mtimes(tmp_path)
    assert training.run(fail_on_rebuild, FAST_RECIPE) == []
    assert get_file_mtimes(tmp_path) == mtimes_before
    with pytest.raises(ValueError, match="other settings"):
        training.run(fail_on_rebuild, FAST_RECIPE.with_boosting(max_depth=3))


def test_training_requires_at_least_two_labelled_tracks(spark):
    with pytest.raises(ValueError, match="at least two tracks"):
        fit_folds(
            Matrix.of(
                make_packed_df(spark, [0, None], np.eye(2, len(FEATURE_NAMES))),
                FEATURE_NAMES,
            ),
            ONE_ROUND_RECIPE,
        )
