"""Tests for the training jobs on the sample dataset. Short runs are enough to measure held-out accuracy."""

import inspect

import numpy as np
import pandas as pd
import pytest

from tests.support import get_data_folder, macro_f1, run_sql
from wakeline.plans import training
from wakeline.plans.features_sql import MODEL_MATRICES

BOOSTING_PARAMS = {"round_limit": 2}
SEARCH_PARAMS = {"round_limit": 1, "fold_count": 2}


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("training")


@pytest.fixture(scope="module")
def cells():
    """Return the expected model inputs (tracks and features) from the reference SQL."""
    return run_sql(get_data_folder("sf0.01"), MODEL_MATRICES).to_pandas()


def vessels(model_inputs, split):
    return sorted(set(model_inputs.loc[model_inputs["split"] == split, "vessel_id"]))


@pytest.mark.parametrize(
    ("job", "limits"),
    [
        (training.predict_test_gear, (10_000, 600)),
        (training.full_length_training, (10_000, 600)),
        (training.tune_boosting_settings, (10_000, 600)),
        (training.shallow_boosting_scores, (2000, 200)),
        (training.deep_boosting_scores, (1000, 200)),
    ],
)
def test_jobs_default_to_full_round_limit_and_patience(job, limits):
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    assert (
        defaults["recipe"].boosting.round_limit,
        defaults["recipe"].boosting.patience,
    ) == limits
    assert (
        defaults.get("round_limit"),
        defaults.get("patience"),
        defaults.get("fold_count", 5),
    ) == (None, None, 5)


def test_training_log_includes_every_fitted_boosting_round(spark):
    recipe = training.SLIM_RECIPE.with_boosting(patience=1)
    log = (
        training.full_length_training(spark, get_data_folder("sf0.001"), recipe=recipe)
        .toArrow()
        .to_pandas()
    )
    assert (
        list(log) == ["fold", "round_no", "confusion", "macro_f1", "is_best"]
        and log["fold"].nunique() == 5
    )
    for _, fold_log in log.groupby("fold"):
        assert sorted(fold_log["round_no"]) == list(
            range(1, fold_log.loc[fold_log["is_best"], "round_no"].item() + 2)
        )
