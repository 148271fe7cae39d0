"""Tests for staged training with increasing early-stopping patience, on the smallest sample dataset."""

from tests.support import get_data_folder
from wakeline.models.recipe import Recipe
from wakeline.models.store import load_models
from wakeline.plans.training import train_in_stages


def test_stages_fit_only_additional_rounds_and_save_final_models(spark, tmp_path):
    recipe = Recipe(features=("speed_mean", "x_std")).with_boosting(
        max_depth=1, min_leaf_tracks=2, round_limit=4
    )
    results = (
        train_in_stages(
            spark, get_data_folder("sf0.001"), str(tmp_path), recipe, patience=2
        )
        .toArrow()
        .to_pandas()
    )
    first_stage, last_stage = (
        stage.set_index("fold").sort_index() for _, stage in results.groupby("patience")
    )
    assert (
        results["last_round"]
        == (results["best_round"] + results["patience"]).clip(upper=4)
    ).all()
    assert set(first_stage["rounds_fitted"]) == {first_stage["last_round"].sum()}
    assert (
        set(last_stage["rounds_fitted"])
        == {(last_stage["last_round"] - first_stage["last_round"]).sum()}
        != {0}
    )
    assert (last_stage["macro_f1"] >= first_stage["macro_f1"]).all()
    saved_models = load_models(spark, f"{tmp_path}/models/ovr_boost")
    assert {
        fold: len(model.rounds) for fold, model in saved_models.models.items()
    } == last_stage["best_round"].to_dict()
