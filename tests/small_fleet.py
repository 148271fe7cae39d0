"""A small synthetic feature table with two informative features out of six, and a reference tree traversal."""

import numpy as np

from tests.support import macro_f1
from wakeline.functions.gear import GEAR_LABELS, SCORES
from wakeline.models.matrix import Matrix
from wakeline.models.recipe import Recipe
from wakeline.models.trees import LEAF
from wakeline.operators.features import FEATURES
from wakeline.sources.tables import create_small_dataframe

FEATURE_NAMES = list(FEATURES[:6])
FAST_RECIPE = (
    Recipe()
    .with_smoother("cubic")
    .with_boosting(max_depth=2, feature_share=1.0, round_limit=3, patience=2)
)
ONE_ROUND_RECIPE = FAST_RECIPE.with_boosting(round_limit=1)


def make_packed_df(spark, class_codes, features):
    rows = [
        (
            ("test", vessel_id, None, row)
            if code is None
            else ("train", vessel_id, GEAR_LABELS[code], row)
        )
        for vessel_id, (code, row) in enumerate(zip(class_codes, features.tolist()))
    ]
    return create_small_dataframe(
        spark,
        rows,
        "split string, vessel_id bigint, label string, values array<double>",
    )


def make_fleet_matrix(spark, labelled=200):
    rng = np.random.default_rng(0)
    class_codes = rng.choice(3, labelled + 40, p=[0.5, 0.3, 0.2])
    features = rng.normal(size=(len(class_codes), len(FEATURE_NAMES)))
    features[:, :2] += 4 * (class_codes[:, None] == [1, 2])
    return Matrix.of(
        make_packed_df(spark, [*class_codes[:labelled], *[None] * 40], features),
        FEATURE_NAMES,
        fold_count=3,
    )


def to_pandas_by_vessel(df):
    return df.orderBy("vessel_id").toArrow().to_pandas()


def compute_held_out_f1(scores):
    held_out = scores.dropna(subset="fold")
    return macro_f1(
        held_out["class_code"], held_out[list(SCORES)].to_numpy().argmax(axis=1)
    )


def get_decision_path(tree, row):
    path = [0]
    while tree.feature[node := path[-1]] != LEAF:
        path.append(
            tree.left[node]
            if row[tree.feature[node]] <= tree.value[node]
            else tree.right[node]
        )
    return path


def compute_model_scores(model, rows):
    leaf_values = [
        [
            [tree.value[get_decision_path(tree, row)[-1]] for tree in trees]
            for row in rows
        ]
        for trees in model.rounds
    ]
    return 1 / (1 + np.exp(-np.sum(leaf_values, axis=0)))
