"""Tests for boosting cost and correctness, checkpoint recovery, scoring and model export."""

from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import (
    array,
    col,
    exp,
    explode,
    expr,
    get,
    lit,
    spark_partition_id,
    to_json,
    when,
)

from tests.small_fleet import (
    FEATURE_NAMES,
    FAST_RECIPE,
    to_pandas_by_vessel,
    make_fleet_matrix,
    compute_model_scores,
    make_packed_df,
    get_decision_path,
)
from tests.support import assert_same_rows, counting_jobs, get_physical_plan
from wakeline.functions.gear import CLASSES, SCORES
from wakeline.models import boosting, track_blocks, tree_fitting
from wakeline.models.bins import bin_edges, with_bins
from wakeline.models.boosting import fit_folds
from wakeline.models.fold_models import FoldModels
from wakeline.models.matrix import Matrix
from wakeline.models.node_table import ExportedTrees, ExportMismatch, node_table
from wakeline.models.progress import (
    FoldFit,
    HeldOutMetrics,
    TrainingCheckpoint,
    TrainingSession,
    TrainingPaused,
    training_log,
)
from wakeline.models.recipe import ONE_VS_REST
from wakeline.models.tree_fitting import BoostingRound, sample_features
from wakeline.models.trees import LEAF, BoostedModel, Tree
from wakeline.operators.features import FEATURES

SUBSAMPLING_RECIPE = FAST_RECIPE.with_boosting(
    feature_share=0.5, row_share=0.8, round_limit=5, patience=3
)


@pytest.fixture(scope="module")
def matrix(spark):
    return make_fleet_matrix(spark)


@pytest.fixture(scope="module")
def fitted(matrix):
    return fit_folds(matrix, SUBSAMPLING_RECIPE)


def test_jointly_fitted_trees_match_per_class_mllib_trees(matrix):
    settings = replace(ONE_VS_REST, max_depth=3)
    edges = bin_edges(matrix, 64)
    sizes = matrix.learned(0)
    log_odds = expr("array(sin(vessel_id), cos(vessel_id), 2 * sin(3 * vessel_id))")
    train_df = (
        with_bins(matrix.rows, edges)
        .where("model = 0 AND fold != 0")
        .withColumn("log_odds", log_odds)
    )
    train_df = train_df.coalesce(2).checkpoint()
    values = to_pandas_by_vessel(matrix.rows.where("fold != 0"))["values"]
    for code, tree in zip(
        CLASSES,
        BoostingRound(settings, len(FEATURE_NAMES), sizes, 0, 1).fit(train_df),
        strict=True,
    ):
        prob = 1 / (1 + exp(-get("log_odds", code)))
        is_positive = col("class_code") == code
        sampled_bins = array(
            *(
                get("bins", i)
                for i in sample_features(settings, len(FEATURE_NAMES), 0, code, 1)
            )
        )
        class_df = train_df.select(
            "vessel_id",
            array_to_vector(sampled_bins).alias("features"),
            ((is_positive.cast("int") - prob) / (prob * (1 - prob))).alias("label"),
            (
                when(is_positive, sum(sizes) / sizes[code] - 1).otherwise(1)
                * prob
                * (1 - prob)
            ).alias("weight"),
        )
        mllib = DecisionTreeRegressor(
            weightCol="weight", maxDepth=3, maxBins=64, minInstancesPerNode=10
        ).fit(class_df)
        unbinned = tree.unbinned(edges[0])
        predictions = [
            unbinned.value[get_decision_path(unbinned, row)[-1]]
            / settings.learning_rate
            for row in values
        ]
        np.testing.assert_allclose(
            predictions,
            to_pandas_by_vessel(mllib.transform(class_df).drop("features"))[
                "prediction"
            ],
            atol=1e-7,
        )


def test_round_has_fixed_job_count_without_bin_shuffles_bin_writes_or_python_udfs(
    spark, matrix, monkeypatch
):
    checkpointed_dfs = []
    train_dfs = []
    job_counts = []
    cut_lineage = boosting.cut_lineage
    assign_nodes = tree_fitting._seated_rows
    measure = boosting._measure
    monkeypatch.setattr(Matrix, "partition_count", 2)
    monkeypatch.setattr(
        boosting,
        "cut_lineage",
        lambda df: checkpointed_dfs.append(df) or cut_lineage(df),
    )
    monkeypatch.setattr(
        tree_fitting,
        "_seated_rows",
        lambda *args: train_dfs.append(assign_nodes(*args)) or assign_nodes(*args),
    )
    with counting_jobs(spark) as get_job_count:

        def measure_spy(state):
            job_counts.append(get_job_count())
            for df in (checkpointed_dfs[-1], train_dfs[-1]):
                uncached_plan = get_physical_plan(df).partition("InMemoryRelation")[0]
                assert (
                    "Exchange" not in uncached_plan
                    and "Python" not in get_physical_plan(df)
                )
            return measure(state)

        monkeypatch.setattr(boosting, "_measure", measure_spy)
        fit_folds(matrix, FAST_RECIPE.with_boosting(patience=3))
    update_and_eval_jobs = 2
    jobs_per_round = FAST_RECIPE.boosting.max_depth + update_and_eval_jobs
    assert len(job_counts) == 3 and np.diff(job_counts).max() == jobs_per_round
    assert not any("bins" in df.columns for df in checkpointed_dfs)


def test_trees_are_independent_of_partitioning_and_histogram_batch_size(
    matrix, monkeypatch
):
    def fit_trees():
        recipe = SUBSAMPLING_RECIPE.with_boosting(
            max_depth=4, min_leaf_tracks=2, round_limit=2
        )
        return [
            [tree.fields() for trees in fit.rounds for tree in trees]
            for fit in fit_folds(matrix, recipe)[1]
        ]

    baseline = fit_trees()
    monkeypatch.setattr(Matrix, "parts_per_model", 3)
    monkeypatch.setattr(tree_fitting, "_CELLS_AT_ONCE", 7 * 3 * 64)
    assert (
        fit_trees() == baseline
        and max(len(tree["feature"]) for tree in baseline[0]) > 7
    )


def test_child_histograms_aggregate_at_most_half_of_the_tracks(matrix, monkeypatch):
    track_counts = []
    build_histograms = tree_fitting._histograms

    def histograms_spy(tracks, requested_nodes):
        histograms = build_histograms(tracks, requested_nodes)
        track_counts.append(histograms[:, 0, 0].sum())
        return histograms

    monkeypatch.setattr(tree_fitting, "_histograms", histograms_spy)
    fit_folds(matrix, FAST_RECIPE.with_boosting(round_limit=1))
    root_count, child_count = track_counts
    assert (
        root_count == len(CLASSES) * sum(sum(matrix.learned(fold)) for fold in range(3))
        and 0 < child_count <= root_count / 2
    )


@pytest.mark.parametrize(
    ("unmerged", "bin_count"), [(100, 64), (1, 300)], ids=["collected", "merged"]
)
def test_block_aggregation_produces_same_trees_as_row_aggregation(
    spark, matrix, monkeypatch, unmerged, bin_count
):
    def fit_trees():
        recipe = SUBSAMPLING_RECIPE.with_boosting(
            max_depth=4, min_leaf_tracks=2, round_limit=2, bin_count=bin_count
        )
        return [
            [tree.fields() for trees in fit.rounds for tree in trees]
            for fit in fit_folds(matrix, recipe)[1]
        ]

    baseline = fit_trees()
    plans = []
    pack_blocks = tree_fitting.cached_blocks
    monkeypatch.setattr(Matrix, "parts_per_model", 2)
    monkeypatch.setitem(
        boosting._ROUND_SPARK_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch", "17"
    )
    monkeypatch.setattr(track_blocks, "_MOST_UNMERGED_PARTITIONS", unmerged)
    monkeypatch.setattr(tree_fitting, "_FEWEST_TRACKS_IN_BLOCKS", 1)
    monkeypatch.setattr(
        tree_fitting,
        "_seated_rows",
        lambda *_: pytest.fail("Tracks were grouped by cell"),
    )
    monkeypatch.setattr(
        tree_fitting,
        "cached_blocks",
        lambda df, n: plans.append(get_physical_plan(df)) or pack_blocks(df, n),
    )
    assert fit_trees() == baseline and len(plans) == 1
    assert not any(
        "Exchange" in plan.partition("InMemoryRelation")[0] for plan in plans
    )


def test_blocks_are_reused_across_rounds_and_rebuilt_from_saved_log_odds(
    spark, matrix, fitted, tmp_path, monkeypatch
):
    def train(session):
        return fit_folds(
            matrix,
            SUBSAMPLING_RECIPE,
            TrainingCheckpoint(spark, str(tmp_path), session),
        )

    pack_calls = []
    pack_blocks = tree_fitting.cached_blocks
    monkeypatch.setattr(tree_fitting, "_FEWEST_TRACKS_IN_BLOCKS", 1)
    monkeypatch.setattr(boosting, "_ROUNDS_PER_PACKING", 2)
    monkeypatch.setattr(
        tree_fitting,
        "cached_blocks",
        lambda *args: pack_calls.append(args) or pack_blocks(*args),
    )
    with pytest.raises(TrainingPaused):
        train(TrainingSession(pause_after=3))
    assert len(pack_calls) == 2
    models, fits = train(TrainingSession())
    assert models.as_table(spark).collect() == fitted[0].as_table(spark).collect()
    for fit, baseline_fit in zip(fits, fitted[1], strict=True):
        assert [metrics.confusion for metrics in fit.curve] == [
            metrics.confusion for metrics in baseline_fit.curve
        ]
        np.testing.assert_allclose(
            *(
                [metrics.log_loss for metrics in run.curve]
                for run in (fit, baseline_fit)
            )
        )


def test_few_hundred_tracks_need_no_per_round_planning_or_checkpointing(
    spark, monkeypatch
):
    checkpointed_dfs = []
    cut_lineage = boosting.cut_lineage
    monkeypatch.setattr(
        boosting,
        "cut_lineage",
        lambda df: checkpointed_dfs.append(df) or cut_lineage(df),
    )
    monkeypatch.setattr(
        tree_fitting,
        "_seated_rows",
        lambda *_: pytest.fail("Tracks were grouped by cell"),
    )
    _, fits = fit_folds(
        make_fleet_matrix(spark, labelled=330), FAST_RECIPE.with_boosting(patience=3)
    )
    assert [len(fit.rounds) for fit in fits] == [3, 3, 3] and len(checkpointed_dfs) == 1
    assert min(fit.best.merit("macro_f1") for fit in fits) > 0.8


def test_block_sampling_hash_matches_spark_xxhash64(spark):
    ids = np.array([-(2**63), -1, 0, 7, 2**63 - 1])
    df = spark.range(1).select(explode(lit(ids.tolist())).alias("id"))
    seeds, hashes = zip(
        *df.selectExpr("xxhash64('salt')", "xxhash64('salt', id)").collect()
    )
    assert tuple(track_blocks._xxhash64(seeds[0], ids).view(np.int64)) == hashes


@pytest.mark.parametrize(
    ("cores", "parts"), [(8, [3, 3, 11]), (12, [2, 2, 12]), (100, [20, 20, 20])]
)
def test_partition_count_grows_only_when_partitions_are_full(monkeypatch, cores, parts):
    stub_df = SimpleNamespace(
        sparkSession=SimpleNamespace(
            sparkContext=SimpleNamespace(defaultParallelism=cores)
        )
    )

    def get_partitions_per_model(track_count):
        monkeypatch.setattr(Matrix, "sizes", {(0, 0): track_count})
        return Matrix(stub_df, FEATURE_NAMES).parts_per_model

    assert [
        get_partitions_per_model(track_count)
        for track_count in (350_000, 2_100_000, 20_000_000)
    ] == parts


def test_each_partition_contains_tracks_for_one_model(matrix):
    with boosting._materialise_bins(
        matrix, bin_edges(matrix, 8), [0, 2], 3
    ) as binned_df:
        partition_models = (
            binned_df.select(spark_partition_id(), "model").distinct().collect()
        )
    assert sorted(map(tuple, partition_models)) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 2),
        (4, 2),
        (5, 2),
    ]


def test_resuming_after_failure_produces_same_log_and_models(
    spark, matrix, fitted, tmp_path, monkeypatch
):
    def train(session):
        return fit_folds(
            matrix,
            SUBSAMPLING_RECIPE,
            TrainingCheckpoint(spark, str(tmp_path), session),
        )

    def fail_on_third_round(fit):
        if len(fit.rounds) == 3:
            raise RuntimeError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patch.setattr(boosting, "_report", fail_on_third_round)
        train(TrainingSession(rounds_per_save=2))
    # Simulate a partially written checkpoint.
    (tmp_path / "save=1/try=cut/rounds").mkdir(parents=True)
    (tmp_path / "save=1/try=cut/rounds/part-0.parquet").write_bytes(b"PAR1")
    with pytest.raises(TrainingPaused):
        train(TrainingSession(pause_after=1))
    models, fits = train(resumed_session := TrainingSession())
    assert (
        resumed_session.rounds_fitted
        == sum(len(fit.rounds) for fit in fitted[1]) - 3 * 3
        > 0
    )
    logs = (
        training_log(spark, run).withColumn("confusion", to_json("confusion"))
        for run in (fits, fitted[1])
    )
    assert_same_rows(*logs)
    assert models.as_table(spark).collect() == fitted[0].as_table(spark).collect()
    assert (
        train(rerun_session := TrainingSession())[0].as_table(spark).collect()
        == models.as_table(spark).collect()
    )
    assert rerun_session.rounds_fitted == 0


def test_changed_stopping_limits_reuse_saved_rounds_and_match_fresh_run(
    spark, matrix, fitted, tmp_path
):
    def train(recipe):
        models, fits = fit_folds(
            matrix,
            recipe,
            TrainingCheckpoint(spark, str(tmp_path), session := TrainingSession()),
        )
        return (
            models.trees(spark).collect(),
            [fit.curve for fit in fits],
            session.rounds_fitted,
        )

    short_recipe = SUBSAMPLING_RECIPE.with_boosting(round_limit=3, patience=1)
    assert (
        short_recipe.boosting.tree_settings
        == SUBSAMPLING_RECIPE.boosting.tree_settings
        != FAST_RECIPE.boosting.tree_settings
    )
    (*short_run, initial_rounds), (trees, _, additional_rounds) = train(
        short_recipe
    ), train(SUBSAMPLING_RECIPE)
    assert trees == fitted[0].trees(spark).collect()
    assert (
        0
        < additional_rounds
        == sum(len(fit.rounds) for fit in fitted[1]) - initial_rounds
    )
    assert train(short_recipe) == (*short_run, 0)


def test_main_model_stops_600_rounds_after_best_round_or_at_round_limit():
    for best_round, total_rounds in ((37, 637), (9999, 10_000)):
        fit = FoldFit(0, ONE_VS_REST)
        while not fit.is_finished:
            fit.add(
                [],
                HeldOutMetrics(
                    [min(len(fit.rounds) + 1, best_round), 10_000, 0, 0, 1, 0, 0, 0, 1],
                    0.0,
                ),
            )
        assert (fit.best_round, len(fit.rounds)) == (best_round, total_rounds)


def test_scoring_600_round_model_uses_one_shuffle_and_no_python_udfs(matrix):
    rng = np.random.default_rng(0)

    def make_random_tree():
        root_feature, child_feature = rng.integers(len(FEATURE_NAMES), size=2)
        children = [1, LEAF, 3, LEAF, LEAF], [2, LEAF, 4, LEAF, LEAF]
        return Tree.from_fields(
            [
                [root_feature, LEAF, child_feature, LEAF, LEAF],
                rng.normal(size=5) / 10,
                *children,
            ]
        )

    model = BoostedModel([[make_random_tree() for _ in CLASSES] for _ in range(600)])
    test_df = matrix.rows.where("fold IS NULL")
    scored_df = FoldModels({0: model}, FEATURE_NAMES, FAST_RECIPE).score_matrix(test_df)
    assert (
        "Python" not in get_physical_plan(scored_df)
        and get_physical_plan(scored_df).count("Exchange hash") == 1
    )
    np.testing.assert_allclose(
        to_pandas_by_vessel(scored_df)[list(SCORES)],
        compute_model_scores(model, to_pandas_by_vessel(test_df)["values"]),
    )


def test_feature_sampling_is_seeded_and_differs_per_tree():
    samples = [
        sample_features(ONE_VS_REST, 191, 0, code, round_no)
        for code in CLASSES
        for round_no in (1, 2)
    ]
    assert len(set(map(tuple, samples))) == 6 and {
        len(set(sample)) for sample in samples
    } == {96}
    assert (
        sample_features(ONE_VS_REST, 191, 0, 0, 1) == samples[0] == sorted(samples[0])
    )
    assert sample_features(replace(ONE_VS_REST, seed=1), 191, 0, 0, 1) != samples[0]


def test_exported_node_table_matches_trees_and_reproduces_scores(
    spark, matrix, fitted, tmp_path
):
    models = fitted[0]
    tracks = to_pandas_by_vessel(matrix.rows.dropna())
    export = ExportedTrees(spark, str(tmp_path))
    table = export.write(matrix, models).orderBy("node_no").toArrow().to_pandas()
    nodes_by_tree = table.groupby(["fold", "class_code", "round_no"])
    assert len(nodes_by_tree) == sum(
        len(model.rounds) for model in models.models.values()
    ) * len(CLASSES)
    for (fold, code, round_no), nodes in nodes_by_tree:
        tree, (root_sample, *child_samples) = (
            models.models[fold].rounds[round_no - 1][code],
            nodes["sampled"],
        )
        train_values = tracks.loc[tracks["fold"] != fold, "values"]
        visit_counts = Counter(
            node for row in train_values for node in get_decision_path(tree, row)
        )
        assert dict(zip(nodes["node_no"], nodes["vessels"])) == visit_counts
        assert (
            len(root_sample) == 3
            and set(nodes["feature"].dropna()) <= set(root_sample)
            and pd.isna(child_samples).all()
        )
        split_fields = nodes[["feature", "threshold", "left_node", "right_node"]]
        assert (
            split_fields.isna().eq(nodes["leaf_value"].notna(), axis=0).all(axis=None)
        )

    reordered = matrix.restricted_to(FEATURE_NAMES[::-1])
    expected = models.score_matrix(matrix.rows)
    assert_same_rows(export.score(reordered), expected)
    with pytest.raises(ExportMismatch, match="vessel 7 "):
        export.validate(
            matrix,
            expected.withColumn(
                "score_1", expr("score_1 + IF(vessel_id = 7, 1e-6, 0)")
            ),
        )


def test_node_table_aggregates_by_leaf_before_exploding_paths(matrix, fitted):
    plan = get_physical_plan(node_table(matrix, fitted[0]))
    (explode_line,) = (
        line for line in plan.splitlines() if "explode(aggregate(" in line
    )
    assert "values#" not in explode_line


def test_scoring_traverses_trees_without_higher_order_functions(matrix, fitted):
    plan = get_physical_plan(fitted[0].score_matrix(matrix.rows))
    pre_shuffle_plan = plan.partition("Exchange hash")[2]
    assert (
        "BroadcastHashJoin" in pre_shuffle_plan
        and "lambdafunction" not in pre_shuffle_plan
    )


def test_bin_edges_avoid_sort_based_aggregation_on_wide_matrix(spark, monkeypatch):
    values = np.random.default_rng(0).normal(size=(60, len(FEATURES)))
    group_counts = []
    wide_matrix = Matrix.of(
        make_packed_df(spark, [0, 1, 2] * 20, values), FEATURES, fold_count=2
    )
    x_train = np.stack(
        to_pandas_by_vessel(wide_matrix.rows.where("fold != 0"))["values"]
    )
    df_class = type(wide_matrix.rows)
    collect = type(wide_matrix.rows).collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: group_counts.append(len(rows := collect(df))) or rows,
    )
    edges = bin_edges(wide_matrix, 4)
    assert max(group_counts) < int(
        spark.conf.get("spark.sql.objectHashAggregate.sortBased.fallbackThreshold")
    )
    assert (x_train[..., None] == edges[0]).any(axis=0).all()
    assert np.abs(
        (x_train[..., None] <= edges[0]).mean(axis=0) - [0.25, 0.5, 0.75]
    ).max() <= 1 / 40 + 1 / len(x_train)
