"""Jobs that cross-validate gear classifiers on the feature table and generate predictions.

A ``recipe`` configures the cleaning rules, features and boosting hyperparameters. ``round_limit`` and ``patience``,
if given, override the recipe's values. Search jobs save the best recipe to ``<output>/recipe``, for ``load_recipe``.
Rerunning a job with the same ``output`` is safe, whether or not the first run completed. Jobs that save their models
resume from the last saved boosting round, even with a different round limit or patience.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, broadcast, col, lit, max_by

from wakeline.columns import LABELLED_TRACK_KEY, TEST, TRAIN, VESSEL_SPLIT_KEY
from wakeline.functions.gear import SCORES
from wakeline.models import search
from wakeline.models.boosting import fit_folds
from wakeline.models.forest import ForestSettings, forest_scores
from wakeline.models.matrix import Matrix, pack_model_inputs
from wakeline.models.nested import evaluate_nested
from wakeline.models.node_table import ExportedTrees
from wakeline.models.progress import TrainingSession
from wakeline.models.recipe import DEEP, SHALLOW, Recipe, save_recipe
from wakeline.models.reporting import (
    MAIN_MODEL,
    TRACK_SCORE_COLUMNS,
    publish_boosting,
    publish_scores,
    report_macro_f1,
)
from wakeline.models.resumable import ResumableTraining
from wakeline.models.stacker import with_stacker_scores
from wakeline.models.store import load_models
from wakeline.operators.cleaning import clean_reports
from wakeline.operators.features import (
    FEATURE_BLOCKS,
    FEATURES,
    MANUAL_FEATURES,
    track_features,
)
from wakeline.operators.folds import FOLD_COUNT, with_folds
from wakeline.operators.labels import vessel_classes
from wakeline.operators.scores import stack_scores, stacked_names, with_prediction
from wakeline.operators.smoothing import SMOOTHERS
from wakeline.plans.inputs import read_all_reports, build_model_inputs, train_reports
from wakeline.sources.results import check_replaceable, write_predictions
from wakeline.sources.tables import publish_table, read_published
from wakeline.sources.workspace import cut_lineage, new_scratch_path

# Kernel-smoothed tracks, manually selected features and deeper, subsampled trees.
SLIM_RECIPE = (
    Recipe(features=MANUAL_FEATURES)
    .with_smoother("kernel")
    .with_boosting(max_depth=7, learning_rate=0.1, row_share=0.8, feature_share=0.6)
)

# Two features that make it easy to see which smoother was applied to the model inputs.
_DISPLAY_FEATURES = ("x_mean", "heading_std")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the training vessels to five shuffled folds, stratified by class."""
    return with_folds(
        cut_lineage(vessel_classes(train_reports(spark, folder))), ["class_code"]
    )


def shuffled_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the training vessels to five shuffled folds of equal size, without stratification."""
    return with_folds(cut_lineage(vessel_classes(train_reports(spark, folder))))


def _train_boosted_model(
    spark: SparkSession,
    folder: str,
    output: str | None,
    model: str,
    recipe: Recipe,
    stratified: bool = True,
) -> DataFrame:
    matrix = Matrix.of(*build_model_inputs(spark, folder, recipe), stratified)
    return publish_boosting(
        matrix, recipe, model, output or new_scratch_path(spark, model)
    )


def cross_validate_boosted_trees(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    recipe: Recipe = Recipe(),
    round_limit: int | None = None,
    patience: int | None = None,
) -> DataFrame:
    """Fit one-vs-rest boosted trees on five folds and return each training vessel's out-of-fold scores."""
    scores_df = _train_boosted_model(
        spark,
        folder,
        output,
        MAIN_MODEL,
        recipe.with_boosting(round_limit=round_limit, patience=patience),
    )
    return scores_df.filter(col("split") != TEST).select(
        "vessel_id", "label", "fold", "best_round", *SCORES, "predicted"
    )


def full_length_training(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    recipe: Recipe = Recipe(),
    sitting: TrainingSession | None = None,
) -> DataFrame:
    """Train the five fold models until early stopping, save them, and return the per-round training log.

    ``sitting`` is a training session that sets the checkpoint interval and can pause the job after a number of rounds.
    """
    output = output or new_scratch_path(spark, "training")
    publish_boosting(
        Matrix.of(*build_model_inputs(spark, folder, recipe)),
        recipe,
        MAIN_MODEL,
        output,
        sitting,
    )
    return read_published(spark, f"{output}/curves/{MAIN_MODEL}").drop("log_loss")


def train_in_stages(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    recipe: Recipe = Recipe(),
    round_limit: int | None = None,
    patience: int | None = None,
    stages: Sequence[int] = (1, 10, 100),
) -> DataFrame:
    """Train with increasing early-stopping patience, so that usable models are saved long before the full run ends.

    Runs one stage for each value in ``stages`` below the recipe's patience, then one with the recipe's patience. Each
    stage publishes its models and scores, and fits only rounds that earlier stages have not. Returns one row per stage
    and fold with ``best_round``, its held-out ``macro_f1``, ``last_round``, and the stage's total ``rounds_fitted``
    across all folds.
    """
    output = output or new_scratch_path(spark, "training")
    recipe = recipe.with_boosting(round_limit=round_limit, patience=patience)
    matrix = Matrix.of(*build_model_inputs(spark, folder, recipe))
    input_fingerprint = matrix.fingerprint()
    max_patience = recipe.boosting.patience
    stage_results = []
    for stage_patience in sorted(
        {min(stage, max_patience) for stage in (*stages, max_patience)}
    ):
        publish_boosting(
            matrix,
            recipe.with_boosting(patience=stage_patience),
            MAIN_MODEL,
            output,
            training_session := TrainingSession(),
            input_fingerprint,
        )
        log_df = read_published(spark, f"{output}/curves/{MAIN_MODEL}").withColumn(
            "patience", lit(stage_patience)
        )
        fold_metrics_df = log_df.groupBy("patience", "fold").agg(
            max_by("round_no", "is_best").alias("best_round"),
            max_by("macro_f1", "is_best").alias("macro_f1"),
            F.max("round_no").alias("last_round"),
        )
        stage_results.append(
            fold_metrics_df.withColumn(
                "rounds_fitted", lit(training_session.rounds_fitted)
            )
        )
    return reduce(DataFrame.union, stage_results)


def export_boosted_trees(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    recipe: Recipe = Recipe(),
    round_limit: int | None = None,
    patience: int | None = None,
) -> DataFrame:
    """Train the fold models and write them to ``<output>/export`` as a node table, for use outside this library.

    Fails unless the exported table alone reproduces the models' scores for the test vessels. Empty folds are skipped.
    """
    output = output or new_scratch_path(spark, "exported")
    recipe = recipe.with_boosting(round_limit=round_limit, patience=patience)
    matrix = Matrix.of(*build_model_inputs(spark, folder, recipe))
    publish_boosting(matrix, recipe, MAIN_MODEL, output)
    models = load_models(spark, f"{output}/models/{MAIN_MODEL}")
    models = replace(
        models, models={fold: models.models[fold] for fold, _ in sorted(matrix.sizes)}
    )
    exported_trees = ExportedTrees(spark, f"{output}/export")
    test_df = matrix.rows.filter(col("split") == TEST)
    nodes_df = exported_trees.write(matrix, models)
    exported_trees.validate(replace(matrix, rows=test_df), models.score_matrix(test_df))
    return nodes_df


def nested_gear_evaluation(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    recipe: Recipe = Recipe(),
    round_limit: int | None = None,
    patience: int | None = None,
    fold_count: int = FOLD_COUNT,
) -> DataFrame:
    """Score each training vessel with nested cross-validation.

    Each outer fold is held out from the entire pipeline, from feature pruning to early stopping. The gap between
    ``inner_macro_f1``, the pipeline's own cross-validation estimate, and ``outer_macro_f1`` is its optimistic bias.
    Both are stored per outer fold and overall in ``<output>/nested_metrics``.
    """
    recipe = recipe.with_boosting(round_limit=round_limit, patience=patience)
    reports_df = train_reports(spark, folder).withColumn("split", lit(TRAIN))
    cleaned_df = clean_reports(reports_df, VESSEL_SPLIT_KEY, rules=recipe.cleaning)
    outer_matrix = Matrix.of(
        *pack_model_inputs(cleaned_df, recipe.features or FEATURES),
        fold_count=fold_count,
    )
    scores_df, metrics_df = evaluate_nested(outer_matrix, recipe)
    publish_table(
        metrics_df, f"{output or new_scratch_path(spark, 'nested')}/nested_metrics"
    )
    limit_exprs = (
        f"{getattr(recipe.boosting, name)} AS {name}"
        for name in ("round_limit", "patience")
    )
    return scores_df.join(broadcast(metrics_df), "outer_fold").selectExpr(
        *(
            "vessel_id",
            "label",
            "outer_fold",
            "size(features) AS feature_count",
            *limit_exprs,
        ),
        *(*SCORES, "predicted", "inner_macro_f1", "outer_macro_f1"),
    )


def predict_test_gear(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    recipe: Recipe = Recipe(),
    round_limit: int | None = None,
    patience: int | None = None,
    result: str | None = None,
) -> DataFrame:
    """Predict each test vessel's gear from the mean scores of the five fold models.

    Overwrites any existing predictions in ``result``, which defaults to ``<output>/result``.
    """
    output = output or new_scratch_path(spark, "predicted")
    result = result or f"{output}/result"
    check_replaceable(spark, result)
    scores_df = _train_boosted_model(
        spark,
        folder,
        output,
        MAIN_MODEL,
        recipe.with_boosting(round_limit=round_limit, patience=patience),
    )
    predictions_df = scores_df.filter(col("split") == TEST).select(
        "vessel_id", *SCORES, "predicted"
    )
    write_predictions(predictions_df, result)
    return predictions_df


def classify_with_chosen_recipe(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    recipe: Recipe = SLIM_RECIPE,
    round_limit: int | None = None,
    patience: int | None = None,
) -> DataFrame:
    """Train and save the models with their recipe, then classify the raw test reports using only the saved artifacts.

    Training tracks get out-of-fold scores. The result includes ``x_mean`` and ``heading_std`` if the models use them.
    The test vessels' predictions overwrite any existing ones in ``<output>/result``.
    """
    output = output or new_scratch_path(spark, "classified")
    recipe = recipe.with_boosting(round_limit=round_limit, patience=patience)
    packed_df, feature_names = build_model_inputs(spark, folder, recipe)
    display_cols = {
        name: col("values")[feature_names.index(name)]
        for name in _DISPLAY_FEATURES
        if name in feature_names
    }
    matrix = Matrix.of(
        packed_df.filter(col("split") != TEST).withColumns(display_cols), feature_names
    )
    out_of_fold_df = publish_boosting(matrix, recipe, MAIN_MODEL, output)

    saved_models = load_models(spark, f"{output}/models/{MAIN_MODEL}")
    reports_df = read_all_reports(spark, folder).filter(col("split") == TEST)
    features_df = track_features(
        clean_reports(reports_df, VESSEL_SPLIT_KEY, rules=saved_models.recipe.cleaning),
        saved_models.features,
    )
    scores_df = saved_models.score_features(
        features_df, [*LABELLED_TRACK_KEY, *display_cols]
    )
    predictions_df = publish_table(with_prediction(scores_df), f"{output}/tested")
    write_predictions(predictions_df, f"{output}/result")
    combined_df = out_of_fold_df.unionByName(predictions_df, allowMissingColumns=True)
    return combined_df.select(
        *LABELLED_TRACK_KEY, *display_cols, "fold", *SCORES, "predicted"
    )


def shallow_boosting_scores(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    recipe: Recipe = Recipe(boosting=SHALLOW),
    round_limit: int | None = None,
    patience: int | None = None,
) -> DataFrame:
    """Return class probabilities from shallow boosted trees with early stopping on log loss.

    Scores are out-of-fold for training tracks and averaged across folds for test tracks.
    """
    recipe = recipe.with_boosting(round_limit=round_limit, patience=patience)
    return _train_boosted_model(spark, folder, output, "shallow_boost", recipe).select(
        *TRACK_SCORE_COLUMNS
    )


def deep_boosting_scores(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    recipe: Recipe = Recipe(boosting=DEEP),
    round_limit: int | None = None,
    patience: int | None = None,
) -> DataFrame:
    """Return class probabilities from deeper, subsampled boosted trees.

    Scores are out-of-fold for training tracks and averaged across folds for test tracks.
    """
    recipe = recipe.with_boosting(round_limit=round_limit, patience=patience)
    return _train_boosted_model(
        spark, folder, output, "deep_boost", recipe, stratified=False
    ).select(*TRACK_SCORE_COLUMNS)


def random_forest_scores(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    recipe: Recipe = Recipe(),
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return class probabilities from a random forest.

    Scores are out-of-fold for training tracks and averaged across folds for test tracks.
    """
    matrix = Matrix.of(*build_model_inputs(spark, folder, recipe), stratified=False)
    scores_df = publish_scores(
        forest_scores(matrix, forest),
        "forest",
        output or new_scratch_path(spark, "forest"),
    )
    return scores_df.select(*TRACK_SCORE_COLUMNS)


def stacked_gear_ensemble(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    recipe: Recipe = Recipe(),
    round_limit: int | None = None,
    patience: int | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Cross-validate the random forest and the three boosters, and stack their scores with a meta-model.

    Training tracks have only out-of-fold scores, so the meta-model is never fitted on in-sample scores. The recipe's
    boosting settings apply to the main model; ``round_limit`` and ``patience`` apply to all three boosters.
    """
    output = output or new_scratch_path(spark, "ensemble")
    packed_df, feature_names = build_model_inputs(spark, folder, recipe)
    stratified_matrix, shuffled_matrix = (
        Matrix.of(packed_df, feature_names, stratified) for stratified in (True, False)
    )
    boosters = {
        MAIN_MODEL: (recipe.boosting, stratified_matrix),
        "shallow_boost": (SHALLOW, stratified_matrix),
        "deep_boost": (DEEP, shuffled_matrix),
    }

    def train_booster(model: str) -> DataFrame:
        settings, matrix = boosters[model]
        model_recipe = replace(recipe, boosting=settings).with_boosting(
            round_limit=round_limit, patience=patience
        )
        return (
            publish_boosting(matrix, model_recipe, model, output)
            .drop("best_round")
            .withColumn("model", lit(model))
        )

    scores_df = publish_scores(
        forest_scores(shuffled_matrix, forest), "forest", output
    ).withColumn("model", lit("forest"))
    scores_df = reduce(
        DataFrame.unionByName,
        stratified_matrix.in_parallel(
            train_booster, boosters, stratified_matrix.trials_at_once
        ),
        scores_df,
    )
    stacked_df = cut_lineage(
        stack_scores(scores_df, ["split", "vessel_id", "label", "class_code"])
    )
    return with_prediction(with_stacker_scores(stacked_df, stacked_names())).select(
        "split",
        "vessel_id",
        "label",
        array(*stacked_names()).alias("base_scores"),
        *SCORES,
        "predicted",
    )


def feature_split_counts(
    spark: SparkSession,
    folder: str,
    recipe: Recipe = Recipe(),
    round_limit: int | None = None,
    patience: int | None = None,
) -> DataFrame:
    """Rank the features by how often each fold's boosted trees split on them."""
    recipe = recipe.with_boosting(round_limit=round_limit, patience=patience)
    models, _ = fit_folds(Matrix.of(*build_model_inputs(spark, folder, recipe)), recipe)
    return models.split_counts(spark)


def resume_fold_training(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    recipe: Recipe = Recipe(),
    round_limit: int | None = None,
    patience: int | None = None,
    pause_after: int = 2,
) -> DataFrame:
    """Cross-validate in two runs: fit ``pause_after`` folds, then resume from the saved state alone to fit the rest.

    ``attempt`` identifies the run that fitted the model used to score a vessel. Given the ``output`` of an interrupted
    run, the job fits only the missing folds.
    """
    output = output or new_scratch_path(spark, "training")
    recipe = recipe.with_boosting(round_limit=round_limit, patience=patience)
    for folds in (range(pause_after), range(FOLD_COUNT)):
        trainer = ResumableTraining(spark, output)
        trainer.run(
            lambda: Matrix.of(*build_model_inputs(spark, folder, recipe)), recipe, folds
        )
    scores_df = with_prediction(trainer.held_out_scores())
    report_macro_f1(scores_df, MAIN_MODEL, new_scratch_path(spark, "report"))
    return scores_df.select(
        "vessel_id", "label", "fold", "attempt", "best_round", *SCORES, "predicted"
    )


def feature_block_ablation(
    spark: SparkSession,
    folder: str,
    recipe: Recipe = Recipe(),
    round_limit: int | None = None,
    patience: int | None = None,
    fold_count: int = FOLD_COUNT,
) -> DataFrame:
    """Retrain without each feature block in turn, to find which blocks can be dropped without reducing macro-F1."""
    recipe = recipe.with_boosting(round_limit=round_limit, patience=patience)
    matrix = Matrix.of(
        *build_model_inputs(spark, folder, recipe), fold_count=fold_count
    )
    return search.ablate_blocks(matrix, recipe, FEATURE_BLOCKS)


def _publish_search_results(
    trials_df: DataFrame, best_recipe: Recipe, output: str | None, table_name: str
) -> DataFrame:
    output = output or new_scratch_path(trials_df.sparkSession, table_name)
    save_recipe(trials_df.sparkSession, best_recipe, f"{output}/recipe")
    return publish_table(trials_df, f"{output}/{table_name}")


def eliminate_weak_features(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    recipe: Recipe = Recipe(),
    round_limit: int | None = None,
    patience: int | None = None,
    fold_count: int = FOLD_COUNT,
) -> DataFrame:
    """Run recursive feature elimination, dropping the least-used half and retraining until macro-F1 degrades.

    Saves every step with its feature list.
    """
    recipe = recipe.with_boosting(round_limit=round_limit, patience=patience)
    matrix = Matrix.of(
        *build_model_inputs(spark, folder, recipe), fold_count=fold_count
    )
    return _publish_search_results(
        *search.eliminate_features(matrix, recipe), output, "elimination_steps"
    )


def tune_boosting_settings(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    recipe: Recipe = Recipe(),
    round_limit: int | None = None,
    patience: int | None = None,
    fold_count: int = FOLD_COUNT,
) -> DataFrame:
    """Tune depth, learning rate and subsampling rates on held-out macro-F1. Saves all trials and flags the best."""
    recipe = recipe.with_boosting(round_limit=round_limit, patience=patience)
    matrix = Matrix.of(
        *build_model_inputs(spark, folder, recipe), fold_count=fold_count
    )
    return _publish_search_results(
        *search.tune_settings(matrix, recipe), output, "tuning_trials"
    )


def select_smoother_by_score(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    recipe: Recipe = Recipe(),
    round_limit: int | None = None,
    patience: int | None = None,
) -> DataFrame:
    """Clean, compute features and cross-validate with each smoother and without smoothing, and flag the best trial."""
    recipe = recipe.with_boosting(round_limit=round_limit, patience=patience)
    reports_df = read_all_reports(spark, folder)
    search_result = search.choose_smoother(
        lambda rules: clean_reports(reports_df, VESSEL_SPLIT_KEY, rules=rules), recipe
    )
    trial_order = array_position(lit(list(SMOOTHERS)), col("smoother"))
    return _publish_search_results(*search_result, output, "smoother_trials").orderBy(
        trial_order
    )
