"""Jobs over archived model runs: evaluation, early stopping, fold averaging and stacking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.functions.gear import class_code, predicted_class
from wakeline.models.recipe import ONE_VS_REST
from wakeline.models.stacker import with_stacker_scores
from wakeline.operators import evaluation, scores
from wakeline.sources.results import write_predictions
from wakeline.sources.tables import read_table
from wakeline.sources.workspace import cut_lineage, new_scratch_path


def _load_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Load each training vessel's ``class_code``, which is null for an unrecognised label."""
    labels_df = read_table(spark, folder, "archive_labels")
    return labels_df.select("vessel_id", class_code(col("label")).alias("class_code"))


def _load_scores(spark: SparkSession, folder: str) -> DataFrame:
    return scores.select_valid_scores(read_table(spark, folder, "archive_scores"))


def _get_out_of_fold_predictions(spark: SparkSession, folder: str) -> DataFrame:
    predictions_df = _load_scores(spark, folder).withColumn("pick", predicted_class())
    return predictions_df.join(_load_classes(spark, folder).dropna(), "vessel_id")


def average_fold_scores(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Average each model's fold scores for the unlabelled vessels, predict their gear and write a result per model."""
    unlabelled_df = _load_scores(spark, folder).join(
        _load_classes(spark, folder), "vessel_id", "left_anti"
    )
    mean_scores_df = scores.mean_scores(unlabelled_df, ["model", "vessel_id"])
    predictions_df = cut_lineage(
        scores.with_prediction(mean_scores_df, scores.TIE_TOLERANCE)
    )
    write_predictions(
        predictions_df,
        f"{output or new_scratch_path(spark, 'averaged')}/result",
        ["model"],
    )
    return predictions_df


def macro_f1_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's out-of-fold macro-F1, per fold and across all folds."""
    return evaluation.macro_f1_by_fold(_get_out_of_fold_predictions(spark, folder))


def gear_confusion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's confusion matrix, with precision, recall and F1 per gear."""
    return evaluation.class_report(
        _get_out_of_fold_predictions(spark, folder), ["model"]
    )


def validation_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the validation macro-F1 after every boosting round of every fold."""
    rounds_df = read_table(spark, folder, "archive_rounds")
    return evaluation.macro_f1_by_round(
        rounds_df.join(_load_classes(spark, folder).dropna(), "vessel_id")
    )


def best_boosting_round(spark: SparkSession, folder: str) -> DataFrame:
    """Select each fold's best boosting round by early stopping on validation macro-F1."""
    patience = ONE_VS_REST.patience
    max_rounds = ONE_VS_REST.round_limit
    best_df = evaluation.apply_early_stopping(
        validation_curve(spark, folder), ["fold"], col("macro_f1"), patience, max_rounds
    )
    return best_df.withColumnRenamed("best_score", "best_macro_f1")


def stack_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the four models' class scores into twelve meta-features per vessel."""
    stacked_df = scores.stack_scores(_load_scores(spark, folder), ["vessel_id"])
    stacked_df = stacked_df.join(_load_classes(spark, folder), "vessel_id", "left")
    return stacked_df.select("vessel_id", "class_code", *scores.stacked_names())


def fit_score_stacker(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the stacking model on the labelled vessels and use it to score every vessel."""
    feature_cols = scores.stacked_names()
    scored_df = with_stacker_scores(
        cut_lineage(stack_model_scores(spark, folder)), feature_cols
    )
    return scores.with_prediction(scored_df.drop(*feature_cols))


def disputed_gear_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the vessels whose declared gear no model predicts, as candidates for inspection or relabelling."""
    return scores.flag_disputed_labels(stack_model_scores(spark, folder))
