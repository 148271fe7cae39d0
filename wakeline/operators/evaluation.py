"""Classifier evaluation: confusion matrices, macro-F1 and early stopping."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    get,
    posexplode,
    sort_array,
    struct,
    when,
)

from wakeline.functions.gear import CLASSES

# A boosting round must improve on the best score by more than this to become the new best.
MIN_GAIN = 1e-12

_CONFUSION_COLUMNS = {
    (actual, pred): f"true_{actual}_as_{pred}" for actual in CLASSES for pred in CLASSES
}


def confusion_counts(
    predictions: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per group with the confusion matrix of ``class_code`` against ``pick``, plus any ``extra_aggs``."""
    cells = (
        expr(f"count_if(class_code = {actual} AND pick = {pred}) AS {name}")
        for (actual, pred), name in _CONFUSION_COLUMNS.items()
    )
    return predictions.groupBy(*keys).agg(*cells, *extra_aggs)


def _actual_count_sql(code: int) -> str:
    return f"({' + '.join(_CONFUSION_COLUMNS[code, pred] for pred in CLASSES)})"


def _predicted_count_sql(code: int) -> str:
    return f"({' + '.join(_CONFUSION_COLUMNS[actual, code] for actual in CLASSES)})"


def _f1_sql(code: int) -> str:
    """Return SQL for the F1 of a class, which is null if the class has no actual or predicted instances."""
    return f"try_divide(2 * {_CONFUSION_COLUMNS[code, code]}, {_actual_count_sql(code)} + {_predicted_count_sql(code)})"


def vessel_count() -> Column:
    """Return the total number of predictions in a row of :func:`confusion_counts`."""
    return expr(" + ".join(_CONFUSION_COLUMNS.values()))


def macro_f1() -> Column:
    """Return the unweighted mean F1 of a :func:`confusion_counts` row, over classes with actual or predicted instances."""
    f1_sum = " + ".join(f"coalesce({_f1_sql(code)}, 0)" for code in CLASSES)
    class_count = " + ".join(f"int({_f1_sql(code)} IS NOT NULL)" for code in CLASSES)
    return expr(f"try_divide({f1_sum}, {class_count})")


def macro_f1_from_confusion(confusion: Sequence[int]) -> float:
    """Like :func:`macro_f1`, for nine counts ordered by actual, then predicted class. Returns 0 if all counts are 0."""
    matrix = np.reshape(confusion, (len(CLASSES), len(CLASSES)))
    totals = matrix.sum(axis=0) + matrix.sum(axis=1)
    return (
        float(np.mean(2 * matrix.diagonal()[totals > 0] / totals[totals > 0]))
        if totals.any()
        else 0.0
    )


def pooled_macro_f1(counts: DataFrame) -> float:
    """Compute macro-F1 over the sum of all rows of :func:`confusion_counts`."""
    return (
        counts.selectExpr(
            *(f"sum({name}) AS {name}" for name in _CONFUSION_COLUMNS.values())
        )
        .select(macro_f1())
        .first()[0]
    )


def macro_f1_by_fold(predictions: DataFrame) -> DataFrame:
    """Compute macro-F1 per ``model`` and ``fold``, and ``overall_macro_f1`` pooled across each model's folds."""
    folds = confusion_counts(predictions, ["model", "fold"]).withColumns(
        {"vessels": vessel_count(), "macro_f1": macro_f1()}
    )
    pooled = folds.withColumns(
        {
            name: F.sum(name).over(Window.partitionBy("model"))
            for name in _CONFUSION_COLUMNS.values()
        }
    )
    return pooled.select(
        "model", "fold", "vessels", "macro_f1", macro_f1().alias("overall_macro_f1")
    )


def class_report(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return prediction counts, precision, recall and F1 per group and actual class. Undefined metrics are 0."""

    def class_metrics_sql(code: int) -> str:
        fields = [
            f"{code} AS class_code",
            *(
                f"{_CONFUSION_COLUMNS[code, pred]} AS predicted_{pred}"
                for pred in CLASSES
            ),
            f"coalesce(try_divide({_CONFUSION_COLUMNS[code, code]}, {_predicted_count_sql(code)}), 0) AS class_precision",
            f"coalesce(try_divide({_CONFUSION_COLUMNS[code, code]}, {_actual_count_sql(code)}), 0) AS class_recall",
            f"coalesce({_f1_sql(code)}, 0) AS class_f1",
        ]
        return f"struct({', '.join(fields)})"

    return confusion_counts(predictions, keys).selectExpr(
        *keys, f"inline(array({', '.join(map(class_metrics_sql, CLASSES))}))"
    )


def macro_f1_by_round(logs: DataFrame) -> DataFrame:
    """Compute macro-F1 per ``fold`` and ``round_no`` from each held-out vessel's ``class_code`` and ``picks`` array."""
    predictions = logs.select(
        "fold", "class_code", posexplode("picks").alias("place", "pick")
    )
    counts = confusion_counts(
        predictions.filter(col("pick").isin(*CLASSES)), ["fold", "place"]
    )
    return counts.select(
        "fold",
        (col("place") + 1).alias("round_no"),
        vessel_count().alias("vessels"),
        macro_f1().alias("macro_f1"),
    )


def apply_early_stopping(
    curve: DataFrame,
    keys: Sequence[str],
    score: Column,
    patience: int,
    round_limit: int,
) -> DataFrame:
    """Scan each group's ``score`` in ``round_no`` order, stopping after ``patience`` rounds without improvement.

    Returns ``best_round``, ``best_score``, ``stop_round`` (the last round evaluated) and ``stopped_early``.
    ``round_limit`` bounds the size of the array collected per group.
    """

    def make_state(
        best_round: Column, best_score: Column, stop_round: Column
    ) -> Column:
        return struct(
            best_round.alias("best_round"),
            best_score.alias("best_score"),
            stop_round.alias("stop_round"),
            (stop_round - best_round >= patience).alias("stopped_early"),
        )

    def make_best_state(point: Column) -> Column:
        return make_state(point["round_no"], point["score"], point["round_no"])

    def update_state(acc: Column, point: Column) -> Column:
        return (
            when(acc["stopped_early"], acc)
            .when(point["score"] - acc["best_score"] > MIN_GAIN, make_best_state(point))
            .otherwise(
                make_state(acc["best_round"], acc["best_score"], point["round_no"])
            )
        )

    points = sort_array(collect_list(struct("round_no", score.alias("score")))).alias(
        "points"
    )
    curves = curve.filter(col("round_no") <= round_limit).groupBy(*keys).agg(points)
    final_state = aggregate(
        "points", make_best_state(get("points", 0)), update_state
    ).alias("outcome")
    return curves.select(*keys, final_state).select(*keys, "outcome.*")
