"""Cross-validated one-vs-rest boosted trees with early stopping.

MLlib's booster supports neither early stopping on macro-F1 nor resuming a fit. Instead, each boosting round here fits
one regression tree per class to the Newton step of the log loss (Friedman, Hastie and Tibshirani, 2000).

Binned features are materialised once, separately from the log-odds. The tables are co-partitioned and sorted alike,
so joining them needs no shuffle. Folds train in lockstep: one aggregation grows a level of all their trees, one pass
updates the log-odds, and one aggregation evaluates all folds. No round shuffles or writes the bins. On small datasets,
rounds need no Python workers. On large ones, tracks and log-odds are packed into blocks that are reused across rounds.

The held-out fold is used for both early stopping and evaluation, so held-out metrics are slightly optimistic.
"""

import json
import logging
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, from_json, get, lit, pmod

from wakeline.functions.gear import CLASSES
from wakeline.models.bins import bin_edges, with_bins
from wakeline.models.fold_models import FoldModels
from wakeline.models.matrix import Matrix
from wakeline.models.progress import FoldFit, HeldOutMetrics, TrainingCheckpoint
from wakeline.models.recipe import BoostingSettings, Recipe
from wakeline.models.tree_fitting import BoostingRound, fit_together
from wakeline.models.trees import TREE_TYPE, Tree, leaf_value
from wakeline.session import clone_session
from wakeline.sources.tables import write_table
from wakeline.sources.workspace import cut_lineage, scratch_folder

_KEY = ["part", "vessel_id", "model"]
_STATE_COLUMNS = ["vessel_id", "model", "fold", "class_code"]
_CONFUSION_CELL_COUNT = len(CLASSES) ** 2
_ROUNDS_PER_REPORT = 100

# Each round extends the lineage of the blocks, so they are repacked from checkpointed log-odds at this interval.
_ROUNDS_PER_PACKING = 32

# Trees by fold, held-out metrics by fold, and a callable that returns the updated log-odds.
_RoundResult = tuple[
    dict[int, list[Tree]], dict[int, HeldOutMetrics], Callable[[], DataFrame]
]

_ROUND_SPARK_CONF = {
    # A checkpoint preserves its partitioning only when adaptive query execution is disabled.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxSinglePartitionBytes": str(sys.maxsize),
    # Histogram sums cannot overflow below two billion tracks, and overflow checks slow down the aggregation.
    "spark.sql.ansi.enabled": "false",
    # Size Spark's first-level (fast) aggregation hash map to hold a task's histograms.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
    # Reduce planning overhead, as the same few queries are planned thousands of times.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

_log = logging.getLogger(__name__)


def fit_folds(
    matrix: Matrix, recipe: Recipe, checkpoint: TrainingCheckpoint | None = None
) -> tuple[FoldModels, list[FoldFit]]:
    """Fit every fold with the recipe's boosting settings."""
    fits = sorted(
        fit_boosted_folds(
            matrix, recipe.boosting, range(matrix.fold_count), checkpoint
        ),
        key=lambda fit: fit.fold,
    )
    return (
        FoldModels({fit.fold: fit.model for fit in fits}, matrix.features, recipe),
        fits,
    )


def fit_boosted_folds(
    matrix: Matrix,
    settings: BoostingSettings,
    folds: Sequence[int],
    checkpoint: TrainingCheckpoint | None = None,
) -> Iterator[FoldFit]:
    """Fit one model per held-out fold in ``folds``, yielding each as soon as it stops early or hits the round limit.

    If ``checkpoint`` is given, training resumes from it and saves to it periodically.
    """
    fits = {fold: FoldFit(fold, settings) for fold in folds}
    if checkpoint:
        checkpoint.restore(fits)
    yield from (fit for fit in fits.values() if fit.is_finished)
    if active_fits := [fit for fit in fits.values() if not fit.is_finished]:
        yield from _train_remaining_folds(matrix, settings, active_fits, checkpoint)


def _train_remaining_folds(
    matrix: Matrix,
    settings: BoostingSettings,
    active_fits: list[FoldFit],
    checkpoint: TrainingCheckpoint | None,
) -> Iterator[FoldFit]:
    folds, edges = [fit.fold for fit in active_fits], checkpoint and checkpoint.edges()
    edges = bin_edges(matrix, settings.bin_count) if edges is None else edges
    parts = matrix.parts_per_model

    def get_next_rounds() -> list[BoostingRound]:
        return [_next_round(matrix, fit) for fit in active_fits]

    def materialise_state(log_odds: DataFrame) -> DataFrame:
        return cut_lineage(_partition_by_model(log_odds, folds, parts))

    with _materialise_bins(matrix, edges, folds, parts) as bins:
        initial_state = bins.selectExpr(
            *_STATE_COLUMNS, f"array_repeat(0D, {len(CLASSES)}) AS log_odds"
        )
        state = materialise_state(
            checkpoint.log_odds(initial_state) if checkpoint else initial_state
        )
        run_rounds = (
            partial(_run_rounds_on_blocks, materialise_state)
            if get_next_rounds()[0].needs_blocks
            else _run_rounds_on_rows
        )
        with closing(
            run_rounds(bins.select(*_KEY, "bins"), state, get_next_rounds)
        ) as results:
            for completed_rounds, (
                trees_by_fold,
                metrics_by_fold,
                get_log_odds,
            ) in enumerate(results, start=1):
                for fit, (fold, trees) in zip(active_fits, trees_by_fold.items()):
                    metrics = metrics_by_fold.get(
                        fold, HeldOutMetrics([0] * _CONFUSION_CELL_COUNT, 0.0)
                    )
                    fit.add([tree.unbinned(edges[fold]) for tree in trees], metrics)
                    _report(fit)
                if checkpoint:
                    checkpoint.after_round(
                        completed_rounds, active_fits, get_log_odds, edges
                    )
                yield from (fit for fit in active_fits if fit.is_finished)
                active_fits = [fit for fit in active_fits if not fit.is_finished]


def _run_rounds_on_rows(
    bins: DataFrame, state: DataFrame, upcoming: Callable[[], list[BoostingRound]]
) -> Iterator[_RoundResult]:
    while rounds := upcoming():
        tracks = bins.join(state, _KEY)
        trees_by_fold = fit_together(tracks.filter("fold != model"), rounds)
        state = cut_lineage(
            _update_log_odds(tracks, trees_by_fold, rounds[0].settings.max_depth)
        )
        yield trees_by_fold, _measure(state), partial(state.drop, "part")


def _run_rounds_on_blocks(
    store: Callable[[DataFrame], DataFrame],
    bins: DataFrame,
    state: DataFrame,
    upcoming: Callable[[], list[BoostingRound]],
) -> Iterator[_RoundResult]:
    while True:
        with upcoming()[0].packed(bins.join(state, _KEY)) as blocks:
            for _ in range(_ROUNDS_PER_PACKING):
                trees_by_fold = fit_together(blocks, upcoming())
                yield trees_by_fold, _compute_held_out_metrics(
                    blocks.add_trees(trees_by_fold)
                ), blocks.log_odds
                if not upcoming():
                    return
            state = store(blocks.log_odds())


@contextmanager
def _materialise_bins(
    matrix: Matrix, edges: np.ndarray, folds: Sequence[int], parts: int
) -> Iterator[DataFrame]:
    """Write the labelled tracks' bins for the given models to shared storage, and yield them as a cached DataFrame."""
    spark = matrix.rows.sparkSession
    session = clone_session(
        spark,
        _ROUND_SPARK_CONF | {"spark.sql.shuffle.partitions": str(len(folds) * parts)},
    )
    with scratch_folder(spark, "bins") as folder:
        binned = with_bins(matrix.rows.dropna(subset="fold"), edges).filter(
            col("model").isin(list(folds))
        )
        schema = write_table(binned.select(*_STATE_COLUMNS, "bins"), folder).schema
        bins = _partition_by_model(
            session.read.schema(schema).parquet(folder), folds, parts
        ).persist()
        try:
            yield bins
        finally:
            bins.unpersist()


def _partition_by_model(rows: DataFrame, folds: Sequence[int], parts: int) -> DataFrame:
    """Repartition into ``parts`` partitions per model, so that each task builds histograms for only one model."""
    offset = (array_position(lit(list(folds)), col("model")) - 1) * parts
    with_partition_id = rows.withColumn(
        "part", (offset + pmod(F.hash("vessel_id"), lit(parts))).cast("int")
    )
    return with_partition_id.repartitionById(
        len(folds) * parts, "part"
    ).sortWithinPartitions(_KEY)


def _next_round(matrix: Matrix, fit: FoldFit) -> BoostingRound:
    return BoostingRound(
        fit.settings,
        len(matrix.features),
        matrix.learned(fit.fold),
        fit.fold,
        len(fit.rounds) + 1,
    )


def _update_log_odds(
    tracks: DataFrame, trees: Mapping[int, Sequence[Tree]], depth: int
) -> DataFrame:
    """Add one boosting round's leaf values to the log-odds, dropping the rows of models without new trees."""
    by_model = [
        [tree.fields() for tree in trees[fold]] if fold in trees else None
        for fold in range(max(trees) + 1)
    ]
    trees_col = get(
        from_json(lit(json.dumps(by_model)), f"array<array<{TREE_TYPE}>>"), "model"
    ).alias("trees")
    log_odds = f"zip_with(log_odds, trees, (so_far, tree) -> so_far + {leaf_value('tree', 'bins', depth)}) AS log_odds"
    return (
        tracks.select("*", trees_col)
        .filter("trees IS NOT NULL")
        .selectExpr(*_KEY, "fold", "class_code", log_odds)
    )


def _measure(state: DataFrame) -> dict[int, HeldOutMetrics]:
    cell = f"class_code * {len(CLASSES)} + array_position(log_odds, array_max(log_odds)) - 1 AS cell"
    normaliser = " + ".join(f"1 / (1 + exp(-log_odds[{code}]))" for code in CLASSES)
    loss = f"sum(ln(({normaliser}) * (1 + exp(-log_odds[class_code]))))"
    cells = (
        state.filter("fold = model")
        .groupBy("model", expr(cell))
        .agg(expr("count(*)"), expr(loss))
    )
    return _compute_held_out_metrics(cells.collect())


def _compute_held_out_metrics(
    cells: Iterable[tuple[int, int, int, float]],
) -> dict[int, HeldOutMetrics]:
    confusions, losses = {}, {}
    for fold, cell_index, track_count, summed_loss in sorted(cells):
        confusions.setdefault(fold, [0] * _CONFUSION_CELL_COUNT)[
            cell_index
        ] += track_count
        losses[fold] = losses.get(fold, 0.0) + summed_loss
    return {
        fold: HeldOutMetrics(confusion, losses[fold] / sum(confusion))
        for fold, confusion in confusions.items()
    }


def _report(fit: FoldFit) -> None:
    if len(fit.rounds) % _ROUNDS_PER_REPORT == 0:
        macro_f1 = fit.curve[-1].merit("macro_f1")
        _log.info(
            "Fold %d, boosting round %d: held-out macro-F1 %.4f",
            fit.fold,
            len(fit.rounds),
            macro_f1,
        )
