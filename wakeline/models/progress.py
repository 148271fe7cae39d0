"""Per-fold training state, and checkpoints for resuming training in a later run."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.models.recipe import BoostingSettings
from wakeline.models.trees import TREE_TYPE, BoostedModel, Tree
from wakeline.operators.evaluation import MIN_GAIN, macro_f1_from_confusion
from wakeline.sources.folders import find_completed_attempts, new_attempt_path
from wakeline.sources.tables import create_small_dataframe, write_table

LOG_SCHEMA = "fold int, round_no int, confusion array<bigint>, macro_f1 double, log_loss double, is_best boolean"

_ROUND_SCHEMA = f"fold int, round_no int, trees array<{TREE_TYPE}>, confusion array<bigint>, log_loss double, part int"


class HeldOutMetrics(NamedTuple):
    """A held-out fold's flattened 3x3 confusion matrix (by true, then predicted class) and mean log loss."""

    confusion: Sequence[int]
    log_loss: float

    def merit(self, metric: str) -> float:
        return (
            macro_f1_from_confusion(self.confusion)
            if metric == "macro_f1"
            else -self.log_loss
        )


@dataclass
class FoldFit:
    """A fold's training state: the trees of all ``rounds``, the held-out metric ``curve`` and the first best round."""

    fold: int
    settings: BoostingSettings
    rounds: list[Sequence[Tree]] = field(default_factory=list)
    curve: list[HeldOutMetrics] = field(default_factory=list)
    best_round: int = 1

    def add(self, trees: Sequence[Tree], metrics: HeldOutMetrics) -> None:
        self.rounds.append(trees)
        self.curve.append(metrics)
        if (
            metrics.merit(self.settings.goal) - self.best.merit(self.settings.goal)
            > MIN_GAIN
        ):
            self.best_round = len(self.rounds)

    @property
    def best(self) -> HeldOutMetrics:
        return self.curve[self.best_round - 1]

    @property
    def is_finished(self) -> bool:
        return len(self.rounds) >= min(
            self.settings.round_limit, self.best_round + self.settings.patience
        )

    @property
    def model(self) -> BoostedModel:
        """The model truncated at the best round."""
        return BoostedModel(self.rounds[: self.best_round], self.settings.normalised)


def training_log(spark: SparkSession, fits: Sequence[FoldFit]) -> DataFrame:
    """Return one ``LOG_SCHEMA`` row per fitted boosting round of each non-empty fold."""
    rows = [
        (
            fit.fold,
            round_no,
            confusion,
            macro_f1_from_confusion(confusion),
            log_loss,
            round_no == fit.best_round,
        )
        for fit in fits
        for round_no, (confusion, log_loss) in enumerate(fit.curve, start=1)
        if any(confusion)
    ]
    return create_small_dataframe(spark, rows, LOG_SCHEMA)


class TrainingPaused(Exception):
    """Raised when a training session reaches ``pause_after``. Progress is checkpointed; repeat the call to resume."""


@dataclass
class TrainingSession:
    """The checkpoint interval, the number of boosting rounds before pausing, and the counters for one job run.

    ``rounds_fitted`` is summed across folds. Neither counter includes work restored from an earlier run.
    """

    rounds_per_save: int = 50
    pause_after: int | None = None
    lines_loaded: int = 0
    rounds_fitted: int = 0


@dataclass
class TrainingCheckpoint:
    """Numbered, incremental checkpoints under ``path`` for one matrix and one set of ``tree_settings``.

    Each checkpoint writes the tracks' ``log_odds``, then the ``rounds`` fitted since the previous one, and is valid
    only once both are complete. The first also stores the bin ``edges``, which all later rounds must reuse.
    """

    spark: SparkSession
    path: str
    sitting: TrainingSession = field(default_factory=TrainingSession)
    _saved_rounds: dict[int, int] = field(default_factory=dict, init=False)
    _restored_from: dict[int, str] = field(default_factory=dict, init=False)

    def edges(self) -> np.ndarray | None:
        folder = self._saves().get(0)
        return folder and np.array(
            [
                row.edges
                for row in sorted(self.spark.read.parquet(f"{folder}/edges").collect())
            ]
        )

    def restore(self, fits: Mapping[int, FoldFit]) -> None:
        """Replay checkpointed rounds into new ``fits``, keyed by fold, until each meets its stopping criterion."""
        if folders := self._saves():
            rounds = self.spark.read.parquet(
                *(f"{folder}/rounds" for folder in folders.values())
            )
            for row in (
                rounds.filter(col("fold").isin(list(fits)))
                .orderBy("round_no")
                .toLocalIterator()
            ):
                if fits[row.fold].is_finished:
                    continue
                fits[row.fold].add(
                    list(map(Tree.from_fields, row.trees)),
                    HeldOutMetrics(row.confusion, row.log_loss),
                )
                self._saved_rounds[row.fold], self._restored_from[row.fold] = (
                    row.round_no,
                    folders[row.part],
                )

    def log_odds(self, initial_state: DataFrame) -> DataFrame:
        """Return the checkpointed log-odds for restored models, and ``initial_state`` for the rest."""
        reader = initial_state.sparkSession.read
        folders = self._restored_from
        restored = (
            reader.parquet(f"{folder}/log_odds").filter(f"model = {fold}")
            for fold, folder in folders.items()
        )
        return reduce(
            DataFrame.unionByName,
            restored,
            initial_state.filter(~col("model").isin(list(folders))),
        )

    def after_round(
        self,
        completed_rounds: int,
        fits: Sequence[FoldFit],
        get_log_odds: Callable[[], DataFrame],
        edges: np.ndarray,
    ) -> None:
        """Record a completed round. Checkpoint at the configured interval, when a fold finishes, or before pausing."""
        self.sitting.rounds_fitted += len(fits)
        finished = [fit.is_finished for fit in fits]
        should_pause = completed_rounds == self.sitting.pause_after and not all(
            finished
        )
        if (
            should_pause
            or any(finished)
            or completed_rounds % self.sitting.rounds_per_save == 0
        ):
            self._save(fits, get_log_odds(), edges)
        if should_pause:
            raise TrainingPaused(
                f"Paused after {completed_rounds} boosting rounds, which are saved in {self.path}"
            )

    def _save(
        self, fits: Sequence[FoldFit], log_odds: DataFrame, edges: np.ndarray
    ) -> None:
        checkpoint_id = len(self._saves())
        folder = new_attempt_path(self.path, "save", checkpoint_id)
        if checkpoint_id == 0:
            edges_df = create_small_dataframe(
                self.spark,
                list(enumerate(edges.tolist())),
                "fold int, edges array<array<double>>",
            )
            write_table(edges_df.coalesce(1), f"{folder}/edges")
        rows = [
            (
                fit.fold,
                i + 1,
                [vars(tree) for tree in fit.rounds[i]],
                *fit.curve[i],
                checkpoint_id,
            )
            for fit in fits
            for i in range(self._saved_rounds.get(fit.fold, 0), len(fit.rounds))
        ]
        write_table(log_odds, f"{folder}/log_odds")
        write_table(
            create_small_dataframe(self.spark, rows, _ROUND_SCHEMA).coalesce(1),
            f"{folder}/rounds",
        )
        self._saved_rounds |= {fit.fold: len(fit.rounds) for fit in fits}

    def _saves(self) -> dict[int, str]:
        return find_completed_attempts(self.spark, self.path, "save", "rounds")
