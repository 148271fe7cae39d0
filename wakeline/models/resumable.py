"""Cross-validation that checkpoints to a directory so it can resume after an interruption."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wakeline.models.boosting import fit_boosted_folds
from wakeline.models.fold_models import FoldModels
from wakeline.models.matrix import Matrix
from wakeline.models.progress import FoldFit, TrainingCheckpoint, training_log
from wakeline.models.recipe import Recipe
from wakeline.models.store import load_models, save_models
from wakeline.sources.folders import find_completed_attempts, new_attempt_path
from wakeline.sources.tables import create_small_dataframe, write_table

_PLAN_SCHEMA = "features array<string>, fold_count int, recipe string"


@dataclass(frozen=True)
class ResumableTraining:
    """A training run that saves the ``matrix`` (with fold assignments) and ``plan`` (with features), then each fold.

    A fold's held-out ``scores`` are written after its ``model`` and ``curve`` and serve as its completion marker.
    An interrupted fold resumes from its ``progress`` checkpoint.
    """

    spark: SparkSession
    path: str

    def run(
        self,
        build_matrix: Callable[[], Matrix],
        recipe: Recipe,
        folds: Iterable[int] | None = None,
    ) -> list[int]:
        """Fit the unfinished folds among ``folds`` (default: all) and return their numbers.

        ``build_matrix`` is only called on the first run. Later runs must use the same recipe.
        """
        matrix = self._saved_matrix(recipe) or self._save_matrix(build_matrix(), recipe)
        finished = self.finished_folds()
        pending = [
            fold
            for fold in (range(matrix.fold_count) if folds is None else folds)
            if fold not in finished
        ]
        if not pending:
            return pending
        last_attempt = (
            self.held_out_scores().agg(F.max("attempt")).first()[0]
            if finished
            else None
        )
        attempt = lit(1 + (last_attempt or 0))

        def save_fold(fit: FoldFit) -> None:
            models = FoldModels({fit.fold: fit.model}, matrix.features, recipe)
            scores = models.with_best_round(
                models.score_matrix(matrix.rows.filter(f"fold = {fit.fold}"))
            )
            folder = new_attempt_path(self.path, "fit", fit.fold)
            save_models(self.spark, models, f"{folder}/model")
            write_table(training_log(self.spark, [fit]), f"{folder}/curve")
            write_table(scores.withColumn("attempt", attempt), f"{folder}/scores")

        checkpoint = TrainingCheckpoint(self.spark, f"{self.path}/progress")
        matrix.in_parallel(
            save_fold, fit_boosted_folds(matrix, recipe.boosting, pending, checkpoint)
        )
        return pending

    def finished_folds(self) -> dict[int, str]:
        """Map each fold whose scores were fully written to its output folder."""
        return find_completed_attempts(self.spark, self.path, "fit", "scores")

    def held_out_scores(self) -> DataFrame:
        """Read the finished folds' held-out scores, with ``best_round`` and the ``attempt`` that fitted each fold."""
        return self.spark.read.parquet(
            *(f"{folder}/scores" for folder in self.finished_folds().values())
        )

    def models(self) -> FoldModels:
        """Load the models of the finished folds."""
        return load_models(
            self.spark,
            *(f"{folder}/model" for folder in self.finished_folds().values()),
        )

    def _saved_matrix(self, recipe: Recipe) -> Matrix | None:
        folder = find_completed_attempts(self.spark, self.path, "setup", "plan").get(0)
        if folder is None:
            return None
        plan = self.spark.read.schema(_PLAN_SCHEMA).parquet(f"{folder}/plan").first()
        if plan.recipe != recipe.to_json():
            raise ValueError(
                f"The training in {self.path} was begun with other settings: {plan.recipe}"
            )
        return Matrix(
            self.spark.read.parquet(f"{folder}/matrix"), plan.features, plan.fold_count
        )

    def _save_matrix(self, matrix: Matrix, recipe: Recipe) -> Matrix:
        folder = new_attempt_path(self.path, "setup", 0)
        write_table(matrix.rows, f"{folder}/matrix")
        plan = (list(matrix.features), matrix.fold_count, recipe.to_json())
        write_table(
            create_small_dataframe(self.spark, [plan], _PLAN_SCHEMA), f"{folder}/plan"
        )
        return matrix
