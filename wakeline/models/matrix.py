"""The feature matrix used for training and scoring."""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from wakeline.columns import LABELLED_TRACK_KEY
from wakeline.functions.gear import CLASSES, class_code
from wakeline.operators.features import FEATURES, pack_features, track_features
from wakeline.operators.folds import FOLD_COUNT, with_folds
from wakeline.operators.selection import kept_features, compute_pruning_decisions
from wakeline.operators.tracks import Tracks
from wakeline.session import job_pool
from wakeline.sources.fingerprints import fingerprint
from wakeline.sources.workspace import cut_lineage

IDENTITY_COLUMNS = ("split", "vessel_id", "label", "class_code", "fold")

# Target range for partition size. Each tree level runs one task per partition, so small partitions add overhead.
_ROWS_PER_PARTITION = (10_000, 200_000)

# Boosting tasks stream tracks one block at a time, so the only limit is the size of a cached partition.
_MAX_BOOSTED_ROWS_PER_PARTITION = 2_000_000

# Each trial already fits all of its folds concurrently.
_MAX_CONCURRENT_TRIALS = 3


def pack_model_inputs(
    clean_tracks: Tracks,
    features: Sequence[str] | None = None,
    count_cols: Sequence[str] = (),
) -> tuple[DataFrame, list[str]]:
    """Return the tracks with ``features`` packed, and the feature names. Defaults to the features left after pruning.

    Features in ``count_cols`` get their own integer columns, whether or not they are used for training.
    """
    names = list(features or FEATURES)
    passthrough_cols = [
        *LABELLED_TRACK_KEY,
        *(f"bigint({name})" for name in count_cols),
    ]
    packed = cut_lineage(
        pack_features(
            track_features(clean_tracks, list(dict.fromkeys([*names, *count_cols]))),
            passthrough_cols,
            names,
        )
    )
    return (packed, names) if features else prune_packed(packed)


def prune_packed(packed: DataFrame) -> tuple[DataFrame, list[str]]:
    """Prune a materialised table with all features packed, and return it with the selected feature names."""
    selected = kept_features(compute_pruning_decisions(packed))
    return (
        packed.withColumn("values", _select_feature_values(selected, FEATURES)),
        selected,
    )


@dataclass(frozen=True)
class Matrix:
    """One row per track with ``IDENTITY_COLUMNS`` and ``values``, an array of the named ``features``.

    Unlabelled tracks have a null ``fold``: they are scored, but never used for training.
    """

    rows: DataFrame
    features: Sequence[str]
    fold_count: int = FOLD_COUNT

    @classmethod
    def of(
        cls,
        packed: DataFrame,
        features: Sequence[str],
        stratified: bool = True,
        fold_count: int = FOLD_COUNT,
    ) -> "Matrix":
        """Build a matrix from a materialised table of packed ``features``, assigning labelled tracks to folds."""
        encoded = packed.withColumn("class_code", class_code(col("label")))
        labelled = with_folds(
            encoded.filter("class_code IS NOT NULL"),
            ["class_code"] if stratified else [],
            fold_count,
        )
        all_tracks = labelled.unionByName(
            encoded.filter("class_code IS NULL"), allowMissingColumns=True
        )
        return cls(cut_lineage(all_tracks), features, fold_count)

    @classmethod
    def from_table(cls, df: DataFrame) -> "Matrix":
        """Rebuild a matrix from the output of :meth:`as_table`."""
        return cls(df, **df.schema["values"].metadata)

    def as_table(self) -> DataFrame:
        """Return the rows with the feature list and fold count as column metadata, which Parquet preserves."""
        return self.rows.withMetadata(
            "values", {"features": list(self.features), "fold_count": self.fold_count}
        )

    @cached_property
    def sizes(self) -> dict[tuple[int, int], int]:
        """The number of labelled tracks per fold and class."""
        counts = (
            self.rows.filter("fold IS NOT NULL")
            .groupBy("fold", "class_code")
            .count()
            .collect()
        )
        if sum(track_count for *_, track_count in counts) < 2:
            raise ValueError(
                "Cross-validation needs at least two tracks with a known gear"
            )
        return {(fold, code): track_count for fold, code, track_count in counts}

    def learned(self, held_out_fold: int) -> list[int]:
        """Return the number of training tracks per class when the given fold is held out."""
        train_folds = [fold for fold in range(self.fold_count) if fold != held_out_fold]
        return [
            sum(self.sizes.get((fold, code), 0) for fold in train_folds)
            for code in CLASSES
        ]

    @property
    def partition_count(self) -> int:
        """The number of partitions to use for training."""
        max_parts, min_parts = (
            math.ceil(sum(self.sizes.values()) / row_count)
            for row_count in _ROWS_PER_PARTITION
        )
        return max(
            min_parts,
            min(max_parts, self.rows.sparkSession.sparkContext.defaultParallelism),
        )

    @property
    def parts_per_model(self) -> int:
        """The number of partitions for each fold's model, when all folds are boosted at once.

        Each partition emits one histogram per node, regardless of its size. So once the task waves reach 80% core
        utilisation, partitions grow with the data, and more are added only to stay within the size limit.
        """
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        min_parts = math.ceil(
            sum(self.sizes.values()) / _MAX_BOOSTED_ROWS_PER_PARTITION
        )
        min_waves, useful_waves = (
            math.ceil(parts * self.fold_count / cores)
            for parts in (min_parts, self.fewest_partitions)
        )
        saturation_waves = next(
            waves
            for waves in count(1)
            if waves * cores % self.fold_count <= waves * cores / 5
        )
        waves = max(min_waves, min(useful_waves, saturation_waves))
        return min(self.partition_count, waves * cores // self.fold_count)

    @property
    def trials_at_once(self) -> int:
        """The number of cross-validation trials to run concurrently. A trial that saturates the cluster runs alone."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return min(math.ceil(cores / self.partition_count), _MAX_CONCURRENT_TRIALS)

    @property
    def fewest_partitions(self) -> int:
        """The minimum partition count, for use when enough fits run concurrently to saturate the cluster."""
        return math.ceil(sum(self.sizes.values()) / max(_ROWS_PER_PARTITION))

    def fingerprint(self) -> str:
        """Fingerprint the training data. Casting to single precision masks floating-point noise between runs."""
        values = col("values").cast("array<float>")
        labelled = self.rows.dropna(subset="fold").select(
            "vessel_id", "class_code", "fold", values
        )
        return fingerprint(labelled, list(self.features), self.fold_count)

    def restricted_to(self, features: Sequence[str]) -> "Matrix":
        """Return a matrix with the same tracks and folds, but only the given features."""
        projected = self.rows.withColumn(
            "values", _select_feature_values(features, self.features)
        )
        return replace(self, rows=projected, features=features)

    def in_parallel(
        self, fit: Callable, items: Iterable, max_workers: int = 16
    ) -> list:
        """Run ``fit`` on the items concurrently, since a single fit leaves the cluster idle between tree levels."""
        with job_pool(self.rows.sparkSession, max_workers) as run_all:
            return run_all(fit, items)


def _select_feature_values(
    selected: Sequence[str], all_features: Sequence[str]
) -> Column:
    indices = ", ".join(str(all_features.index(name)) for name in selected)
    return expr(f"transform(array({indices}), place -> values[place])")
