"""Skew-aware window functions over tracks, where a single track may hold a large fraction of all rows."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number, when

from wakeline.columns import TABLE_ORDER, VESSEL_KEY
from wakeline.operators.blocks import (
    BLOCK,
    LAST_BLOCK,
    GROUP_POSITION,
    count_in_earlier_blocks,
    split_by_position,
    split_into_blocks,
    merge_blocks,
)
from wakeline.operators.lookup import Lookup
from wakeline.session import max_group_rows
from wakeline.sources.tables import stage_table
from wakeline.sources.workspace import cut_lineage

WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]

# Spark sizes tasks by compressed bytes, a poor proxy for the memory needed to sort narrow, highly compressible rows.
_ROWS_PER_TASK = 500_000


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of bounded-size tasks for ``row_count`` rows, rounded up to a multiple of the core count."""
    parallelism = spark.sparkContext.defaultParallelism
    return parallelism * max(math.ceil(row_count / (parallelism * _ROWS_PER_TASK)), 1)


def _dealt(df: DataFrame, row_count: int, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition by ``partition_cols`` if bounding the task size needs more tasks than the default parallelism."""
    num_partitions = task_count(df.sparkSession, row_count)
    needs_repartition = num_partitions > df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_partitions, *partition_cols) if needs_repartition else df


@dataclass(frozen=True)
class LongTracks:
    """The rows of the tracks that are too long for a single task.

    ``sizes`` holds each track's ``track_points`` and ``row_count`` their sum, both computed before any filtering.
    ``placed`` holds the same rows with their ``GROUP_POSITION`` in the track, if the source provides it.
    """

    rows: DataFrame
    sizes: Lookup
    row_count: int
    placed: DataFrame | None = None


@dataclass(frozen=True)
class Tracks:
    """A point table split into short tracks, which fit in a single task, and long tracks, which do not.

    ``keys`` identify a track and are never null. ``order`` is the sort key and must be unique within a track.
    ``undealt_rows`` is the row count of the short tracks, reset to 0 once a step has partitioned them by track.
    """

    keys: Sequence[str]
    order: Sequence[str]
    short: DataFrame
    long: LongTracks | None = None
    undealt_rows: int = 0

    @classmethod
    def of(
        cls,
        points_df: DataFrame,
        keys: Sequence[str] = VESSEL_KEY,
        order: Sequence[str] = TABLE_ORDER,
    ) -> "Tracks":
        """Split the points into short and long tracks, using one scan of the key columns."""
        sizes_df = cut_lineage(
            points_df.groupBy(*keys).agg(count("*").alias("track_points"))
        )
        size = col("track_points")
        is_long = size > max_group_rows(points_df.sparkSession)
        row_counts = (
            F.sum(when(condition, size).otherwise(0))
            for condition in (is_long, ~is_long)
        )
        key_range = (
            agg_func(when(is_long, col(keys[0]))) for agg_func in (F.min, F.max)
        )
        totals_df = sizes_df.agg(count_if(is_long), *row_counts, *key_range)
        long_track_count, long_row_count, short_row_count, min_key, max_key = (
            totals_df.first()
        )
        if not long_track_count:
            return cls(keys, order, points_df, undealt_rows=short_row_count or 0)
        lookup = Lookup(sizes_df.filter(is_long), keys, long_track_count)
        candidates_df = points_df
        if isinstance(min_key, int | str):
            # The range predicate lets the scan skip files and row groups that contain no long track.
            candidates_df = points_df.filter(col(keys[0]).between(min_key, max_key))
        long_tracks = LongTracks(
            lookup.join_onto(candidates_df, "left_semi"), lookup, long_row_count
        )
        return cls(
            keys,
            order,
            lookup.join_onto(points_df, "left_anti"),
            long_tracks,
            short_row_count,
        )

    @property
    def points(self) -> DataFrame:
        """The rows of all tracks."""
        return self.combine(lambda df: df)

    def dealt_short(self) -> DataFrame:
        """Return the short tracks for a step that shuffles all rows, repartitioned if needed to bound the task size."""
        return _dealt(self.short, self.undealt_rows, self.keys)

    def combine(self, agg_func: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Aggregate short and long tracks separately and union them, so short tracks keep their partitioning."""
        short_df = agg_func(self.short)
        return short_df.unionByName(agg_func(self.long.rows)) if self.long else short_df

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> "Tracks":
        """Apply a row-wise transformation."""
        return self._with_rows(step(self.short), step)

    def select(self, *columns: str) -> "Tracks":
        """Select the given columns or SQL expressions."""
        return self.transform(lambda df: df.selectExpr(*columns))

    def restricted_to(self, keys_df: DataFrame) -> "Tracks":
        """Filter to the tracks whose keys are in the materialised ``keys_df``. Short tracks keep their partitioning."""
        keys = list(self.keys)
        short_tracks = replace(
            self, short=self.short.join(keys_df, keys, "left_semi"), long=None
        )
        if not self.long:
            return short_tracks
        sizes_df = cut_lineage(self.long.sizes.table.join(keys_df, keys, "left_semi"))
        track_count, row_count = sizes_df.agg(count("*"), F.sum("track_points")).first()
        if not row_count:
            return short_tracks
        lookup = Lookup(sizes_df, keys, track_count)
        long_df, indexed_df = (
            df and lookup.join_onto(df, "left_semi")
            for df in (self.long.rows, self.long.placed)
        )
        return replace(
            short_tracks, long=LongTracks(long_df, lookup, row_count, indexed_df)
        )

    def along(self, step: WindowStep, reach: int, numbered: bool = False) -> "Tracks":
        """Apply the window transformation ``step(df, window)``, which may read at most ``reach`` rows on each side.

        A short track is one window partition; a long track is split into overlapping blocks, with the same result.
        If ``numbered`` is set, first add ``pos``, the zero-based row index within the track, and ``track_points``,
        the track length. Rows must be numbered before any are filtered out, or in the same step.
        """
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        short_df = self.dealt_short()
        if numbered:
            # Use plain window functions so Spark evaluates them in one pass with the step's first window functions.
            preceding = window.rowsBetween(Window.unboundedPreceding, -1)
            unbounded = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            short_df = short_df.withColumns(
                {
                    "pos": count("*").over(preceding),
                    "track_points": count("*").over(unbounded),
                }
            )
        result = self._with_rows(
            step(short_df, window),
            lambda df: self._along_blocks(df, step, reach, numbered),
        )
        return replace(result, undealt_rows=0)

    def numbered(self) -> "Tracks":
        """Add ``pos`` and ``track_points`` as in :meth:`along`."""
        return self.along(lambda df, _: df, reach=0, numbered=True)

    def with_long_staged(self) -> "Tracks":
        """Write the long tracks to a staging table, ahead of an aggregation that scans them several times."""
        return self._with_rows(self.short, lambda df: stage_table(df, "long-tracks"))

    def _with_rows(
        self, short_df: DataFrame, transform_long: Callable[[DataFrame], DataFrame]
    ) -> "Tracks":
        long_tracks = self.long and replace(
            self.long, rows=transform_long(self.long.rows), placed=None
        )
        return replace(self, short=short_df, long=long_tracks)

    def _along_blocks(
        self, df: DataFrame, step: WindowStep, reach: int, numbered: bool
    ) -> DataFrame:
        block_keys = [*self.keys, BLOCK]
        window = Window.partitionBy(*block_keys).orderBy(*self.order)
        if self.long.placed is not None:
            df = split_by_position(self.long.placed, reach)
            df = (
                self.long.sizes.join_onto(df).withColumn("pos", col(GROUP_POSITION))
                if numbered
                else df
            )
            return merge_blocks(
                step(
                    _dealt(df.drop(GROUP_POSITION), self.long.row_count, block_keys),
                    window,
                )
            )
        # Materialise first; otherwise marking boundaries, counting and splitting would each rescan the whole source.
        df = split_into_blocks(
            cut_lineage(df.hint("rebalance")),
            self.keys,
            self.order,
            self.long.row_count,
            reach,
        )
        if numbered:
            # A block's start offset is the number of rows whose last copy is in an earlier block.
            df = count_in_earlier_blocks(
                df, self.keys, col(BLOCK) == col(LAST_BLOCK), "pos"
            )
            df = self.long.sizes.join_onto(df)
        df = _dealt(df, self.long.row_count, block_keys)
        if numbered:
            df = df.withColumn("pos", col("pos") + row_number().over(window) - 1)
        return merge_blocks(step(df, window))
