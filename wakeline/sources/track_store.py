"""A versioned store of complete, sorted tracks that avoids reshuffling and recounting them on every read.

Deliveries are first appended as they arrive. Compaction writes a new version of the store, with these tables:

- ``catalogue``: each track's counts and its seq and time ranges.
- ``short``: the reports of normal-sized tracks, bucketed by track and sorted. Window functions need no exchange.
- ``long``: the reports of tracks over the group limit, each with its row offset. Dividing the offset gives the block.
- ``layout``: metadata that readers use for query planning. It is written last and commits the version.

Only new reports are counted and repartitioned. Each bucket is then merged with its previous version in one task, so
the stored reports of short tracks are reshuffled only when the buckets have doubled in size.
"""

import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    when,
)

from wakeline.columns import TABLE_ORDER, VESSEL_SPLIT_KEY
from wakeline.functions.speeds import SPEED_LIMIT, is_plausible
from wakeline.operators.blocks import (
    BLOCK,
    GROUP_POSITION,
    count_in_earlier_blocks,
    split_into_blocks,
    merge_blocks,
)
from wakeline.operators.cleaning import (
    CleaningRules,
    clean_plausible_tracks,
    clean_reports,
)
from wakeline.operators.lookup import Lookup
from wakeline.operators.points import drop_speed_outliers, with_finite_measures
from wakeline.operators.tracks import LongTracks, Tracks
from wakeline.session import max_group_rows, overriding
from wakeline.sources.batches import AppendTable
from wakeline.sources.folders import (
    find_completed_attempts,
    glob_paths,
    new_attempt_path,
    qualify_path,
)
from wakeline.sources.tables import create_small_dataframe, write_table
from wakeline.sources.workspace import cut_lineage

REPORT_SCHEMA = """
    delivery string, split string, seq bigint, vessel_id bigint, x double, y double, speed double, heading double,
    ts timestamp_ntz, report_hour int, report_day int, label string, class_code int
"""

_LONG_TRACK_SCHEMA = (
    f"{REPORT_SCHEMA}, reports_before bigint, usable_reports_before bigint"
)
_LAYOUT_SCHEMA = """
    next_batch bigint, speed_limit double, group_rows bigint, buckets int, long_tracks bigint, long_rows bigint
"""

_TRACK_KEY = list(VESSEL_SPLIT_KEY)

# Each task sorts a whole bucket, which can grow to twice this size and should still sort without spilling.
_ROWS_PER_BUCKET = 1_000_000

_COUNTS = ("deliveries", "reports", "usable_reports")
_MIN_MAX_AGGREGATES = [(agg, name) for name in ("seq", "ts") for agg in ("min", "max")]

# Make each task read one stored bucket and union it with the new reports for that bucket.
_BUCKETED_SCAN_SETTINGS = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.unionOutputPartitioning": "true",
}


class IncompleteStoreError(ValueError):
    """Raised when a new version's row counts don't match those of the received deliveries."""


class _Layout(NamedTuple):
    next_batch: int
    speed_limit: float
    group_rows: int
    buckets: int
    long_tracks: int
    long_rows: int


@dataclass(frozen=True)
class TrackStore:
    """Manages the deliveries and store versions under ``path``. Reports below ``speed_limit`` count as usable."""

    spark: SparkSession
    path: str
    speed_limit: float = SPEED_LIMIT

    @property
    def deliveries(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.path}/deliveries", REPORT_SCHEMA, bulk=True
        )

    def receive(self, reports: DataFrame) -> None:
        """Append complete deliveries as ``REPORT_SCHEMA`` rows. Delivery names seen before are skipped as replays."""
        existing_deliveries = self.deliveries.read().select("delivery")
        new_deliveries = Lookup.of(
            reports.select("delivery").subtract(existing_deliveries), ["delivery"]
        )
        if not new_deliveries.table.filter("delivery IS NULL").isEmpty():
            raise ValueError("Every report must name its delivery")
        if new_deliveries.size:
            new_reports = with_finite_measures(
                new_deliveries.join_onto(reports, "left_semi")
            )
            self.deliveries.append(new_reports, self.deliveries.next_batch())

    def compact(self) -> bool:
        """Merge pending deliveries into a new version and return whether there were any.

        Deliveries may arrive in any order and contain any part of a track. Readers see the previous version until the
        new one is fully written and its row counts have been validated against all deliveries.
        """
        versions = self._versions()
        next_batch = self.deliveries.next_batch()
        earlier = versions[max(versions)] if versions else None
        start_batch = self._layout(earlier).next_batch if earlier else 0
        if versions and start_batch == next_batch:
            return False
        new_reports = (
            self.deliveries.read(since=start_batch)
            .filter(col("batch") < next_batch)
            .drop("batch")
        )
        folder = new_attempt_path(self.path, "version", len(versions))
        layout = self._write(new_reports, earlier, folder, next_batch)
        self._validate(folder, layout)
        write_table(
            create_small_dataframe(self.spark, [layout], _LAYOUT_SCHEMA),
            f"{folder}/layout",
        )
        return True

    def catalogue(self) -> DataFrame:
        """Return each track's ``deliveries``, ``reports`` and ``usable_reports`` counts, and min/max seq and time."""
        return self.spark.read.parquet(f"{self._latest()}/catalogue")

    def reports(self) -> DataFrame:
        """Return all reports in the latest version."""
        return self._reports(self._latest())

    def tracks(self) -> Tracks:
        """Return all tracks, ready for window operations. No counts are run, and only long tracks will be shuffled."""
        folder = self._latest()
        return self._tracks(folder, self._layout(folder), usable_only=False)

    def clean(
        self, rules: CleaningRules = CleaningRules(), only: DataFrame | None = None
    ) -> Tracks:
        """Clean the stored rows as ``clean_reports`` does, recounting and regrouping only if the speed limit differs.

        ``only`` is a materialized table of the ``split`` and ``vessel_id`` keys to include. Defaults to all tracks.
        """
        folder = self._latest()
        layout = self._layout(folder)
        if rules.speed_limit != layout.speed_limit:
            reports = self._reports(folder)
            if only is not None:
                reports = Lookup.of(
                    only.select(_TRACK_KEY).distinct(), _TRACK_KEY
                ).join_onto(reports, "left_semi")
            return clean_reports(reports, _TRACK_KEY, rules=rules)
        tracks = self._tracks(folder, layout, usable_only=True)
        return clean_plausible_tracks(
            tracks if only is None else tracks.restricted_to(only), rules
        )

    def identity(self) -> str:
        """Return a store ID that is stable across versions and unique, even among stores created at the same path."""
        return self._existing_versions()[0].rpartition("/")[2]

    def _write(
        self, new_reports: DataFrame, earlier: str | None, folder: str, next_batch: int
    ) -> _Layout:
        """Write a version that combines ``new_reports`` with the reports of the ``earlier`` version."""
        prev_layout = earlier and self._layout(earlier)
        group_rows = max_group_rows(self.spark)
        reports = (
            new_reports.unionByName(self._reports(earlier)) if earlier else new_reports
        )
        if prev_layout and prev_layout.speed_limit == self.speed_limit:
            prev_catalogue = self.spark.read.parquet(f"{earlier}/catalogue")
            catalogue = _merge_catalogues(
                _catalogue_of(new_reports, self.speed_limit).unionByName(prev_catalogue)
            )
        else:
            catalogue = _catalogue_of(reports, self.speed_limit)
        catalogue = write_table(catalogue, f"{folder}/catalogue")
        is_long = col("reports") > group_rows
        row_counts = (
            coalesce(F.sum(when(cond, col("reports"))), lit(0))
            for cond in (is_long, ~is_long)
        )
        long_tracks, long_rows, short_rows = catalogue.agg(
            count_if(is_long), *row_counts
        ).first()
        long_keys = Lookup(
            catalogue.filter(is_long).select(_TRACK_KEY), _TRACK_KEY, long_tracks
        )
        if long_tracks:
            self._write_long(
                long_keys.join_onto(reports, "left_semi"), long_rows, f"{folder}/long"
            )

        def drop_long(rows: DataFrame) -> DataFrame:
            return long_keys.join_onto(rows, "left_anti") if long_tracks else rows

        target_buckets = max(
            math.ceil(short_rows / _ROWS_PER_BUCKET),
            self.spark.sparkContext.defaultParallelism,
        )
        buckets = min(
            target_buckets,
            int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        if (
            prev_layout
            and prev_layout.group_rows == group_rows
            and buckets < 2 * prev_layout.buckets
        ):
            buckets = prev_layout.buckets
            bucketed = (
                drop_long(new_reports)
                .repartition(buckets, *_TRACK_KEY)
                .unionByName(drop_long(self._short(earlier, prev_layout)))
            )
        else:
            bucketed = drop_long(reports).repartition(buckets, *_TRACK_KEY)
        self._write_short(bucketed, buckets, f"{folder}/short")
        return _Layout(
            next_batch, self.speed_limit, group_rows, buckets, long_tracks, long_rows
        )

    def _write_long(self, reports: DataFrame, row_count: int, path: str) -> None:
        blocked = split_into_blocks(
            cut_lineage(reports), _TRACK_KEY, TABLE_ORDER, row_count
        )
        is_usable = is_plausible(col("speed"), self.speed_limit)
        indexed = _with_running_counts(
            blocked, {"reports_before": lit(True), "usable_reports_before": is_usable}
        )
        write_table(merge_blocks(indexed), path)

    def _write_short(self, bucketed: DataFrame, buckets: int, path: str) -> None:
        writer = bucketed.write.bucketBy(buckets, _TRACK_KEY).sortBy(
            *_TRACK_KEY, *TABLE_ORDER
        )
        with self._table_name() as name, overriding(
            self.spark, _BUCKETED_SCAN_SETTINGS
        ):
            writer.saveAsTable(name, "parquet", path=qualify_path(self.spark, path))

    def _validate(self, folder: str, layout: _Layout) -> None:
        received = (
            self.deliveries.read()
            .filter(col("batch") < layout.next_batch)
            .selectExpr("delivery", "1 AS owed")
        )
        deltas = received.union(self._reports(folder).selectExpr("delivery", "-1"))
        if (
            mismatch := deltas.groupBy("delivery")
            .agg(F.sum("owed").alias("owed"))
            .filter("owed != 0")
            .first()
        ):
            raise IncompleteStoreError(
                f"{folder} differs by {mismatch.owed} rows from delivery {mismatch.delivery}"
            )

    def _reports(self, folder: str) -> DataFrame:
        return self.spark.read.schema(REPORT_SCHEMA).parquet(
            *glob_paths(self.spark, f"{folder}/{{short,long}}")
        )

    def _tracks(self, folder: str, layout: _Layout, usable_only: bool) -> Tracks:
        count_col = "usable_reports" if usable_only else "reports"

        def filter_reports(rows: DataFrame) -> DataFrame:
            return (
                drop_speed_outliers(rows, layout.speed_limit) if usable_only else rows
            )

        short = filter_reports(self._short(folder, layout))
        if not layout.long_tracks:
            return Tracks(_TRACK_KEY, TABLE_ORDER, short)
        catalogue = self.spark.read.parquet(f"{folder}/catalogue").filter(
            col("reports") > layout.group_rows
        )
        sizes = Lookup(
            catalogue.selectExpr(*_TRACK_KEY, f"{count_col} AS track_points"),
            _TRACK_KEY,
            layout.long_tracks,
        )
        long_reports = filter_reports(
            self.spark.read.schema(_LONG_TRACK_SCHEMA).parquet(f"{folder}/long")
        )
        indexed = long_reports.selectExpr(
            *short.columns, f"{count_col}_before AS {GROUP_POSITION}"
        )
        return Tracks(
            _TRACK_KEY,
            TABLE_ORDER,
            short,
            LongTracks(indexed.drop(GROUP_POSITION), sizes, layout.long_rows, indexed),
        )

    def _short(self, folder: str, layout: _Layout) -> DataFrame:
        with self._table_name() as name:
            location = f"{folder}/short".replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(f"""
                CREATE TABLE {name} ({REPORT_SCHEMA}) USING parquet CLUSTERED BY ({", ".join(_TRACK_KEY)})
                SORTED BY ({", ".join([*_TRACK_KEY, *TABLE_ORDER])}) INTO {layout.buckets} BUCKETS LOCATION '{location}'
            """)
            return self.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only reads bucketing metadata from its catalog. Dropping an external table leaves its files intact.
        """
        name = f"wakeline_tracks_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _versions(self) -> dict[int, str]:
        return find_completed_attempts(self.spark, self.path, "version", "layout")

    def _latest(self) -> str:
        return self._existing_versions()[-1]

    def _existing_versions(self) -> list[str]:
        if not (versions := self._versions()):
            raise FileNotFoundError(f"No delivery has been compacted into {self.path}")
        return list(versions.values())

    def _layout(self, folder: str) -> _Layout:
        return _Layout(
            *self.spark.read.schema(_LAYOUT_SCHEMA)
            .parquet(f"{folder}/layout")
            .collect()[0]
        )


def _catalogue_of(reports: DataFrame, speed_limit: float) -> DataFrame:
    counts = (
        count_distinct("delivery"),
        F.count("*"),
        count_if(is_plausible(col("speed"), speed_limit)),
    )
    return reports.groupBy("split", "vessel_id").agg(
        *(count.alias(name) for count, name in zip(counts, _COUNTS)),
        *(expr(f"{agg}({name}) AS {agg}_{name}") for agg, name in _MIN_MAX_AGGREGATES),
    )


def _merge_catalogues(catalogues: DataFrame) -> DataFrame:
    """Aggregate the catalogues of different deliveries into one row per track."""
    return catalogues.groupBy("split", "vessel_id").agg(
        *(F.sum(name).alias(name) for name in _COUNTS),
        *(
            expr(f"{agg}({agg}_{name}) AS {agg}_{name}")
            for agg, name in _MIN_MAX_AGGREGATES
        ),
    )


def _with_running_counts(
    blocked: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Add a column per named condition that counts the preceding rows in the track that satisfy it."""
    window = (
        Window.partitionBy(*_TRACK_KEY, BLOCK)
        .orderBy(*TABLE_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for name, cond in conditions.items():
        blocked = count_in_earlier_blocks(blocked, _TRACK_KEY, cond, name)
    return blocked.withColumns(
        {
            name: col(name) + count_if(cond).over(window)
            for name, cond in conditions.items()
        }
    )


def compute_track_distances(
    store: TrackStore, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return the store's catalogue with each track's ``clean_points`` count and the ``distance`` those points cover."""
    totals = F.count("*").alias("clean_points"), F.sum("step").alias("distance")
    track_totals = store.clean(rules).combine(
        lambda points: points.groupBy(_TRACK_KEY).agg(*totals)
    )
    return (
        store.catalogue()
        .join(track_totals, ["split", "vessel_id"], "left")
        .fillna(0, ["clean_points", "distance"])
    )
