"""Tables updated incrementally, one delivery at a time, by a scheduled job or from ``foreachBatch``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from wakeline.columns import MEASURES, VESSEL_KEY
from wakeline.operators import sketches
from wakeline.operators.cleaning import clean_reports
from wakeline.operators.features import FEATURES, track_features
from wakeline.operators.points import (
    drop_speed_outliers,
    with_finite_measures,
    with_time,
)
from wakeline.sources.batches import AppendTable, UpsertTable, rows_of
from wakeline.sources.tables import SCHEMAS
from wakeline.sources.workspace import cut_lineage, releasing_new_folders
from wakeline.streaming.jobs import (
    DATED_MESSAGE_SCHEMA,
    with_sent_date,
    build_date_partition_filter,
    timed,
)


class CorrectedReports:
    """Maintains the latest version of each report, keyed by ``vessel_id`` and ``sent_at``."""

    _REPORT = ("vessel_id", "sent_at")
    _VERSION = ("received_at", "message_id")

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.table = UpsertTable(
            spark, f"{output}/reports", DATED_MESSAGE_SCHEMA, self._REPORT, ["sent_on"]
        )
        self.quarantine = AppendTable(
            spark, f"{output}/quarantine", SCHEMAS["report_feed"]
        )

    def merge(self, delivery: DataFrame) -> None:
        """Upsert new and corrected reports, and quarantine messages with a null ``sent_at``.

        Only rows newer than the stored version are written, so deliveries can be replayed or arrive out of order.
        """
        messages = with_sent_date(with_finite_measures(timed(delivery)))
        key_filter = rows_of(messages, self._REPORT)
        existing = self.table.read(
            lambda versions: key_filter(
                versions.filter(build_date_partition_filter(messages))
            )
        )
        # Version ties resolve to the existing row, because only it has a non-null batch.
        latest = F.max(struct(*self._VERSION, "batch", *MEASURES)).alias("latest")
        latest_reports = (
            existing.unionByName(messages, allowMissingColumns=True)
            .groupBy(*self._REPORT)
            .agg(latest)
        )
        changed = cut_lineage(
            latest_reports.select(*self._REPORT, "latest.*").filter("batch IS NULL")
        )
        if not changed.isEmpty():
            self.table.upsert(with_sent_date(changed), self.table.changes.next_batch())

        invalid = delivery.filter("sent_at IS NULL").dropDuplicates(["message_id"])
        new_invalid = cut_lineage(
            invalid.join(
                self.quarantine.read(rows_of(invalid, VESSEL_KEY)),
                "message_id",
                "left_anti",
            )
        )
        if not new_invalid.isEmpty():
            self.quarantine.append(new_invalid, self.quarantine.next_batch())

    def result(self) -> DataFrame:
        """Return the latest version of each report."""
        return self.table.read().select(
            *self._REPORT, "message_id", "received_at", *MEASURES
        )


class FeatureStore:
    """Maintains a point table of labelled reports and the per-vessel feature table derived from it."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.points = AppendTable(spark, f"{output}/points", SCHEMAS["train_reports"])
        schema = "vessel_id bigint, label string, action string, " + ", ".join(
            f"{name} double" for name in FEATURES
        )
        self.features = UpsertTable(spark, f"{output}/features", schema, VESSEL_KEY)

    def refresh(self, delivery: DataFrame, batch: int) -> None:
        """Append a delivery and recompute features, from full tracks, only for vessels with plausible reports in it.

        Deliveries are numbered consecutively from 0. Replaying one is a no-op unless it was interrupted, in which
        case the replay completes it.
        """
        expected_batch = self.features.changes.next_batch()
        if batch > expected_batch:
            raise ValueError(
                f"Delivery {batch} cannot come before delivery {expected_batch}"
            )
        if batch < expected_batch:
            return
        self.points.append(delivery, batch)
        with releasing_new_folders(delivery.sparkSession):
            vessel_filter = rows_of(
                drop_speed_outliers(self.points.read(since=batch)), VESSEL_KEY
            )
            recomputed = track_features(
                clean_reports(with_time(self.points.read(vessel_filter)))
            )
            existing = self.features.read(vessel_filter).select(
                *VESSEL_KEY, lit("updated").alias("action")
            )
            self.features.upsert(
                recomputed.join(existing, "vessel_id", "left").fillna(
                    {"action": "inserted"}
                ),
                batch,
            )

    def result(self) -> DataFrame:
        """Return one row per vessel. ``action`` is the last delivery's effect: unchanged, inserted or updated."""
        is_latest_batch = col("batch") == self.features.changes.next_batch() - 1
        action = when(is_latest_batch, col("action")).otherwise("unchanged")
        return self.features.read().withColumn("action", action).drop("batch")


class PositionSummaries:
    """Maintains position sketches for each vessel: one per delivery in ``parts``, and their union in ``merged``."""

    _SUMMARY = "point_count bigint, distinct_positions binary, distinct_stops binary"

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.parts = AppendTable(
            spark,
            f"{output}/parts",
            f"vessel_id bigint, delivery string, {self._SUMMARY}",
        )
        schema = f"vessel_id bigint, deliveries bigint, {self._SUMMARY}"
        self.merged = UpsertTable(spark, f"{output}/merged", schema, VESSEL_KEY)

    def add(self, points: DataFrame) -> None:
        """Sketch each complete ``delivery`` in ``points`` separately and merge it in. Replays are ignored."""
        summaries = cut_lineage(
            sketches.sketch_positions(points, [*VESSEL_KEY, "delivery"])
        )
        existing = self.parts.read(rows_of(summaries, VESSEL_KEY))
        new_summaries = cut_lineage(
            summaries.join(existing, [*VESSEL_KEY, "delivery"], "left_anti")
        )
        if not new_summaries.isEmpty():
            self.parts.append(new_summaries, self.parts.next_batch())
        # This also picks up parts left unmerged by an interrupted run.
        start_batch = self.merged.changes.next_batch()
        end_batch = self.parts.next_batch()
        if start_batch < end_batch:
            pending = (
                self.parts.read(since=start_batch)
                .drop("delivery")
                .withColumn("deliveries", lit(1))
            )
            combined = pending.unionByName(
                self.merged.read(rows_of(pending, VESSEL_KEY))
            )
            self.merged.upsert(
                sketches.merge_position_sketches(
                    combined, ["deliveries", "point_count"]
                ),
                end_batch - 1,
            )

    def result(self) -> DataFrame:
        """Return each vessel's delivery and report counts, and its estimated distinct positions and stop locations."""
        return sketches.estimate_positions(self.merged.read().drop("batch"))
