"""Ingest reports from the live feed or from CSV landing folders."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from wakeline.functions.speeds import count_stops, is_plausible
from wakeline.operators.points import KEPT, first_failed_check
from wakeline.sources import csv_reports
from wakeline.sources.batches import AppendTable, UpsertTable, rows_of
from wakeline.sources.listing import LISTING_SCHEMA, ArrivalLog
from wakeline.sources.tables import SCHEMAS
from wakeline.streaming.jobs import (
    DATED_MESSAGE_SCHEMA,
    StreamingJob,
    with_sent_date,
    deduplicate_messages,
)


class FeedIngest(StreamingJob):
    """Deduplicates and validates feed messages.

    Valid messages are appended to ``points``, partitioned by day. Invalid ones go to ``quarantine`` with their verdict.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.points = AppendTable(
            spark, f"{output}/points", DATED_MESSAGE_SCHEMA, ["sent_on"]
        )
        self.quarantine = AppendTable(
            spark, f"{output}/quarantine", f"{SCHEMAS['report_feed']}, verdict string"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        checks = {
            "bad_time": col("sent_at") <= col("received_at"),
            "bad_speed": is_plausible(col("speed")),
        }
        return with_sent_date(deduplicate_messages(stream)).withColumn(
            "verdict", first_failed_check(checks)
        )

    def store(self, rows: DataFrame, batch: int) -> None:
        self.points.append(rows.filter(col("verdict") == KEPT), batch)
        self.quarantine.append(rows.filter(col("verdict") != KEPT), batch)

    def result(self) -> DataFrame:
        valid = self.points.read().drop("sent_on").withColumn("verdict", lit(KEPT))
        return valid.unionByName(self.quarantine.read()).drop("received_at", "batch")


class FolderIngest(StreamingJob):
    """Appends each new file's lines to ``points`` or ``quarantine``, and maintains ``counts`` per split and vessel.

    The input stream has one ``LISTING_SCHEMA`` row per file. :meth:`watch` builds it by polling the folders; storage
    event notifications can be used instead. Files must be fully written when they become visible.
    """

    _KEYS = ("split", "vessel_id")
    _COUNTS = ("files", "reports", "usable_reports", "stop_count")

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.files = AppendTable(spark, f"{output}/files", LISTING_SCHEMA)
        self.points = AppendTable(
            spark, f"{output}/points", csv_reports.POINT_SCHEMA, ["split"]
        )
        self.quarantine = AppendTable(
            spark, f"{output}/quarantine", csv_reports.QUARANTINE_SCHEMA
        )
        schema = "split string, vessel_id bigint, " + ", ".join(
            f"{name} bigint" for name in self._COUNTS
        )
        self.counts = UpsertTable(spark, f"{output}/counts", schema, self._KEYS)

    def watch(
        self, train_folder: str, test_folder: str, interval: str | None = None
    ) -> None:
        """Ingest the available files. If ``interval`` is set, such as ``"1 minute"``, keep polling for new ones."""
        log = ArrivalLog(
            self.spark, f"{self.output}/arrivals", train_folder, test_folder
        )
        poll_interval = (
            interval and self.spark.sql(f"SELECT INTERVAL '{interval}'").first()[0]
        )
        # An interrupted run may have logged files without ingesting them. Process those first to avoid relogging them.
        self.follow(log.stream())
        while True:
            if log.poll(self.files.read()):
                self.follow(log.stream())
            if not interval:
                return
            time.sleep(poll_interval.total_seconds())

    def store(self, rows: DataFrame, batch: int) -> None:
        self.files.append(rows, batch)
        new_files = csv_reports.CsvFiles.read(self.files.read(since=batch))
        self.quarantine.append(new_files.malformed_lines(), batch)
        self.points.append(new_files.good_points(), batch)
        # Each file belongs to exactly one batch, so all four counts are additive.
        batch_counts = (
            self.points.read(since=batch)
            .groupBy(*self._KEYS)
            .agg(
                count_distinct("file_name").alias("files"),
                count("*").alias("reports"),
                count_if(is_plausible(col("speed"))).alias("usable_reports"),
                count_stops(),
            )
        )
        combined = batch_counts.unionByName(
            self.counts.read(rows_of(batch_counts, self._KEYS)).drop("batch")
        )
        self.counts.upsert(
            combined.groupBy(*self._KEYS).agg(
                *(F.sum(name).alias(name) for name in self._COUNTS)
            ),
            batch,
        )

    def result(self) -> DataFrame:
        return self.counts.read().drop("batch")
