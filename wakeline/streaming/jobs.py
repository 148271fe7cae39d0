"""Base class and helpers for streaming jobs, with checkpointing and exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from wakeline.columns import MEASURES
from wakeline.operators.points import with_finite_measures
from wakeline.sources.tables import NO_FILE_AGE_LIMIT_OPTIONS, SCHEMAS
from wakeline.sources.workspace import cut_lineage, releasing_new_folders

DATED_MESSAGE_SCHEMA = f"{SCHEMAS['report_feed']}, sent_on date"


def read_feed(spark: SparkSession, folder: str, **options: object) -> DataFrame:
    """Read the live feed as a stream of Parquet files from ``folder``. Accepts Spark's file source options."""
    return (
        spark.readStream.schema(SCHEMAS["report_feed"])
        .options(**NO_FILE_AGE_LIMIT_OPTIONS | options)
        .parquet(folder)
    )


class StreamingJob(ABC):
    """Maintains the tables under ``output``. Restarting with the same ``output`` resumes from the checkpoint."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which can use Spark's state store."""
        return stream

    @abstractmethod
    def store(self, rows: DataFrame, batch: int) -> None:
        """Write one micro-batch of :meth:`transform` output to the tables. A batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def follow(self, stream: DataFrame, interval: str | None = None) -> None:
        """Run a micro-batch every ``interval``, such as ``"1 minute"``. If unset, process available data and return."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._store_batch)
        )
        writer.option("checkpointLocation", f"{self.output}/progress").trigger(
            **trigger
        ).start().awaitTermination()

    def _store_batch(self, rows: DataFrame, batch: int) -> None:
        # Evaluate the whole batch exactly once. The state store requires this even if the batch was already written.
        rows = cut_lineage(rows)
        if not rows.isEmpty():
            with releasing_new_folders(self.spark):
                self.store(rows, batch)


def deduplicate_messages(
    feed: DataFrame, columns: Sequence[str] = ("received_at", *MEASURES)
) -> DataFrame:
    """Deduplicate by message ID, keeping the ID, vessel, ``sent_at`` and ``columns``, with only finite measures.

    There is no watermark, because arbitrarily late messages must be accepted. The state holds one key per message,
    distributed evenly across the cluster; ``start_session`` configures RocksDB to keep it on disk.
    """
    # Spark does no map-side deduplication before this shuffle, so a heavily repeated message would skew one task.
    projected = feed.select("message_id", "vessel_id", "sent_at", *columns)
    deduped = projected.mapInArrow(_deduplicate_within_batches, projected.schema)
    return with_finite_measures(
        deduped, [name for name in columns if name in MEASURES]
    ).dropDuplicates(["message_id"])


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["message_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


def timed(feed: DataFrame) -> DataFrame:
    """Filter out messages with a null ``sent_at``."""
    return feed.filter(col("sent_at").isNotNull())


def with_sent_date(feed: DataFrame) -> DataFrame:
    """Add ``sent_on``, the date partition column for message tables."""
    return feed.withColumn("sent_on", to_date("sent_at"))


def build_date_partition_filter(changes: DataFrame) -> Column:
    """Build a partition filter for the dates in ``changes``. Distinct dates are few enough to collect safely."""
    return col("sent_on").isin(
        [row.sent_on for row in changes.select("sent_on").distinct().collect()]
    )
