"""Streaming window calculations over neighbouring messages in a track, which may arrive late or out of order."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, greatest, lead, least, when

from wakeline.columns import FEED_ORDER, VESSEL_KEY
from wakeline.operators.points import drop_speed_outliers
from wakeline.operators.smoothing import SMOOTHERS
from wakeline.operators.steps import add_steps
from wakeline.operators.tracks import Tracks
from wakeline.sources.batches import AppendTable, UpsertTable, rows_of
from wakeline.sources.workspace import cut_lineage
from wakeline.streaming.jobs import (
    DATED_MESSAGE_SCHEMA,
    StreamingJob,
    with_sent_date,
    deduplicate_messages,
    build_date_partition_filter,
    timed,
)

_VESSEL_DAY_KEY = [*VESSEL_KEY, "sent_on"]


class _SlidingWindowJob(StreamingJob):
    """Logs messages by day and, after each batch, recomputes those whose window frame has changed.

    The frame spans ``behind`` preceding and ``ahead`` following rows. A table of counts per vessel and day identifies
    the days that contain those rows, so each batch reads only those days, regardless of the size of the log.
    """

    def __init__(
        self, spark: SparkSession, output: str, columns: str, behind: int, ahead: int
    ) -> None:
        super().__init__(spark, output)
        self.behind, self.ahead = behind, ahead
        self.log = AppendTable(
            spark, f"{output}/messages", DATED_MESSAGE_SCHEMA, ["sent_on"]
        )
        self.days = AppendTable(
            spark,
            f"{output}/vessel_days",
            "vessel_id bigint, sent_on date, count bigint",
        )
        schema = f"message_id bigint, vessel_id bigint, {columns}"
        self.table = UpsertTable(spark, f"{output}/results", schema, ["message_id"])

    @abstractmethod
    def compute(self, rows: DataFrame, window: WindowSpec) -> DataFrame:
        """Compute each message's result columns over ``window``."""

    def transform(self, stream: DataFrame) -> DataFrame:
        return with_sent_date(deduplicate_messages(timed(stream)))

    def store(self, rows: DataFrame, batch: int) -> None:
        self.log.append(rows, batch)
        self.days.append(rows.groupBy(_VESSEL_DAY_KEY).count(), batch)

        def recompute_affected(messages: DataFrame, window: WindowSpec) -> DataFrame:
            batch_ids = (
                lead("batch", offset).over(window)
                for offset in range(-self.behind, self.ahead + 1)
            )
            return self.compute(
                messages.withColumn("batch", greatest(*batch_ids)), window
            ).filter(f"batch = {batch}")

        tracks = Tracks.of(self._surroundings(batch), VESSEL_KEY, FEED_ORDER)
        self.table.upsert(
            tracks.along(recompute_affected, max(self.behind, self.ahead)).points, batch
        )

    def _surroundings(self, batch: int) -> DataFrame:
        """Read the log for each vessel-day that contains a new message, its neighbours, or their neighbours."""
        counts = self.days.read(rows_of(self.days.read(since=batch), VESSEL_KEY))
        days = counts.groupBy(_VESSEL_DAY_KEY).agg(
            F.sum("count").alias("count"), expr(f"max(batch) = {batch} AS is_new")
        )
        distances = {}
        for name, order in (
            ("since_new", asc("sent_on")),
            ("until_new", desc("sent_on")),
        ):
            # Count the messages between this day and the nearest day with a new message.
            window = Window.partitionBy(*VESSEL_KEY).orderBy(order)
            days = days.withColumn(name, F.sum("count").over(window))
            distances[name] = (
                col(name)
                - col("count")
                - F.max(when(col("is_new"), col(name))).over(window)
            )
        days_in_range = days.withColumns(distances).filter(
            least(*distances) < self.behind + self.ahead
        )
        day_keys = cut_lineage(days_in_range.select(_VESSEL_DAY_KEY))
        return self.log.read(rows_of(day_keys, _VESSEL_DAY_KEY)).filter(
            build_date_partition_filter(day_keys)
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("batch")


class LiveSteps(_SlidingWindowJob):
    """Computes elapsed time, distance and implied speed since the previous message. Sets speed to 0 if stationary."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        columns = "seconds double, step double, implied_speed double, speed double"
        super().__init__(spark, output, columns, behind=1, ahead=0)

    def compute(self, rows: DataFrame, window: WindowSpec) -> DataFrame:
        return add_steps(rows.withColumn("ts", col("sent_at")), window)


class LiveMedian(_SlidingWindowJob):
    """Computes a five-point rolling median over each track, excluding speed outliers."""

    _SMOOTHER = SMOOTHERS["median"]

    def __init__(self, spark: SparkSession, output: str) -> None:
        radius = self._SMOOTHER.reach
        super().__init__(
            spark,
            output,
            "x double, y double, speed double, heading double",
            behind=radius,
            ahead=radius,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return super().transform(drop_speed_outliers(stream))

    def compute(self, rows: DataFrame, window: WindowSpec) -> DataFrame:
        return self._SMOOTHER.apply(rows, window)
