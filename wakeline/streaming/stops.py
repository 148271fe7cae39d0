"""Sessionize zero-speed messages from the live feed into stops, splitting on long time gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from wakeline.columns import COORDINATES, VESSEL_KEY
from wakeline.functions.times import time_bucket_index
from wakeline.operators.episodes import number_episodes
from wakeline.operators.points import stopped_points
from wakeline.sources.batches import UpsertTable, rows_of
from wakeline.streaming.jobs import StreamingJob, deduplicate_messages, timed

# Maximum gap between consecutive zero-speed messages in the same stop.
STOP_GAP_SECONDS = 1800

_SUM_COLUMNS = ("reports", "x_sum", "x_count", "y_sum", "y_count")


class StopSessions(StreamingJob):
    """Maintains each stop's start, end, report count and mean position. Late messages extend or merge existing stops.

    Spark's session windows would need a watermark, which drops late messages, or else rewrite all stops every batch.
    """

    def __init__(
        self, spark: SparkSession, output: str, max_gap: int = STOP_GAP_SECONDS
    ) -> None:
        super().__init__(spark, output)
        self.max_gap = max_gap
        schema = """
            vessel_id bigint, stop_start timestamp_ntz, stop_end timestamp_ntz, reports bigint,
            x_sum double, x_count bigint, y_sum double, y_count bigint
        """
        self.table = UpsertTable(
            spark, f"{output}/stops", schema, [*VESSEL_KEY, "stop_start"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_messages(stopped_points(timed(stream)), COORDINATES)

    def store(self, rows: DataFrame, batch: int) -> None:
        new_intervals = rows.groupBy(
            *VESSEL_KEY, time_bucket_index(col("sent_at"), self.max_gap).alias("slot")
        ).agg(
            F.min("sent_at").alias("stop_start"),
            F.max("sent_at").alias("stop_end"),
            count("*").alias("reports"),
            *(
                expr(f"{agg}({name}) AS {name}_{agg}")
                for name in COORDINATES
                for agg in ("sum", "count")
            ),
            lit(batch).alias("batch"),
        )
        intervals = self.table.read(rows_of(rows, VESSEL_KEY)).unionByName(
            new_intervals.drop("slot")
        )
        stop_key = [*VESSEL_KEY, "stop_no"]
        numbered = number_episodes(
            intervals, "stop_start", "stop_end", self.max_gap, "stop_no"
        )
        merged = numbered.groupBy(stop_key).agg(
            F.min("stop_start").alias("stop_start"),
            F.max("stop_end").alias("stop_end"),
            F.max("batch").alias("batch"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
        with_new_start = numbered.withColumn(
            "new_start", F.min("stop_start").over(Window.partitionBy(*stop_key))
        )
        superseded = with_new_start.filter(
            f"batch < {batch} AND stop_start != new_start"
        )
        self.table.upsert(merged.filter(f"batch = {batch}"), batch, deleted=superseded)

    def result(self) -> DataFrame:
        means = (
            f"try_divide({name}_sum, {name}_count) AS {name}_mean"
            for name in COORDINATES
        )
        return self.table.read().selectExpr(
            *VESSEL_KEY, "stop_start", "stop_end", "reports", *means
        )
