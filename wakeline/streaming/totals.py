"""Running totals of the live feed. Partial aggregation before the shuffle prevents skew from high-volume vessels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from wakeline.columns import COORDINATES, FEED_ORDER, VESSEL_KEY
from wakeline.functions.speeds import BAND_COUNTS, count_bands, count_stops
from wakeline.functions.times import SECONDS_PER_HOUR, time_bucket_index, slot_start
from wakeline.operators.points import drop_speed_outliers
from wakeline.operators.profiles import count_points, bounding_box_aggregates
from wakeline.sources.batches import UpsertTable
from wakeline.streaming.jobs import StreamingJob, deduplicate_messages, timed


class _RunningTotals(StreamingJob):
    """Upserts the groups updated by a streaming aggregation."""

    table: UpsertTable

    def store(self, rows: DataFrame, batch: int) -> None:
        self.table.upsert(rows, batch)

    def result(self) -> DataFrame:
        return self.table.read().drop("batch")


class VesselStatus(_RunningTotals):
    """Maintains each vessel's latest position, report and stop counts, mean speed and bounding box."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = """
            vessel_id bigint, point_count bigint, stop_count bigint, speed_mean double,
            x_min double, x_max double, y_min double, y_max double,
            last_sent_at timestamp_ntz, last_x double, last_y double, last_speed double
        """
        self.table = UpsertTable(spark, f"{output}/status", schema, VESSEL_KEY)

    def transform(self, stream: DataFrame) -> DataFrame:
        messages = deduplicate_messages(
            drop_speed_outliers(timed(stream)), [*COORDINATES, "speed"]
        )
        latest = F.max(struct(*FEED_ORDER, *COORDINATES, "speed"))
        return messages.groupBy(*VESSEL_KEY).agg(
            count_points(),
            count_stops(),
            avg("speed").alias("speed_mean"),
            *bounding_box_aggregates(),
            *(
                latest[name].alias(f"last_{name}")
                for name in ("sent_at", *COORDINATES, "speed")
            ),
        )


class HourlySpeedBands(_RunningTotals):
    """Maintains report, stop and speed band counts per vessel and clock hour. Late messages update their hour's row."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        count_fields = ", ".join(
            f"{name} bigint" for name in ("reports", "stop_count", *BAND_COUNTS)
        )
        schema = f"vessel_id bigint, hour_start timestamp_ntz, {count_fields}"
        self.table = UpsertTable(
            spark, f"{output}/hours", schema, [*VESSEL_KEY, "hour_start"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        messages = deduplicate_messages(drop_speed_outliers(timed(stream)), ["speed"])
        hour = slot_start(
            time_bucket_index(col("sent_at"), SECONDS_PER_HOUR), SECONDS_PER_HOUR
        ).alias("hour_start")
        return messages.groupBy(*VESSEL_KEY, hour).agg(
            count("*").alias("reports"), count_stops(), *count_bands()
        )
