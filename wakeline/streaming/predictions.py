"""Streaming gear predictions for every vessel in the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.columns import FEED_ORDER, VESSEL_KEY
from wakeline.functions.gear import SCORES
from wakeline.models.store import load_models
from wakeline.operators.cleaning import clean_reports
from wakeline.operators.features import track_features
from wakeline.operators.points import drop_speed_outliers
from wakeline.operators.scores import with_prediction
from wakeline.sources.batches import AppendTable, UpsertTable, rows_of
from wakeline.sources.tables import SCHEMAS
from wakeline.streaming.jobs import StreamingJob, deduplicate_messages, timed


class LivePredictions(StreamingJob):
    """Scores the vessels in each batch with the models saved in ``models``.

    Modes, quantiles and downsampling depend on every report, so features are recomputed from each affected vessel's
    full track. The scores therefore match those of a single batch run over that track.
    """

    def __init__(self, spark: SparkSession, output: str, models: str) -> None:
        super().__init__(spark, output)
        self.models = load_models(spark, models)
        self.log = AppendTable(spark, f"{output}/messages", SCHEMAS["report_feed"])
        score_fields = ", ".join(f"{name} double" for name in SCORES)
        schema = f"vessel_id bigint, point_count bigint, stop_count bigint, {score_fields}, predicted string"
        self.table = UpsertTable(spark, f"{output}/predictions", schema, VESSEL_KEY)

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_messages(drop_speed_outliers(timed(stream)))

    def store(self, rows: DataFrame, batch: int) -> None:
        self.log.append(rows, batch)
        messages = self.log.read(rows_of(rows, VESSEL_KEY)).withColumn(
            "ts", col("sent_at")
        )
        features = track_features(clean_reports(messages, VESSEL_KEY, FEED_ORDER))
        scores = self.models.score_features(
            features, [*VESSEL_KEY, "bigint(point_count)", "bigint(stop_count)"]
        )
        self.table.upsert(with_prediction(scores), batch)

    def result(self) -> DataFrame:
        return self.table.read().drop("batch")
