"""Test streaming jobs against plain Python references, with late, duplicate and out-of-order messages and crashes."""

import math
import random
from datetime import timedelta
from itertools import batched, groupby, pairwise
from statistics import mean, median
from typing import NamedTuple
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.support import (
    NAN,
    START_TIME,
    assert_same_rows,
    get_file_mtimes,
    create_isolated_session,
)
from wakeline.columns import FEED_ORDER, VESSEL_KEY
from wakeline.models.fold_models import FoldModels
from wakeline.models.store import save_models
from wakeline.models.trees import LEAF, BoostedModel, Tree
from wakeline.operators.cleaning import clean_reports
from wakeline.operators.features import track_features
from wakeline.operators.points import with_time
from wakeline.operators.scores import with_prediction
from wakeline.session import MAX_GROUP_ROWS
from wakeline.sources.tables import SCHEMAS, create_small_dataframe
from wakeline.streaming.deliveries import CorrectedReports, FeatureStore
from wakeline.streaming.ingest import FeedIngest
from wakeline.streaming.jobs import read_feed
from wakeline.streaming.neighbours import LiveMedian, LiveSteps
from wakeline.streaming.predictions import LivePredictions
from wakeline.streaming.stops import StopSessions
from wakeline.streaming.totals import HourlySpeedBands, VesselStatus


class Message(NamedTuple):
    message_id: int
    vessel_id: int
    sent_at: object
    received_at: object
    x: float | None
    y: float | None
    speed: float | None
    heading: float | None


def make_messages():
    """Yield synthetic messages for three vessels.

    Vessel 0 reports about daily, so its adjacent messages span dates. The others report within hours.
    """
    rng = random.Random(3)
    for message_id in range(150):
        vessel_id = message_id % 3
        sent_at = START_TIME + timedelta(
            minutes=10 * rng.randrange(70 if vessel_id else 7000)
        )
        received_at = sent_at + timedelta(minutes=rng.choice((-5, 0, 1, 2, 3000)))
        x = rng.choice((None, *[1.0, 4.0, 7.5] * 5))
        speed = rng.choice((0.0, 0.0, 0.0, 0.0, -1.0, 2.0, 7.0, 13.0, None))
        yield Message(
            message_id,
            vessel_id,
            sent_at if message_id % 25 else None,
            received_at,
            x,
            2.0,
            speed,
            float(message_id),
        )


MESSAGES = list(make_messages())


def is_plausible(message):
    return message.speed is not None and message.speed < 13


def tracks(predicate=lambda message: True):
    filtered_messages = [
        message for message in MESSAGES if message.sent_at and predicate(message)
    ]
    sorted_messages = sorted(
        filtered_messages,
        key=lambda message: (message.vessel_id, message.sent_at, message.message_id),
    )
    return [
        list(track)
        for _, track in groupby(sorted_messages, lambda message: message.vessel_id)
    ]


def make_feed_df(spark, messages):
    """Build a DataFrame in the raw feed format, which encodes a missing x as NaN."""
    rows = [
        message._replace(x=NAN) if message.x is None else message
        for message in messages
    ]
    return create_small_dataframe(spark, rows, SCHEMAS["report_feed"])


def deliveries(spark):
    """Split the shuffled messages into two large batches and a small final one, each with some duplicates."""
    shuffled = random.Random(4).sample(MESSAGES, len(MESSAGES))
    return [
        make_feed_df(spark, [*batch, *shuffled[:9]]) for batch in batched(shuffled, 72)
    ]


def replay(spark, folder, make_job):
    """Replay the feed through a job, restarting it for each batch and injecting two failures.

    The second batch fails after all of its writes. The third fails just before its last write,
    once any others have completed.
    """

    class CrashBeforeLastWrite(make_job):
        def store(self, batch_df, batch_id):
            last_sink_attr = "table" if hasattr(self, "table") else "quarantine"
            crash = Mock(side_effect=RuntimeError("made-up crash"))
            setattr(
                self,
                last_sink_attr,
                Mock(wraps=getattr(self, last_sink_attr), append=crash, upsert=crash),
            )
            super().store(batch_df, batch_id)

    class CrashAfterWrite(make_job):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            raise RuntimeError("made-up crash")

    for delivery_index, delivery_df in enumerate(deliveries(spark)):
        delivery_df.write.mode("append").parquet(f"{folder}/inbox")
        if failing_job_cls := {1: CrashAfterWrite, 2: CrashBeforeLastWrite}.get(
            delivery_index
        ):
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                failing_job_cls(spark, f"{folder}/out").follow(
                    read_feed(spark, f"{folder}/inbox")
                )
        job = make_job(spark, f"{folder}/out")
        job.follow(read_feed(spark, f"{folder}/inbox"))
    return job


def assert_result_equals(spark, result_df, expected):
    assert expected
    assert_same_rows(
        result_df, create_small_dataframe(spark, expected, result_df.schema.toDDL())
    )


def make_stump(feature, threshold):
    return Tree.from_fields(
        [
            [feature, LEAF, LEAF],
            [threshold, -0.1, 0.1],
            [1, LEAF, LEAF],
            [2, LEAF, LEAF],
        ]
    )


# A synthetic model whose scores are sensitive to small changes in three features.
MODELS = FoldModels(
    {
        0: BoostedModel(
            [
                [make_stump(feature, threshold) for feature in range(3)]
                for threshold in range(0, 120, 2)
            ]
        )
    },
    ["heading_mean", "heading_diff_std", "point_count"],
)


@pytest.fixture(scope="module")
def replayed(spark, background, tmp_path_factory):
    """Start every replay in the background and return a function that waits for a job by name."""
    models_path = str(tmp_path_factory.mktemp("saved") / "models")
    save_models(spark, MODELS, models_path)

    class Predictions(LivePredictions):
        def __init__(self, session, output_dir):
            super().__init__(session, output_dir, models_path)

    def submit_replay(make_job, group_limit=100_000):
        session = create_isolated_session(
            spark, {"spark.sql.shuffle.partitions": 2, MAX_GROUP_ROWS: group_limit}
        )
        return background.submit(
            replay, session, tmp_path_factory.mktemp("feed"), make_job
        )

    futures = {
        "median_in_blocks": submit_replay(LiveMedian, group_limit=8),
        "predictions": submit_replay(Predictions),
        "median": submit_replay(LiveMedian),
        "steps": submit_replay(LiveSteps),
        "ingest": submit_replay(FeedIngest),
        "status": submit_replay(VesselStatus),
        "hours": submit_replay(HourlySpeedBands),
        "stops": submit_replay(StopSessions),
    }
    return lambda name: futures[name].result()


def test_ingest_deduplicates_and_validates_messages(spark, replayed):
    def get_expected_verdict(message):
        if message.sent_at is None or message.sent_at > message.received_at:
            return "bad_time"
        return "kept" if is_plausible(message) else "bad_speed"

    expected = [
        (*message[:3], *message[4:], get_expected_verdict(message))
        for message in MESSAGES
    ]
    assert_result_equals(spark, replayed("ingest").result(), expected)
    assert all(
        "/sent_on=2000-" in path
        for path in replayed("ingest").points.read().inputFiles()
    )


def test_status_uses_latest_message_by_event_time(spark, replayed):
    expected = []
    for track in tracks(is_plausible):
        speeds = [message.speed for message in track]
        latest = track[-1]
        xs = [message.x for message in track if message.x is not None]
        aggregates = (
            len(track),
            speeds.count(0),
            mean(speeds),
            min(xs),
            max(xs),
            2.0,
            2.0,
        )
        expected.append(
            (
                latest.vessel_id,
                *aggregates,
                latest.sent_at,
                latest.x,
                latest.y,
                latest.speed,
            )
        )
    assert_result_equals(spark, replayed("status").result(), expected)


def test_late_messages_update_hourly_aggregates(spark, replayed):
    expected = []
    for track in tracks(is_plausible):
        for hour, messages in groupby(
            track, lambda message: message.sent_at.replace(minute=0)
        ):
            speeds = [message.speed for message in messages]
            band_counts = (0, speeds.count(2), 0, speeds.count(7), 0)
            expected.append(
                (track[0].vessel_id, hour, len(speeds), speeds.count(0), *band_counts)
            )
    assert_result_equals(spark, replayed("hours").result(), expected)


def test_late_messages_extend_and_merge_stop_sessions(spark, replayed):
    stops = []
    for track in tracks(lambda message: message.speed == 0):
        for previous, message in pairwise([None, *track]):
            if previous is None or message.sent_at - previous.sent_at > timedelta(
                seconds=1800
            ):
                stops.append([])
            stops[-1].append(message)
    xs_per_stop = [
        [message.x for message in stop if message.x is not None] for stop in stops
    ]
    expected = [
        (
            stop[0].vessel_id,
            stop[0].sent_at,
            stop[-1].sent_at,
            len(stop),
            mean(xs) if xs else None,
            2.0,
        )
        for stop, xs in zip(stops, xs_per_stop)
    ]
    assert_result_equals(spark, replayed("stops").result(), expected)


def test_late_message_updates_following_step(spark, replayed):
    expected = []
    for track in tracks():
        expected.append((*track[0][:2], None, None, None, track[0].speed))
        for previous, message in pairwise(track):
            seconds = (message.sent_at - previous.sent_at).total_seconds()
            distance = (
                None
                if None in (previous.x, message.x)
                else math.dist(previous[4:6], message[4:6])
            )
            implied_speed = (
                3600 * distance / seconds if seconds and distance is not None else None
            )
            expected.append(
                (
                    *message[:2],
                    seconds,
                    distance,
                    implied_speed,
                    0.0 if distance == 0 else message.speed,
                )
            )
    assert_result_equals(spark, replayed("steps").result(), expected)


@pytest.mark.parametrize("name", ["median", "median_in_blocks"])
def test_late_message_updates_only_affected_rolling_medians(spark, replayed, name):
    expected = []
    for track in tracks(is_plausible):
        padded = (
            [(0.0,) * 4] * 2 + [message[4:] for message in track] + [(0.0,) * 4] * 2
        )
        for index, message in enumerate(track):
            windows = zip(*padded[index : index + 5])
            expected.append(
                (
                    *message[:2],
                    *(None if None in window else median(window) for window in windows),
                )
            )
    job = replayed(name)
    assert_result_equals(spark, job.result(), expected)
    assert (
        0 < job.table.changes.read(since=2).count() <= 5 * job.log.read(since=2).count()
    )


def test_streaming_predictions_match_batch_predictions(spark, replayed):
    reports_df = make_feed_df(
        spark, [message for track in tracks() for message in track]
    ).withColumn("ts", col("sent_at"))
    features_df = track_features(clean_reports(reports_df, VESSEL_KEY, FEED_ORDER))
    expected_df = MODELS.score_features(
        features_df, ["vessel_id", "bigint(point_count)", "bigint(stop_count)"]
    )
    assert_same_rows(replayed("predictions").result(), with_prediction(expected_df))


@pytest.mark.parametrize("direction", [1, -1])
def test_merge_keeps_latest_report_version_regardless_of_arrival_order(
    spark, tmp_path, direction
):
    reports = CorrectedReports(spark, str(tmp_path))
    for delivery_df in deliveries(spark)[::direction]:
        reports.merge(delivery_df)
    sorted_messages = sorted(
        MESSAGES, key=lambda message: (message.received_at, message.message_id)
    )
    latest_by_key = {
        (message.vessel_id, message.sent_at): message
        for message in sorted_messages
        if message.sent_at
    }
    assert_result_equals(
        spark,
        reports.result(),
        [
            (*report_key, message.message_id, *message[3:])
            for report_key, message in latest_by_key.items()
        ],
    )
    assert sorted(
        row.message_id for row in reports.quarantine.read().collect()
    ) == list(range(0, 150, 25))

    mtimes_before = get_file_mtimes(tmp_path)
    reports.merge(deliveries(spark)[1])
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_refresh_recomputes_only_affected_vessels_from_full_history(spark, tmp_path):
    def make_reports(vessel_id, indices, speed=2.0):
        return [
            (
                100 * vessel_id + n,
                vessel_id,
                n * n,
                1.0,
                speed,
                90.0,
                f"0301 {n:02d}:00:00",
                "围网",
            )
            for n in indices
        ]

    first_batch = (
        make_reports(1, range(6))
        + make_reports(2, range(0, 12, 2))
        + make_reports(3, [0], speed=13.0)
    )
    second_batch = (
        make_reports(1, [7], speed=NAN)
        + make_reports(2, range(1, 12, 2))
        + make_reports(3, range(1, 7))
    )
    first_batch, second_batch = (
        create_small_dataframe(spark, rows, SCHEMAS["train_reports"])
        for rows in (first_batch, second_batch)
    )
    store = FeatureStore(spark, str(tmp_path))
    store.refresh(first_batch, 0)
    # Simulate a crash after a batch's points are written but before its features are.
    store.points.append(second_batch, 1)
    store.refresh(second_batch, 1)

    assert dict(store.result().select("vessel_id", "action").collect()) == {
        1: "unchanged",
        2: "updated",
        3: "inserted",
    }
    assert store.features.changes.read(since=1).count() == 2
    assert_same_rows(
        store.result().drop("action"),
        track_features(clean_reports(with_time(first_batch.union(second_batch)))),
    )
    mtimes_before = get_file_mtimes(tmp_path)
    store.refresh(first_batch, 0)
    assert get_file_mtimes(tmp_path) == mtimes_before
