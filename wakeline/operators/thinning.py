"""Downsample the tracks of vessels that report too frequently."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wakeline.columns import MEASURES, VESSEL_KEY
from wakeline.functions.times import time_bucket_index, slot_start
from wakeline.operators.lookup import Lookup
from wakeline.operators.ranking import first_per_key
from wakeline.operators.tracks import Tracks

# A track with more reports than this is considered dense.
DENSE_POINTS = 1000

# Expected interval between a vessel's reports, in seconds.
USUAL_INTERVAL = 600


@dataclass(frozen=True)
class Thinning:
    """Downsampling rule for tracks with more than ``max_points`` rows.

    Each pass drops the rows whose index is divisible by ``every``, except the last row.
    """

    max_points: int = DENSE_POINTS
    every: int = 5

    def __post_init__(self) -> None:
        if self.max_points < 1 or self.every < 2:
            raise ValueError(
                "Thinning needs max_points of at least 1 and every of at least 2"
            )

    def keeps(self, row_index: Column, track_length: Column) -> Column:
        """Return a predicate for whether a single pass keeps the row at zero-based ``row_index``."""
        return (
            (track_length <= self.max_points)
            | (row_index % self.every != 0)
            | (row_index == track_length - 1)
        )


def dense_tracks(points_df: DataFrame, max_points: int = DENSE_POINTS) -> DataFrame:
    """Filter to the vessels with more than ``max_points`` reports."""
    dense_df = points_df.groupBy(*VESSEL_KEY).count().filter(col("count") > max_points)
    return Lookup.of(dense_df.select(*VESSEL_KEY), VESSEL_KEY).join_onto(
        points_df, "left_semi"
    )


def downsample_once(tracks: Tracks, rule: Thinning = Thinning()) -> DataFrame:
    """Apply one downsampling pass. The remaining rows keep their original ``pos`` and ``track_points``."""
    return tracks.numbered().points.filter(rule.keeps(col("pos"), col("track_points")))


def downsample_to_limit(tracks: Tracks, rule: Thinning = Thinning()) -> DataFrame:
    """Downsample until no track is dense, adding each row's final ``pos`` and its track's number of ``passes``.

    Whether a row is kept depends only on its index and the track length, so any number of passes needs just one
    shuffle and no join.
    """
    numbered_df = tracks.numbered().points
    # A generator evaluates the expression once per row; otherwise the filter and each derived column would repeat it.
    result_df = numbered_df.selectExpr(
        "*",
        f"inline(array({_downsampling_result_sql(rule)})) AS (_size, _place, passes)",
    )
    return (
        result_df.filter("_place IS NOT NULL")
        .withColumn("pos", col("_place"))
        .drop("_size", "_place", "track_points")
    )


def _downsampling_result_sql(rule: Thinning) -> str:
    """Build SQL for a row's final track ``size``, index (``place``, null if dropped) and number of ``passes``."""
    every, max_points = rule.every, rule.max_points
    # Each pass removes at least 1 / ``every`` of the rows before the last, which bounds the number of passes.
    max_passes = f"ceil(log({every} / {every - 1}, track_points / {max_points})) + 1"
    next_state = f"""struct(
        own.size - (own.size + {every - 2}) DIV {every} AS size,
        IF(own.place % {every} != 0 OR own.place = own.size - 1,
            own.place - (own.place + {every - 1}) DIV {every}, NULL) AS place,
        own.passes + 1 AS passes)"""
    initial_state = "struct(track_points AS size, pos AS place, 0 AS passes)"
    final_state = f"""aggregate(sequence(1, {max_passes}), {initial_state},
        (own, pass) -> IF(own.place IS NOT NULL AND own.size > {max_points}, {next_state}, own))"""
    return f"IF(track_points > {max_points}, {final_state}, {initial_state})"


def downsample_by_time(
    points_df: DataFrame, bucket_seconds: int = USUAL_INTERVAL
) -> DataFrame:
    """Return each vessel's earliest report per time bucket, with the bucket's ``slot_start`` and ``reports`` count."""
    bucket = time_bucket_index(col("ts"), bucket_seconds).alias("slot")
    # Filter out null timestamps afterwards; filtering first would parse every timestamp twice.
    earliest_df = first_per_key(
        points_df, [*VESSEL_KEY, bucket], ["ts", "seq"], MEASURES
    ).filter(col("ts").isNotNull())
    return earliest_df.withColumn(
        "slot_start", slot_start(col("slot"), bucket_seconds)
    ).drop("slot")
