"""Approximate aggregations using small, mergeable sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)

from wakeline.columns import COORDINATES, MEASURES, VESSEL_KEY
from wakeline.functions.positions import has_position
from wakeline.functions.speeds import is_stopped
from wakeline.operators.profiles import count_points

PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# HyperLogLog sketches have up to 2^14 registers: about 8 kB, for a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCHES = ("distinct_positions", "distinct_stops")

# This many counters bounds the error of the frequent-items sketch at 0.011% of the total row count.
_COUNTERS = 24_576
_MERGE_BUCKETS = 1024


def estimate_quantiles(
    points_df: DataFrame,
    measures: Sequence[str] = MEASURES,
    percents: Sequence[int] = PERCENTS,
    accuracy: int = 1000,
) -> DataFrame:
    """Return approximate percentiles, one row per vessel, measure and percent.

    Measures with only nulls are omitted. Each ``estimate`` has a rank error of 1 / ``accuracy``.
    """
    probabilities = [percent / 100 for percent in percents]
    summary_structs = [
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("points"),
            percentile_approx(measure, probabilities, accuracy).alias("estimates"),
        )
        for measure in measures
    ]
    return (
        points_df.groupBy(*VESSEL_KEY)
        .agg(array(*summary_structs).alias("summaries"))
        .select(*VESSEL_KEY, inline("summaries"))
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .select(
            *VESSEL_KEY,
            "measure",
            get(lit(list(percents)), "place").alias("percent"),
            "points",
            "estimate",
        )
    )


def sketch_positions(
    points_df: DataFrame, keys: Sequence[str] = VESSEL_KEY
) -> DataFrame:
    """Build a bounded-size summary per key: a report count and HLL sketches of positions and stop locations."""
    position_hash = when(has_position(), xxhash64(*COORDINATES))
    hash_cols = (position_hash, when(is_stopped(col("speed")), position_hash))
    sketches = (
        hll_sketch_agg(hash_col, _SKETCH_BITS).alias(name)
        for name, hash_col in zip(_SKETCHES, hash_cols)
    )
    return points_df.groupBy(*keys).agg(count_points(), *sketches)


def merge_position_sketches(
    sketches_df: DataFrame, count_cols: Sequence[str] = ("point_count",)
) -> DataFrame:
    """Merge the sketches from multiple batches into one row per vessel, summing ``count_cols``."""
    merged_sketches = (hll_union_agg(name).alias(name) for name in _SKETCHES)
    return sketches_df.groupBy(*VESSEL_KEY).agg(
        *(F.sum(name).alias(name) for name in count_cols), *merged_sketches
    )


def estimate_positions(sketches_df: DataFrame) -> DataFrame:
    """Replace the sketches with approximate distinct counts of positions and stop locations.

    An unmerged sketch's estimate depends on row order. Unioning the sketch with itself removes that dependency.
    """
    return sketches_df.withColumns(
        {name: hll_sketch_estimate(hll_union(name, name)) for name in _SKETCHES}
    )


def frequent_positions(points_df: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Return the positions with a relative frequency of at least 1 / ``one_in_n``.

    ``estimate`` is a position's approximate count, and ``total`` is the number of rows that have a position.
    The sketch never underestimates, so there are no false negatives, but positions just below the threshold may appear.
    Per-task sketches are first merged into a fixed number of buckets, so no single task receives them all.
    """
    positions_df = points_df.filter(has_position()).select(
        concat_ws(" ", *COORDINATES).alias("position")
    )
    by_bucket = positions_df.withColumn(
        "bucket", spark_partition_id() % _MERGE_BUCKETS
    ).groupBy("bucket")
    sketch = expr(f"approx_top_k_accumulate(position, {_COUNTERS}) AS sketch")
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_COUNTERS}), {2 * one_in_n}) AS leaders"
    )
    summary_df = by_bucket.agg(count("*").alias("total"), sketch).agg(
        F.sum("total").alias("total"), top_k
    )
    frequent_df = summary_df.select("total", inline("leaders")).filter(
        col("count") * one_in_n >= col("total")
    )
    coordinates = (
        split("item", " ")[index].cast("double").alias(name)
        for index, name in enumerate(COORDINATES)
    )
    return frequent_df.select(*coordinates, col("count").alias("estimate"), "total")
