"""Exact summary statistics for groups of any size, computed from a distributed table of value counts.

The counts are range-partitioned, sorted and staged as runs of consecutive values. Per-run totals give each group's
mean and each run's offset in its group. A second pass computes deviations, mode and quantiles over all runs in parallel.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from wakeline.functions.descriptions import SUMMARY_FIELDS, describe_counts
from wakeline.functions.runs import ORDER_STATISTICS, describe_runs, split_into_runs
from wakeline.session import max_group_rows
from wakeline.sources.tables import stage_table
from wakeline.sources.workspace import cut_lineage

_VALUES_PER_SORT = 4_000_000
_DEVIATIONS = ("m2", "m3", "m4", "mad")


def describe_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    max_rows: int,
    trim: int = 0,
) -> DataFrame:
    """Return one row per group that has values, with a struct per measure matching the output of ``describe_points``.

    ``max_rows`` is an upper bound on the number of input rows.
    """
    return describe_large_counts(
        count_values(df, keys, measures), keys, measures, max_rows * len(measures), trim
    )


def count_values(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Count each non-null ``value`` as ``weight``, per group and ``measure`` (an index into ``measures``)."""
    exploded = posexplode(array(*measures)).alias("measure", "value")
    return merge_counts(
        df.select(*keys, lit(1).alias("weight"), exploded).dropna(subset="value"), keys
    )


def merge_counts(
    counts: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum the weights and compute ``extra_aggs`` per group, measure and value, dropping rows with zero net weight."""
    return (
        counts.groupBy(*keys, "measure", "value")
        .agg(F.sum("weight").alias("weight"), *extra_aggs)
        .filter("weight != 0")
    )


def describe_small_counts(
    counts: DataFrame, keys: Sequence[str], measures: Sequence[str], num_partitions: int
) -> DataFrame:
    """Like :func:`describe_large_groups`, for counts of groups that fit in one task. A value may have several rows.

    Adjacent counts of a group are packed into one run before the shuffle, to avoid repeating the keys on every row.
    """
    group_cols = [*keys, "measure"]
    runs = split_into_runs(
        counts.select(*group_cols, "value", "weight"),
        group_cols,
        max_group_rows(counts.sparkSession),
    )
    run_list = collect_list(struct("_values", "_weights")).alias("_runs")
    grouped = runs.repartition(num_partitions, *keys).groupBy(group_cols).agg(run_list)
    return _pivot_measures(grouped, keys, measures, describe_counts("_runs"))


def describe_large_counts(
    counts: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    max_values: int,
    trim: int = 0,
) -> DataFrame:
    """Like :func:`describe_large_groups`, for at most ``max_values`` rows of :func:`count_values` output."""
    group_cols = [*keys, "measure"]
    runs = _store_sorted_runs(counts, group_cols, max_values)
    running_window = Window.partitionBy(*group_cols).orderBy("_run")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start = F.sum("_weight").over(running_window) - col("_weight") - trim
    size = F.sum("_weight").over(full_window) - 2 * trim
    offsets = runs.select(
        *group_cols, "_run", "_sum", start.alias("_start"), size.alias("n")
    ).filter("n > 0")
    arrays = runs.select("_run", "_values", "_weights")
    if trim:
        trimmed_sum = describe_runs("_start", "n", lit(0.0))["m1"]
        offsets = cut_lineage(
            arrays.join(offsets, "_run")
            .withColumn("_sum", trimmed_sum)
            .select(offsets.columns)
        )
    runs_with_mean = arrays.join(
        offsets.withColumn("mean", F.sum("_sum").over(full_window) / col("n")), "_run"
    )
    partial_stats = runs_with_mean.select(
        *group_cols,
        "n",
        "mean",
        describe_runs("_start", "n", col("mean")).alias("_piece"),
    )
    return _pivot_measures(
        _merge_partial_stats(partial_stats, group_cols), keys, measures, _stats_struct()
    )


def _pivot_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], stats: Column
) -> DataFrame:
    columns = (
        expr(f"max(IF(measure = {index}, _own, NULL))").alias(name)
        for index, name in enumerate(measures)
    )
    return df.select(*keys, "measure", stats.alias("_own")).groupBy(*keys).agg(*columns)


def _store_sorted_runs(
    counts: DataFrame, group_cols: list[str], max_values: int
) -> DataFrame:
    """Sort the counts and stage them as runs, with ``_run`` IDs that increase in sort order."""
    spark = counts.sparkSession
    num_partitions = max(
        math.ceil(max_values / _VALUES_PER_SORT), spark.sparkContext.defaultParallelism
    )
    sorted_counts = counts.repartitionByRange(
        num_partitions, *group_cols, "value"
    ).sortWithinPartitions(*group_cols, "value")
    runs = split_into_runs(sorted_counts, group_cols, max_group_rows(spark))
    return stage_table(
        runs.withColumn("_run", monotonically_increasing_id()), "value-runs"
    )


def _merge_partial_stats(partial_stats: DataFrame, group_cols: list[str]) -> DataFrame:
    def quantile_sql(index: int, q: float) -> str:
        lower, upper = (f"max(_piece.{side}[{index}])" for side in ("below", "above"))
        return f"{lower} + ({upper} - {lower}) * ({q}D * (n - 1) % 1)"

    return partial_stats.groupBy(*group_cols, "n").agg(
        F.max("mean").alias("mean"),
        expr("min(struct(-_piece.mode_weight AS rarity, _piece.mode)).mode AS mode"),
        *(expr(f"sum(_piece.{name}) / n AS {name}") for name in _DEVIATIONS),
        *(
            expr(quantile_sql(index, q)).alias(name)
            for index, (name, q) in enumerate(ORDER_STATISTICS.items())
        ),
    )


def _stats_struct() -> Column:
    """Build the summary struct, correcting rounding errors that would give a constant group nonzero variance."""
    overrides = {
        "mean": "greatest(min, least(max, mean))",
        **{name: f"IF(min = max, 0, {name})" for name in _DEVIATIONS},
    }
    return expr(
        f"struct({', '.join(f'double({overrides.get(name, name)}) AS {name}' for name in SUMMARY_FIELDS)})"
    )
