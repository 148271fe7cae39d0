"""Compute any number of exact per-track statistics in a single aggregation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct

from wakeline.functions.descriptions import POSITION_FIELDS, QUANTILES, describe_points
from wakeline.operators.distributions import (
    merge_counts,
    describe_small_counts,
    describe_large_groups,
    describe_large_counts,
)
from wakeline.operators.lookup import Lookup
from wakeline.operators.places import place_profile
from wakeline.operators.tracks import Tracks, task_count
from wakeline.session import max_group_rows
from wakeline.sources.workspace import cut_lineage

# SQL template per statistic, where {d} is a measure's summary struct. Standard deviation, skewness and excess kurtosis
# are bias-corrected sample estimates: null with too few values, and 0 if all values are equal.
_FORMULAS = {
    **{
        name: f"{{d}}.{name}"
        for name in ("mode", "max", "min", "mean", "mad", *QUANTILES)
    },
    **{
        f"{name}_mode": f"try_divide({{d}}.{name}, {{d}}.mode)"
        for name in ("max", "min", "mean", "median")
    },
    "points": "bigint(coalesce({d}.n, 0))",
    "ptp": "{d}.max - {d}.min",
    "iqr": "{d}.p75 - {d}.p25",
    "std": "sqrt(try_divide({d}.m2 * {d}.n, {d}.n - 1))",
    "skew": """CASE WHEN {d}.n < 3 THEN NULL WHEN {d}.m2 = 0 THEN 0
               ELSE {d}.m3 / {d}.m2 / sqrt({d}.m2) * sqrt({d}.n * ({d}.n - 1)) / ({d}.n - 2) END""",
    "kurt": """CASE WHEN {d}.n < 4 THEN NULL WHEN {d}.m2 = 0 THEN 0
               ELSE (({d}.n + 1) * ({d}.m4 / {d}.m2 / {d}.m2 - 3) + 6) * ({d}.n - 1) / ({d}.n - 2) / ({d}.n - 3) END""",
}


class Statistic(NamedTuple):
    """A statistic of one measure, such as the median of ``speed``. ``missing`` is the fill value for null results."""

    measure: str
    kind: str
    missing: float | None = None

    @property
    def name(self) -> str:
        """The output column name."""
        return f"{self.measure}_{self.kind}"

    @property
    def sql(self) -> str:
        """The SQL expression that computes the statistic from the measure's summary struct."""
        formula = _FORMULAS[self.kind].format(d=self.measure)
        return f"{formula if self.missing is None else f'coalesce({formula}, {self.missing}D)'} AS {self.name}"


def statistics(
    measures: Sequence[str], kinds: Sequence[str], mode_fill_value: float | None = None
) -> list[Statistic]:
    """Return a ``Statistic`` for every combination of measure and kind, grouped by measure."""
    fill_values = {"mode": mode_fill_value}
    return [
        Statistic(measure, kind, fill_values.get(kind))
        for measure in measures
        for kind in kinds
    ]


def summarise(
    tracks: Tracks,
    stats: Sequence[Statistic],
    aggregates: Sequence[Column] = (),
    places: bool = False,
    trim: int = 0,
) -> DataFrame:
    """Return one row per track with its keys, the requested ``stats`` and any additional aliased ``aggregates``.

    Statistics exclude nulls and the ``trim`` lowest and highest values of each measure. Values must be finite.
    ``places`` adds the modal position with its count, and the number of distinct stop locations.
    Short tracks reuse the partitioning of a preceding window step, avoiding an extra shuffle.
    """
    measures = list(dict.fromkeys(stat.measure for stat in stats))
    summary_df = _describe_short(tracks, measures, aggregates, places, trim)
    if tracks.long:
        # Truncate the lineage, or the caller's wide projections would be replanned for each of these small stages.
        summary_df = summary_df.unionByName(
            cut_lineage(_describe_long(tracks, measures, aggregates, places, trim))
        )
    extra_cols = [
        name for name in summary_df.columns if name not in (*tracks.keys, *measures)
    ]
    return summary_df.selectExpr(
        *tracks.keys, *(stat.sql for stat in stats), *extra_cols
    )


def summarise_counts(
    counts_df: DataFrame,
    sizes_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    stats: Sequence[Statistic],
) -> DataFrame:
    """Add the requested ``stats`` to ``sizes_df``, a materialised table of tracks and their ``point_count``.

    The statistics match :func:`summarise`, but are computed from any number of partial ``count_values`` per track.
    """
    keys = list(keys)
    long_sizes_df = sizes_df.filter(
        col("point_count") > max_group_rows(sizes_df.sparkSession)
    )
    long_track_count, long_row_count = long_sizes_df.agg(
        count("*"), F.sum("point_count")
    ).first()
    lookup = Lookup(long_sizes_df.select(keys), keys, long_track_count)
    short_df = (
        lookup.join_onto(counts_df, "left_anti") if long_track_count else counts_df
    )
    short_row_count = (sizes_df.agg(F.sum("point_count")).first()[0] or 0) - (
        long_row_count or 0
    )
    summary_df = describe_small_counts(
        short_df, keys, measures, task_count(sizes_df.sparkSession, short_row_count)
    )
    if long_track_count:
        long_df = merge_counts(lookup.join_onto(counts_df, "left_semi"), keys)
        summary_df = summary_df.unionByName(
            describe_large_counts(
                long_df, keys, measures, long_row_count * len(measures)
            )
        )
    return sizes_df.join(summary_df, keys, "left").selectExpr(
        *sizes_df.columns, *(stat.sql for stat in stats)
    )


def _describe_short(
    tracks: Tracks,
    measures: list[str],
    aggregates: Sequence[Column],
    places: bool,
    trim: int,
) -> DataFrame:
    """Summarise each short track by collecting its values into an array; ``Tracks`` ensures they fit in memory."""
    point_cols = dict.fromkeys([*measures, *(("x", "y", "speed") if places else ())])
    # Build the struct first: inside the aggregate it would be built by interpreted code, with an object per value.
    points_df = tracks.dealt_short().withColumn("_point", struct(*point_cols))
    grouped_df = points_df.groupBy(*tracks.keys).agg(
        collect_list("_point").alias("_points"), *aggregates
    )
    summary_df = grouped_df.withColumn(
        "_points", describe_points("_points", measures, places, trim)
    )
    summary_df = summary_df.select("*", "_points.*").drop("_points")
    if not places:
        return summary_df
    return (
        summary_df.select("*", "places.*")
        .drop("places")
        .fillna(0, ["modal_count", "distinct_stops"])
    )


def _describe_long(
    tracks: Tracks,
    measures: list[str],
    aggregates: Sequence[Column],
    places: bool,
    trim: int,
) -> DataFrame:
    keys = list(tracks.keys)
    long_df = tracks.long.rows
    summary_df = (
        long_df.groupBy(keys).agg(*aggregates)
        if aggregates
        else tracks.long.sizes.table.select(keys)
    )
    if places:
        summary_df = summary_df.join(
            place_profile(long_df, keys).select(*keys, *POSITION_FIELDS), keys, "left"
        )
    return summary_df.join(
        describe_large_groups(long_df, keys, measures, tracks.long.row_count, trim),
        keys,
        "left",
    )
