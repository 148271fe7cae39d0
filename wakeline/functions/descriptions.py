"""Compute summary statistics from each track's collected points, vectorized over Arrow batches of tracks.

Sorting a measure once yields its mode, quantiles, min, max and deviations from the mean, which a single-pass
aggregate cannot provide. Spark's ``mode`` and ``percentile`` would each build a hash map per measure and track instead.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.types import DoubleType, StructField, StructType

from wakeline.functions.batched import batched_function

QUANTILES = {
    "p01": 0.01,
    "p05": 0.05,
    "p25": 0.25,
    "median": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p99": 0.99,
}

# ``n`` is the value count, ``m2`` to ``m4`` are the central moments and ``mad`` is the mean absolute deviation.
SUMMARY_FIELDS = (
    "n",
    "min",
    "max",
    "mean",
    "mode",
    "m2",
    "m3",
    "m4",
    "mad",
    *QUANTILES,
)
POSITION_FIELDS = ("modal_x", "modal_y", "modal_count", "distinct_stops")

# Bound memory use: the batch size limits tracks, not points, and a summary allocates about a dozen per-point arrays.
_POINTS_PER_SLICE = 50_000


def describe_points(
    column: str, measures: Sequence[str], places: bool = False, trim: int = 0
) -> Column:
    """Summarize a column that holds each track's points as a non-empty array of structs of finite or null doubles.

    The result has a ``SUMMARY_FIELDS`` struct per measure, excluding its ``trim`` lowest and highest values.
    Setting ``places`` adds a ``places`` struct of ``POSITION_FIELDS``. Each struct is null if it has no input values.
    """

    def describe_slice(tracks: pa.Array) -> pa.Array:
        lengths = tracks.value_lengths().to_numpy()
        points = tracks.flatten()
        values = {
            field.name: points.field(field.name).to_numpy(zero_copy_only=False)
            for field in points.type
        }
        summaries = {
            name: _describe_measure(_sort_and_trim_tracks(values[name], lengths, trim))
            for name in measures
        }
        if places:
            summaries["places"] = _describe_positions(
                values["x"], values["y"], values["speed"], lengths
            )
        return pa.StructArray.from_arrays(summaries.values(), list(summaries))

    def describe_batch(tracks: pa.Array) -> pa.Array:
        return _describe_in_slices(
            describe_slice, tracks, tracks.value_lengths().to_numpy()
        )

    fields = [_make_struct_field(measure, SUMMARY_FIELDS) for measure in measures]
    if places:
        fields.append(_make_struct_field("places", POSITION_FIELDS))
    return batched_function(describe_batch, StructType(fields))(column)


def describe_counts(column: str) -> Column:
    """Compute ``SUMMARY_FIELDS`` from a column that holds each group's runs of ``_values`` and ``_weights``.

    A value may occur in several runs, but its total weight must be non-negative. Groups with no values left yield null.
    """

    def flatten_runs(groups: pa.Array) -> tuple[np.ndarray, ...]:
        runs = groups.flatten()
        group_ids = np.repeat(np.arange(len(groups)), groups.value_lengths())
        values = runs.field("_values")
        weights = runs.field("_weights")
        return (
            np.repeat(group_ids, values.value_lengths()),
            values.flatten().to_numpy(),
            weights.flatten().to_numpy(),
        )

    def describe_slice(groups: pa.Array) -> pa.Array:
        group_ids, values, weights = sum_weights_by_value(*flatten_runs(groups))
        sizes = np.bincount(group_ids, weights, len(groups)).astype(np.int64)
        nonzero_sizes = sizes[sizes > 0]
        return _describe_measure(
            _SortedTracks(
                np.repeat(values, weights),
                _start_offsets(nonzero_sizes),
                nonzero_sizes,
                sizes > 0,
            )
        )

    def describe_batch(groups: pa.Array) -> pa.Array:
        group_ids, _, weights = flatten_runs(groups)
        return _describe_in_slices(
            describe_slice, groups, np.bincount(group_ids, np.abs(weights), len(groups))
        )

    return batched_function(
        describe_batch, _make_struct_field(column, SUMMARY_FIELDS).dataType
    )(column)


def sum_weights_by_value(
    group_ids: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sum weights by (group ID, value) pair, in sorted order, dropping pairs whose total is zero."""
    order = np.lexsort((values, group_ids))
    group_ids = group_ids[order]
    values = values[order]
    is_start = np.ones(len(order), dtype=bool)
    is_start[1:] = (group_ids[1:] != group_ids[:-1]) | (values[1:] != values[:-1])
    starts = np.flatnonzero(is_start)
    sums = np.add.reduceat(weights[order], starts)
    return group_ids[starts[sums != 0]], values[starts[sums != 0]], sums[sums != 0]


def _describe_in_slices(
    describe_slice: Callable[[pa.Array], pa.Array], tracks: pa.Array, sizes: np.ndarray
) -> pa.Array:
    """Summarize slices of whole tracks, each limited to ``_POINTS_PER_SLICE`` points plus one track."""
    boundaries = np.flatnonzero(np.diff(_start_offsets(sizes) // _POINTS_PER_SLICE)) + 1
    return pa.concat_arrays(
        [
            describe_slice(tracks[start:end])
            for start, end in pairwise([0, *boundaries, len(tracks)])
        ]
    )


def _make_struct_field(name: str, field_names: Sequence[str]) -> StructField:
    return StructField(
        name,
        StructType(
            [StructField(field_name, DoubleType()) for field_name in field_names]
        ),
    )


class _SortedTracks(NamedTuple):
    """The sorted ``values`` of each non-empty track, concatenated. ``filled`` is the non-empty mask over all tracks."""

    values: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    filled: np.ndarray

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset of each run of equal values, and the number of runs per track."""
        is_start = np.ones(len(self.values), dtype=bool)
        is_start[1:] = self.values[1:] != self.values[:-1]
        is_start[self.starts] = True
        return np.flatnonzero(is_start), np.add.reduceat(is_start, self.starts)

    def modes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each track's mode and its count, breaking ties by smallest value."""
        run_starts, run_counts = self.runs()
        run_lengths = np.diff(run_starts, append=len(self.values))
        first_runs = _start_offsets(run_counts)
        max_lengths = np.maximum.reduceat(run_lengths, first_runs)
        longest_runs = np.flatnonzero(run_lengths == np.repeat(max_lengths, run_counts))
        return (
            self.values[
                run_starts[longest_runs[np.searchsorted(longest_runs, first_runs)]]
            ],
            max_lengths,
        )

    def quantiles(self, share: float) -> np.ndarray:
        """Return each track's quantile at ``share``, using linear interpolation."""
        fraction, rank = np.modf(share * (self.sizes - 1))
        lower_idx = self.starts + rank.astype(np.int64)
        return (
            self.values[lower_idx]
            + (self.values[lower_idx + (fraction > 0)] - self.values[lower_idx])
            * fraction
        )

    def means(self, terms: np.ndarray) -> np.ndarray:
        """Return the per-track mean of ``terms``, which must be aligned with ``values``."""
        return np.add.reduceat(terms, self.starts) / self.sizes

    def as_structs(self, fields: dict[str, np.ndarray]) -> pa.Array:
        """Build one struct per track, with null for empty tracks."""
        structs = pa.StructArray.from_arrays(
            [field.astype(np.float64) for field in fields.values()], list(fields)
        )
        return structs.take(pa.array(np.cumsum(self.filled) - 1, mask=~self.filled))


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _sort_and_trim_tracks(
    values: np.ndarray, lengths: np.ndarray, trim: int = 0
) -> _SortedTracks:
    """Sort and trim each of the tracks concatenated in ``values``, dropping NaNs, which sort last."""
    starts = _start_offsets(lengths)
    sizes = np.add.reduceat(~np.isnan(values), starts) - 2 * trim
    has_values = sizes > 0
    spans = np.column_stack([starts, starts + lengths, sizes])[has_values].tolist()
    sorted_tracks = [
        np.sort(values[start:end])[trim : trim + size] for start, end, size in spans
    ]
    return _SortedTracks(
        np.concatenate([values[:0], *sorted_tracks]),
        _start_offsets(sizes[has_values]),
        sizes[has_values],
        has_values,
    )


def _describe_measure(tracks: _SortedTracks) -> pa.Array:
    # Centre on the middle value to preserve precision for coordinates in the millions and keep constant tracks exact.
    centre = tracks.values[tracks.starts + tracks.sizes // 2]
    deviations = tracks.values - np.repeat(centre, tracks.sizes)
    mean_offset = tracks.means(deviations)
    deviations -= np.repeat(mean_offset, tracks.sizes)
    squares = deviations * deviations
    return tracks.as_structs(
        {
            "n": tracks.sizes,
            "min": tracks.quantiles(0.0),
            "max": tracks.quantiles(1.0),
            "mean": centre + mean_offset,
            "mode": tracks.modes()[0],
            "m2": tracks.means(squares),
            "m3": tracks.means(squares * deviations),
            "m4": tracks.means(squares * squares),
            "mad": tracks.means(np.abs(deviations)),
            **{name: tracks.quantiles(share) for name, share in QUANTILES.items()},
        }
    )


def _describe_positions(
    x: np.ndarray, y: np.ndarray, speed: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    # Complex numbers sort by x and then y, which matches the tie-breaking order for positions.
    positions = x + 1j * y
    visits = _sort_and_trim_tracks(positions, lengths)
    stops = _sort_and_trim_tracks(np.where(speed == 0, positions, np.nan), lengths)
    modal_position, modal_count = visits.modes()
    distinct_stops = np.zeros(len(lengths))
    distinct_stops[stops.filled] = stops.runs()[1]
    fields = (
        modal_position.real,
        modal_position.imag,
        modal_count,
        distinct_stops[visits.filled],
    )
    return visits.as_structs(dict(zip(POSITION_FIELDS, fields)))
