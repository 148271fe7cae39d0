"""Small Arrow and NumPy helpers for the work inside a task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from wakeline.functions.batched import batched_function

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def slices_by_bytes(values: pa.Array, limit: int) -> Iterator[slice]:
    """Consecutive slices of an array of bytes, each holding at most ``limit`` bytes or else a single value."""
    ends = lengths_to_offsets(byte_lengths(values))
    start = 0
    while start < len(values):
        stop = max(
            start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], result: str, limit: int = 2**22
) -> Callable[..., Column]:
    """A column function of texts, given as bytes, that hands ``compute`` about ``limit`` bytes at a time."""

    def in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[part]) for part in slices_by_bytes(texts, limit)]
        )

    return batched_function(in_slices, result)


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy().astype(np.int64)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary array, end to end, and the offsets at which its values begin and end."""
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`flat_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive runs, the number of its run and its place in the run."""
    runs = np.repeat(np.arange(len(lengths)), lengths)
    return runs, np.arange(len(runs)) - lengths_to_offsets(lengths)[runs]


def reduce_windows(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce every window of ``width`` values by combining two shorter windows, which may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every window of ``width`` unsigned numbers."""
    return _mix_bits(
        reduce_windows(
            values.astype(np.uint64), width, lambda left, right: _mix_bits(left) + right
        )
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    mixed = ~values
    mixed *= _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(29)
    return mixed
