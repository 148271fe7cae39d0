"""Split texts into short passages so that identical substrings always fall in passages with the same *anchor*.

A *window* is any substring of the minimum duplicate length. Its anchor is the minimum hash of its n-grams
(a minimizer: Schleimer, Wilkerson and Aiken, 2003), so it depends only on the window's bytes. Consecutive windows
usually share an anchor and are merged into one passage. Every window belongs to exactly one passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, first, length, lit

from wakeline.llm.arrays import (
    enumerate_runs,
    reduce_windows,
    slices_by_bytes,
    hash_windows,
)
from wakeline.llm.staging import Stage

# Long texts are hashed in blocks of windows. The low bits of an n-gram's hash are replaced by its offset in the block.
_BLOCK_WINDOWS = 2**16
_POSITION_MASK = np.uint64(2**24 - 1)

_SLICE_BYTES = 2**20
_PASSAGES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Anchoring:
    """Minimizer scheme in which each window of ``window_bytes`` bytes selects its anchor from ``grams`` n-grams."""

    window_bytes: int
    grams: int

    @classmethod
    def coarsest(cls, window_bytes: int) -> "Anchoring":
        """Use n-grams a third of a window long: short enough for few anchors, long enough to avoid chance matches."""
        return cls(window_bytes, 2 * window_bytes // 3 + 1)

    def finer(self) -> "Anchoring":
        """Return a scheme with longer n-grams, up to the full window, so fewer distinct passages share an anchor."""
        return Anchoring(self.window_bytes, max(self.grams // 12, 1))

    def runs(
        self, text: bytes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return (anchor, anchor occurrences, first window, window count) for each run of windows sharing an anchor."""
        data = np.frombuffer(text, np.uint8)
        num_windows = len(text) - self.window_bytes + 1
        anchors, starts = [], []
        for block_start in range(0, num_windows, _BLOCK_WINDOWS):
            block = data[
                block_start : block_start + _BLOCK_WINDOWS + self.window_bytes - 1
            ]
            hashes = hash_windows(block, self.window_bytes - self.grams + 1)
            indexed_hashes = hashes & ~_POSITION_MASK | np.arange(
                len(hashes), dtype=np.uint64
            )
            minimizers = reduce_windows(indexed_hashes, self.grams, np.minimum)
            run_starts = _find_run_starts(minimizers)
            anchors.append(hashes[minimizers[run_starts] & _POSITION_MASK])
            starts.append(run_starts + block_start)
        anchors = np.concatenate(anchors).view(np.int64)
        starts = np.concatenate([*starts, [num_windows]])
        bounds = np.concatenate([_find_run_starts(anchors), [len(anchors)]])
        begin, end = bounds[:-1], bounds[1:]
        return anchors[begin], end - begin, starts[begin], starts[end] - starts[begin]


def find_shared_passages(
    texts: DataFrame, anchoring: Anchoring, stage: Stage
) -> DataFrame:
    """Return passages with a repeated anchor, as ``key``, ``copies``, ``anchor``, ``start`` and ``bytes``.

    ``texts`` must have the columns ``key``, ``bytes`` (at least one window long) and ``copies`` (the number of texts
    the row represents). Counting shuffles only the anchors. Only anchors that occur once are joined back to their
    texts, so frequent anchors are aggregated away and cannot skew the join.
    """
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"
    runs = texts.mapInArrow(
        lambda batches: _iter_run_batches(batches, anchoring),
        f"{key_ddl}, anchor long, uses long, start long, windows long",
    )
    anchor_counts = runs.groupBy("anchor").agg(
        F.sum("uses").alias("uses"),
        *(first(name).alias(name) for name in ("key", "start", "windows")),
    )
    unique_runs = anchor_counts.filter("uses = 1").groupBy("key")
    unique_runs = stage(
        unique_runs.agg(
            collect_list("start").alias("unshared"), F.sum("windows").alias("windows")
        )
    )
    has_shared_anchor = (
        coalesce("windows", lit(0)) <= length("bytes") - anchoring.window_bytes
    )
    candidates = (
        texts.join(unique_runs, "key", "left")
        .filter(has_shared_anchor)
        .select("key", "bytes", "copies", "unshared")
    )
    return candidates.mapInArrow(
        lambda batches: _split_into_passages(batches, anchoring),
        f"{key_ddl}, copies long, anchor long, start long, bytes binary",
    )


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.concatenate([[True], values[1:] != values[:-1]]).nonzero()[0]


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slices_by_bytes(batch["bytes"], _SLICE_BYTES)
    )


def _compute_anchor_runs(
    texts: list[bytes], anchoring: Anchoring
) -> tuple[np.ndarray, ...]:
    """Return each run's text index, followed by the concatenated :meth:`Anchoring.runs` arrays of all texts."""
    runs = [anchoring.runs(text) for text in texts]
    return np.repeat(
        np.arange(len(runs)), [len(text_runs[0]) for text_runs in runs]
    ), *map(np.concatenate, zip(*runs))


def _iter_run_batches(
    batches: Iterator[pa.RecordBatch], anchoring: Anchoring
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        text_idx, anchor, occurrences, start, num_windows = _compute_anchor_runs(
            batch["bytes"].to_pylist(), anchoring
        )
        counts = occurrences * batch["copies"].to_numpy()[text_idx]
        yield pa.record_batch(
            dict(
                key=batch["key"].take(text_idx),
                anchor=anchor,
                uses=counts,
                start=start,
                windows=num_windows,
            )
        )


def _split_into_passages(
    batches: Iterator[pa.RecordBatch], anchoring: Anchoring
) -> Iterator[pa.RecordBatch]:
    """Split shared runs into passages of at most ``grams`` windows, since periodic text produces very long runs."""
    for batch in _slice_batches(batches):
        texts = batch["bytes"].to_pylist()
        text_idx, anchor, _, start, num_windows = _compute_anchor_runs(texts, anchoring)
        unshared_text_idx, _ = enumerate_runs(
            batch["unshared"].value_lengths().fill_null(0).to_numpy()
        )
        is_shared = ~np.isin(
            text_idx << 32 | start,
            unshared_text_idx << 32 | batch["unshared"].flatten().to_numpy(),
        )
        runs, chunks = enumerate_runs(is_shared * -(-num_windows // anchoring.grams))
        for offset in range(0, len(runs), _PASSAGES_PER_BATCH):
            run, chunk = (
                runs[offset : offset + _PASSAGES_PER_BATCH],
                chunks[offset : offset + _PASSAGES_PER_BATCH],
            )
            begin = start[run] + chunk * anchoring.grams
            end = (
                np.minimum(begin + anchoring.grams, start[run] + num_windows[run])
                + anchoring.window_bytes
                - 1
            )
            passages = [
                texts[i][low:high]
                for i, low, high in zip(
                    text_idx[run].tolist(), begin.tolist(), end.tolist()
                )
            ]
            passthrough_cols = {
                name: batch[name].take(text_idx[run]) for name in ("key", "copies")
            }
            yield pa.record_batch(
                passthrough_cols
                | dict(
                    anchor=anchor[run],
                    start=begin,
                    bytes=pa.array(passages, pa.binary()),
                )
            )
