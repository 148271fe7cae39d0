"""Find maximal repeats in short passages with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Sorted suffixes that share a prefix form a longest-common-prefix (LCP) interval, and these intervals nest as a tree. An
interval's prefix is right-maximal. If its suffixes are preceded by different bytes, the prefix is also left-maximal:
it is a maximal repeat, and the interval lists all its occurrences.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wakeline.llm.arrays import enumerate_runs, lengths_to_offsets

# Sentinel for the byte before the start of a passage. Treated as different from every byte and from itself.
_NO_BYTE = -1

_SUFFIXES_PER_BATCH = 2048


@dataclass(frozen=True)
class EnhancedSuffixArray:
    """Each suffix's passage, start offset, preceding byte and LCP length with the previous suffix, indexed by rank."""

    passage: np.ndarray
    start: np.ndarray
    byte_before: np.ndarray
    common: np.ndarray

    @classmethod
    def of(
        cls,
        content: np.ndarray,
        offsets: np.ndarray,
        is_duplicated: np.ndarray,
        min_length: int,
    ) -> "EnhancedSuffixArray":
        """Index suffixes of at least ``min_length`` bytes. Suffixes of ``is_duplicated`` passages are listed twice."""
        sizes = np.diff(offsets)
        passage, start = enumerate_runs(np.maximum(sizes - min_length + 1, 0))
        order, lcp = _sort_suffixes(content, offsets, passage, start)
        ranks, copy_index = enumerate_runs(1 + is_duplicated[passage[order]])
        passage = passage[order[ranks]]
        start = start[order[ranks]]
        byte_before = np.where(
            start > 0, content[offsets[passage] + start - 1].astype(np.int16), _NO_BYTE
        )
        return cls(
            passage,
            start,
            byte_before,
            np.where(copy_index > 0, sizes[passage] - start, lcp[ranks]),
        )

    def maximal_repeats(self, min_length: int) -> Iterator[tuple[int, int, int]]:
        """Yield ``(length, start rank, end rank)`` per maximal repeat of at least ``min_length`` bytes, in post-order."""
        left_changes = (self.byte_before != np.roll(self.byte_before, 1)) | (
            self.byte_before == _NO_BYTE
        )
        in_interval = self.common >= min_length
        # Skip subtrees whose suffixes all have the same preceding byte, as they contain no maximal repeat.
        bounds = np.append(np.flatnonzero(~in_interval), len(in_interval))
        left_diverse = np.unique(
            np.searchsorted(bounds, np.flatnonzero(in_interval & left_changes))
        )
        for start, end in zip(
            bounds[left_diverse - 1].tolist(), bounds[left_diverse].tolist()
        ):
            yield from _scan_intervals(
                start,
                self.common[start + 1 : end].tolist(),
                left_changes[start + 1 : end].tolist(),
            )


def _scan_intervals(
    start_rank: int, lcp: list[int], left_changes: list[bool]
) -> Iterator[tuple[int, int, int]]:
    """Traverse one subtree bottom-up with a stack of open LCP intervals, yielding those whose preceding bytes differ."""
    stack, last_change = [(0, start_rank)], start_rank
    for rank, (length, is_change) in enumerate(
        zip([*lcp, 0], [*left_changes, False]), start_rank + 1
    ):
        left_bound = rank - 1
        while length < stack[-1][0]:
            closed_length, left_bound = stack.pop()
            if last_change > left_bound:
                yield closed_length, left_bound, rank
        if length > stack[-1][0]:
            stack.append((length, left_bound))
        if is_change:
            last_change = rank


def _sort_suffixes(
    content: np.ndarray, offsets: np.ndarray, passage: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicographic order of the suffixes and the LCP array (each suffix against its predecessor).

    Suffixes are zero-padded to a fixed width. If padding makes two equal, the shorter one sorts first.
    """
    sizes = np.diff(offsets)
    width = 8 * (int(sizes.max()) // 8 + 1)
    padded = np.zeros((len(sizes), 2 * width), np.uint8)
    padded[np.arange(2 * width) < sizes[:, None]] = content
    suffixes = sliding_window_view(padded, width, axis=1)
    lengths = (sizes[passage] - start).astype(np.min_scalar_type(width))
    order = np.argsort(lengths, kind="stable")
    order = order[
        np.argsort(
            suffixes[passage[order], start[order]].view(f"S{width}").ravel(),
            kind="stable",
        )
    ]

    lcp = np.zeros(len(order), np.int64)
    for batch_start in range(0, len(order) - 1, _SUFFIXES_PER_BATCH):
        batch = order[batch_start : batch_start + _SUFFIXES_PER_BATCH + 1]
        batch_suffixes = suffixes[passage[batch], start[batch]]
        mismatches = batch_suffixes[1:] != batch_suffixes[:-1]
        mismatches[:, -1] = True
        max_lcp = np.minimum(lengths[batch[1:]], lengths[batch[:-1]])
        lcp[batch_start + 1 : batch_start + len(batch)] = np.minimum(
            mismatches.argmax(axis=1), max_lcp
        )
    return order, lcp
