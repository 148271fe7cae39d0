"""Apply BPE merges to pre-tokenized pieces, using a segment tree over each piece's byte positions.

Each leaf stores ``rank * width + position`` for the token pair starting at that position, and each internal node stores
the minimum of its children, so the root identifies the leftmost pair with the lowest rank. A merge updates three leaves
in O(log n) each: the two for the pair and the one for the preceding token. A token's id is its rank.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd

from wakeline.llm.arrays import enumerate_runs

# Sentinel for a position with no token, and for the rank of a pair that cannot be merged.
NO_MERGE = 2**24 - 1

# Maximum piece width in bytes for the vectorized merge, and the number of leaves per vectorized block.
_SHORT_PIECE_LIMIT = 256
_BLOCK_LEAVES = 2**16


class BytePairMerger:
    """Applies BPE merges. The vocabulary must contain all 256 single-byte tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pair_ranks = {
            ranks[token[:split]] << 24 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(self._pair_ranks), dtype=np.int64)
        self._ranks = np.array([*self._pair_ranks.values(), NO_MERGE])

    def merge(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge the given pieces and return the id of the token starting at each byte of ``data``, or ``NO_MERGE``."""
        tokens = np.full(len(data), NO_MERGE)
        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths).tolist():
            pieces = np.flatnonzero(widths == width)
            block_size = _BLOCK_LEAVES // width if width <= _SHORT_PIECE_LIMIT else 1
            for block in np.split(pieces, range(block_size, len(pieces), block_size)):
                piece_idx, position = enumerate_runs(lengths[block])
                byte_offsets = starts[block][piece_idx] + position
                ids = np.full((len(block), width), NO_MERGE)
                ids[piece_idx, position] = self._byte_ids[data[byte_offsets]]
                merged = (
                    self._merge_side_by_side(ids)
                    if width <= _SHORT_PIECE_LIMIT
                    else self._merge_alone(ids[0].tolist())
                )
                tokens[byte_offsets] = merged[piece_idx * width + position]
        return tokens

    def _merge_alone(self, ids: list[int]) -> np.ndarray:
        """Merge a single piece. ``ids`` must be padded with at least one ``NO_MERGE``, the sentinel for both ends."""
        width = len(ids)
        next_idx = [*range(1, width), 0]
        prev_idx = [width - 1, *range(width - 1)]

        def compute_leaf(position: int) -> int:
            return (
                self._pair_ranks.get(
                    ids[position] << 24 | ids[next_idx[position]], NO_MERGE
                )
                * width
                + position
            )

        tree = [0] * width + [compute_leaf(position) for position in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < NO_MERGE * width:
            rank, left = divmod(tree[1], width)
            right = next_idx[left]
            ids[left], ids[right] = rank, NO_MERGE
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[right]] = left
            for position in (prev_idx[left], left, right):
                node = width + position
                min_value = compute_leaf(position)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
        return np.array(ids)

    def _merge_side_by_side(self, padded_ids: np.ndarray) -> np.ndarray:
        """Vectorized :meth:`_merge_alone` for equal-width pieces. Each step applies one merge per unfinished tree."""
        num_pieces, width = padded_ids.shape
        ids = padded_ids.ravel()
        indices = np.arange(num_pieces * width).reshape(num_pieces, width)
        next_idx = np.roll(indices, -1, axis=1).ravel()
        prev_idx = np.roll(indices, 1, axis=1).ravel()

        def compute_leaves(idx: np.ndarray) -> np.ndarray:
            pair_idx = self._pairs.get_indexer(ids[idx] << 24 | ids[next_idx[idx]])
            return self._ranks[pair_idx] * width + (idx & width - 1)

        levels = [compute_leaves(indices.ravel()).reshape(num_pieces, width)]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        trees = np.hstack([levels[0], *levels]).ravel()
        tree_offsets = np.arange(num_pieces) * 2 * width
        while len(
            tree_offsets := tree_offsets[trees[tree_offsets + 1] < NO_MERGE * width]
        ):
            rank, position = np.divmod(trees[tree_offsets + 1], width)
            left = (tree_offsets >> 1) + position
            right = next_idx[left]
            ids[left], ids[right] = rank, NO_MERGE
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[right]] = left
            for idx in (prev_idx[left], left, right):
                node = width + (idx & width - 1)
                min_value = compute_leaves(idx)
                for _ in levels:
                    node_offset = tree_offsets + node
                    trees[node_offset] = min_value
                    node = node >> 1
                    min_value = np.minimum(min_value, trees[node_offset ^ 1])
        return ids
