"""Segmentation lattices that represent every split of a word into vocabulary pieces, vectorised over many words.

Each word is prefixed with a space to match word-initial pieces. The nodes of its lattice are the byte boundaries,
and every occurrence of a piece is an edge.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.llm.arrays import byte_lengths, flatten_binary_array

# Number of nodes processed per block, taken from many short words or from a slice of one long word.
_BLOCK_NODES = 2**15

# Sentinel id in an edge table where no piece matches. As an index, it selects the -inf appended to the scores.
_NO_PIECE = -1


class PieceTrie:
    """A byte-level trie that matches vocabulary pieces from many start positions at once, one byte per step."""

    def __init__(self, pieces: Sequence[bytes]):
        transitions: dict[int, int] = {}
        terminal_states = []
        for piece in pieces:
            state = 0
            for byte in piece:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            terminal_states.append(state)
        self.longest = max(map(len, pieces))
        self._steps = pd.Index(list(transitions), dtype=np.int64)
        self._piece_at = np.full(len(transitions) + 1, _NO_PIECE)
        self._piece_at[terminal_states] = np.arange(len(pieces))

    def edges(self, word_bytes: np.ndarray) -> np.ndarray:
        """Match bytes indexed by ``[position, word]`` and return piece ids by ``[length - 1, end position, word]``."""
        flat_bytes = word_bytes.ravel()
        num_words = word_bytes.shape[1]
        positions = np.arange(len(flat_bytes))
        states = np.zeros(len(flat_bytes), np.int64)
        layers = []
        while len(positions):
            states = self._steps.get_indexer(states << 8 | flat_bytes[positions]) + 1
            layers.append(np.full(len(flat_bytes), _NO_PIECE, np.int32))
            layers[-1][positions] = self._piece_at[states]
            is_active = (states > 0) & (positions + num_words < len(flat_bytes))
            positions = positions[is_active] + num_words
            states = states[is_active]
        return np.stack(layers).reshape(-1, *word_bytes.shape)


@dataclass(frozen=True)
class Lattice:
    """Lattices for a batch of equal-length words, with bytes indexed by ``[position, word]``."""

    spelled: np.ndarray
    trie: PieceTrie
    scores: np.ndarray

    @classmethod
    def of_words(
        cls, words: pa.Array, trie: PieceTrie, scores: np.ndarray
    ) -> Iterator[tuple[np.ndarray, "Lattice"]]:
        """Yield ``(word indices, lattice)`` batches covering all words. Every single byte must be a piece."""
        flat_bytes, offsets = flatten_binary_array(
            pc.binary_join_element_wise(b" ", words, b"")
        )
        lengths = byte_lengths(words) + 1
        scores = np.append(scores, -np.inf)
        for length, word_indices in pd.Series(lengths).groupby(lengths).indices.items():
            batch_size = max(_BLOCK_NODES // length, 1)
            for batch in np.split(
                word_indices, range(batch_size, len(word_indices), batch_size)
            ):
                yield batch, cls(
                    flat_bytes[offsets[batch] + np.arange(length)[:, None]],
                    trie,
                    scores,
                )

    def forward(self) -> np.ndarray:
        """Return the log of the total probability of all paths from the start to each node, by ``[node, word]``."""
        log_alpha = np.zeros((len(self.spelled) + 1, self.spelled.shape[1]))
        for node, piece_ids in self._edges_into_nodes():
            path_scores = (
                log_alpha[node - len(piece_ids) : node][::-1] + self.scores[piece_ids]
            )
            max_scores = path_scores.max(axis=0)
            log_alpha[node] = max_scores + np.log(
                np.exp(path_scores - max_scores).sum(axis=0)
            )
        return log_alpha

    def expected_uses(self, weights: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece over all segmentations, counting each word ``weights`` times."""
        log_alpha = self.forward()
        counts = np.zeros(len(self.scores))
        node_flow = np.zeros_like(log_alpha)
        node_flow[-1] = weights
        for node, piece_ids in self._edges_into_nodes(backwards=True):
            sources = slice(node - len(piece_ids), node)
            edge_flow = node_flow[node] * np.exp(
                log_alpha[sources][::-1] + self.scores[piece_ids] - log_alpha[node]
            )
            node_flow[sources] += edge_flow[::-1]
            np.add.at(counts, piece_ids.ravel(), edge_flow.ravel())
        return counts[:-1]

    def _edges_into_nodes(
        self, backwards: bool = False
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each node after the first, with the ids of the pieces ending there by ``[length - 1, word]``."""
        direction = -1 if backwards else 1
        for block_start in range(0, len(self.spelled), _BLOCK_NODES)[::direction]:
            overlap = min(block_start, self.trie.longest)
            edges = self.trie.edges(
                self.spelled[block_start - overlap : block_start + _BLOCK_NODES]
            )
            for position in range(overlap, edges.shape[1])[::direction]:
                node = block_start - overlap + position + 1
                yield node, edges[:node, position]
