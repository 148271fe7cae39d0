"""Bottom-k sketches of shingle sets, and near-duplicate detection within a bounded-size tile of documents."""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from wakeline.llm.arrays import enumerate_runs, lengths_to_offsets, hash_windows

# Bitmap bits allocated per shingle, based on the tile's mean shingle count.
_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch settings for near-duplicate detection."""

    shingle_words: int = 5
    # Minimum Jaccard similarity of two shingle sets, as an integer percentage so that the comparison is exact.
    percent: int = 80
    sketch_size: int = 64
    # Maximum false negative probability of the sketch filter for a pair exactly at the threshold.
    miss_chance: float = 1e-7

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.sketch_size < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Shingles and sketches cannot be empty, and the similarity must be from 1 to 100 percent"
            )

    @cached_property
    def least_shared(self) -> int:
        """Minimum number of hashes in the union's sketch that both sets must share to reach exact verification."""
        size = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            math.comb(size, k) * threshold**k * (1 - threshold) ** (size - k)
            for k in range(size)
        )
        return max(sum(cdf <= self.miss_chance for cdf in accumulate(pmf)), 1)

    def shingles(self, text: bytes) -> Iterator[tuple[bytes, ...]]:
        """Return the word shingles of the ASCII-lowercased text. A text with too few words is a single shingle."""
        words = text.lower().split()
        return zip(
            *(words[offset:] for offset in range(min(self.shingle_words, len(words))))
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes, computed with a single hash function."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        values = np.sort(
            hash_windows(word_hashes, min(self.shingle_words, len(words))).view(
                np.int64
            )
        )
        return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])

    def hash_lists(self, texts: pa.Array) -> pa.ListArray:
        """Return the full list of :meth:`hashes` for each text."""
        return pa.array(
            [self.hashes(text) for text in texts.to_pylist()], pa.list_(pa.int64())
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's distinct shingle count and its ``sketch_size`` smallest hashes."""
        hash_sets = [self.hashes(text) for text in texts.to_pylist()]
        sketches = pa.array(
            [values[: self.sketch_size] for values in hash_sets], pa.list_(pa.int64())
        )
        return pa.StructArray.from_arrays(
            [pa.array(map(len, hash_sets), pa.int64()), sketches],
            ["n_shingles", "sketch"],
        )


def find_tile_components(tile: pa.Table, config: SimilarityConfig) -> np.ndarray:
    """Map each row to the first row of its connected component, where edges are equal ``label`` or verified matches.

    Each ``is_probe`` row is compared with the target rows in the posting lists of its ``listed`` hashes. Rows already
    in the same component are skipped, so a cluster of near-duplicates costs about one comparison per row. Pairs ruled
    out by the size or bitmap filter are also skipped.
    """
    _, first_rows, labels = np.unique(
        tile["label"].to_numpy(), return_index=True, return_inverse=True
    )
    component = first_rows[labels]
    sizes = tile["n_shingles"].to_numpy()
    is_target = tile["is_target"].to_numpy()
    has_probed = np.zeros(len(tile), bool)
    index_keys = tile["listed"].to_pylist()
    inverted_index = _build_inverted_index(
        index_keys, np.flatnonzero(is_target).tolist()
    )
    sketches = _Sketches(tile["sketch"].combine_chunks(), config)
    shingle_sets = _ShingleSets(tile["text"], config)
    bitmaps = _ParityBitmaps(tile["text"], sizes, config)
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()).tolist():
        overlaps = np.zeros(len(tile), bool)
        for key in inverted_index.keys() & index_keys[probe]:
            overlaps[inverted_index[key]] = True
        candidates = np.flatnonzero(
            overlaps
            & (component != component[probe])
            & ~(has_probed & is_target[probe])
        )
        smaller = np.minimum(sizes[candidates], sizes[probe])
        larger = np.maximum(sizes[candidates], sizes[probe])
        candidates = candidates[100 * smaller >= config.percent * larger]
        has_probed[probe] = True
        for predicate in (bitmaps.may_link, sketches.may_link, shingle_sets.are_linked):
            candidates = (
                candidates[predicate(probe, candidates)]
                if len(candidates)
                else candidates
            )
        if len(candidates):
            matched_components = component[np.append(candidates, probe)]
            component[np.isin(component, matched_components)] = matched_components.min()
    return component


def _build_inverted_index(
    index_keys: list[list[int]], rows: list[int]
) -> dict[int, np.ndarray]:
    postings = defaultdict(list)
    for row in rows:
        for key in index_keys[row]:
            postings[key].append(row)
    return {key: np.array(posting_list) for key, posting_list in postings.items()}


class _ParityBitmaps:
    """Lazily built bitmaps for a tile's shingle sets. Each bit is the parity of the number of shingles hashed to it.

    Each bit that differs between two bitmaps implies a shingle in the symmetric difference, so the filter has no false
    negatives (Sandes, Teodoro and Melo, 2020). It separates templated texts that a small sketch cannot distinguish.
    """

    def __init__(
        self, texts: pa.ChunkedArray, sizes: np.ndarray, config: SimilarityConfig
    ):
        self._texts = texts
        self._sizes = sizes
        self._similarity = config
        self._bitmaps = np.zeros(
            (len(sizes), math.ceil(_BITS_PER_SHINGLE * sizes.mean() / 64)), np.uint64
        )
        self._is_built = np.zeros(len(sizes), bool)

    def may_link(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        rows = np.append(candidates, probe)
        num_bits = 64 * self._bitmaps.shape[1]
        percent = self._similarity.percent
        for row in rows[~self._is_built[rows]].tolist():
            counts = np.bincount(
                self._similarity.hashes(self._texts[row].as_py()) % num_bits,
                minlength=num_bits,
            )
            self._bitmaps[row], self._is_built[row] = (
                np.packbits(counts & 1).view(np.uint64),
                True,
            )
        hamming_dist = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[probe]
        ).sum(axis=1, dtype=np.int64)
        return (100 + percent) * hamming_dist <= (100 - percent) * (
            self._sizes[candidates] + self._sizes[probe]
        )


class _Sketches:
    """A tile's sketches as a dictionary-encoded matrix. Short sketches are padded with code 0."""

    def __init__(self, sketches: pa.ListArray, config: SimilarityConfig):
        self._similarity = config
        self._lengths = sketches.value_lengths().to_numpy()
        values, codes = np.unique(sketches.flatten().to_numpy(), return_inverse=True)
        self._codes = np.zeros((len(sketches), config.sketch_size), np.intp)
        self._codes[enumerate_runs(self._lengths)] = codes + 1
        self._place_in_probe = np.zeros(len(values) + 1, np.int16)

    def may_link(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Check whether enough of the union's bottom-k hashes are shared. That fraction estimates the similarity."""
        size = self._similarity.sketch_size
        probe_codes = self._codes[probe, : self._lengths[probe]]
        self._place_in_probe[probe_codes] = np.arange(1, len(probe_codes) + 1)
        probe_ranks = self._place_in_probe[self._codes[candidates]]
        self._place_in_probe[probe_codes] = 0
        cumulative_shared = np.cumsum(probe_ranks > 0, axis=1, dtype=np.int16)
        union_ranks = (
            probe_ranks + np.arange(1, size + 1, dtype=np.int16) - cumulative_shared
        )
        num_shared = np.count_nonzero((probe_ranks > 0) & (union_ranks <= size), axis=1)
        union_size = np.minimum(
            len(probe_codes) + self._lengths[candidates] - cumulative_shared[:, -1],
            size,
        )
        return num_shared * size >= self._similarity.least_shared * union_size


class _ShingleSets:
    """Lazily built exact shingle sets for a tile. Shingle ids are keyed on the words themselves, not on a hash."""

    def __init__(self, texts: pa.ChunkedArray, config: SimilarityConfig):
        self._texts, self._similarity = texts, config
        self._numbers: dict[tuple[bytes, ...], int] = defaultdict(count().__next__)
        self._sets: dict[int, np.ndarray] = {}

    def are_linked(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_set = self._set(probe)
        candidate_sets = [self._set(candidate) for candidate in candidates.tolist()]
        in_probe = np.zeros(len(self._numbers), bool)
        in_probe[probe_set] = True
        sizes = np.fromiter(map(len, candidate_sets), np.int64)
        num_shared = np.add.reduceat(
            in_probe[np.concatenate(candidate_sets)],
            lengths_to_offsets(sizes)[:-1],
            dtype=np.int64,
        )
        return 100 * num_shared >= self._similarity.percent * (
            len(probe_set) + sizes - num_shared
        )

    def _set(self, row: int) -> np.ndarray:
        if row not in self._sets:
            shingle_ids = set(
                map(
                    self._numbers.__getitem__,
                    self._similarity.shingles(self._texts[row].as_py()),
                )
            )
            self._sets[row] = np.fromiter(shingle_ids, np.intp, len(shingle_ids))
        return self._sets[row]
