"""A minimal perfect hash function built from a cascade of bitmaps (Limasset, Rizk, Chikhi and Peterlongo, 2017).

At each level, a key that hashes to a position without a collision sets that bit, and colliding keys move to the next
level. A key's slot is the rank of its bit (the number of set bits before it), so ``n`` keys fill slots 0 to ``n - 1``,
using about 3.3 bits per key.
"""

from typing import NamedTuple

import numpy as np

_BITS_PER_KEY = 2

# The increment and the multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class PerfectHash(NamedTuple):
    """The concatenated ``bitmap`` of all levels, each level's size in bits, and the ``keys`` in slot order, as int64."""

    bitmap: np.ndarray
    level_bits: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for a set of keys. Key order and duplicates don't affect the result."""
        remaining = np.unique(keys)
        levels = []
        keys_by_level = [keys[:0]]
        while len(remaining):
            num_bits = -(-len(remaining) * _BITS_PER_KEY // 64) * 64
            positions = _bit_positions(remaining, len(levels), num_bits)
            levels.append(np.bincount(positions, minlength=num_bits) == 1)
            is_unique = levels[-1][positions]
            keys_by_level.append(remaining[is_unique][np.argsort(positions[is_unique])])
            remaining = remaining[~is_unique]
        bitmap = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        ).view(np.int64)
        return cls(
            bitmap,
            np.array([len(level) for level in levels], np.int64),
            np.concatenate(keys_by_level),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or -1 if it isn't in the set. Membership is verified against the stored keys."""
        words = self.bitmap.view(np.uint64)
        ranks = np.cumsum(np.bitwise_count(words), dtype=np.int64)
        slots = np.full(len(keys), -1)
        remaining = np.arange(len(keys))
        level_offset = 0
        for level, num_bits in enumerate(self.level_bits.tolist()):
            word_index, bit_index = np.divmod(
                level_offset + _bit_positions(keys[remaining], level, num_bits), 64
            )
            shifted = words[word_index] >> bit_index.astype(np.uint64)
            is_set = (shifted & 1).astype(bool)
            hits = remaining[is_set]
            candidate_slots = (ranks[word_index] - np.bitwise_count(shifted))[is_set]
            slots[hits] = np.where(
                self.keys[candidate_slots] == keys[hits], candidate_slots, -1
            )
            remaining = remaining[~is_set]
            level_offset = level_offset + num_bits
        return slots


def _bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    mixed = keys.astype(np.uint64) + np.uint64((level + 1) * _INCREMENT % 2**64)
    for multiplier in _MULTIPLIERS:
        mixed = (mixed ^ mixed >> 30) * np.uint64(multiplier)
    return ((mixed >> 1 ^ mixed >> 32) % num_bits).astype(np.int64)
