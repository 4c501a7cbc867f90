"""A minimal perfect hash over 64-bit keys, in NumPy.

Keys are thrown into a bit array of twice their number; those that land alone
stay, the others go on to the next, smaller array. A key's slot is the number
of set bits before its own, so n keys fill the slots 0 to n-1 at about four
bits a key.
"""

from __future__ import annotations

import numpy as np

from lapse.llm.hashing import mix

_LEVEL = 0xA24BAED4963EE407


def _places(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * _LEVEL % (1 << 64))) % np.uint64(bits)).astype(np.int64)


def hash_bits(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Bit count of each level, and the bits, for distinct unsigned 64-bit keys."""
    words, sizes = [np.zeros(0, dtype=np.uint64)], []
    while len(keys):
        bits = -(-2 * len(keys) // 64) * 64
        places = _places(keys, len(sizes), bits)
        hits = np.bincount(places, minlength=bits)
        words.append(np.packbits(hits == 1, bitorder="little").view(np.uint64))
        sizes.append(bits)
        keys = keys[hits[places] != 1]
    return sizes, np.concatenate(words)


class PerfectHash:
    def __init__(self, sizes: list[int], words: np.ndarray):
        """From the result of ``hash_bits``."""
        self.sizes, self.words = sizes, words
        self.ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]).astype(np.uint32)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that isn't in the hash gets any slot or -1."""
        slots = np.full(len(keys), -1, dtype=np.int64)
        left, first = np.arange(len(keys)), 0
        for level, bits in enumerate(self.sizes):
            places = _places(keys[left], level, bits)
            word, bit = first + (places >> 6), (places & 63).astype(np.uint64)
            hit = (self.words[word] >> bit) & np.uint64(1) == 1
            below = self.words[word[hit]] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            slots[left[hit]] = self.ranks[word[hit]] + np.bitwise_count(below)
            left, first = left[~hit], first + bits // 64
        return slots
