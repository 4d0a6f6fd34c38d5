"""A minimal perfect hash over 128-bit keys, with arrays of values beside it.

Each level has a bit for every place; a key that has a place to itself sets the
bit, and the others go on to the next level. The number of bits set before a key's
own is its index, so the arrays have no gaps and the keys are not kept. A 64-bit
fingerprint turns away keys that were never added.
"""

from __future__ import annotations

import struct

import numpy as np

SPACE = 1.5
MAX_LEVELS = 60


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _places(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
    return (_mixed(a ^ _mixed(b + np.uint64(level))) % np.uint64(size)).astype(np.int64)


class HashIndex:
    """Index, fingerprint, count and owner of each key ``(a, b)`` of unsigned 64-bit halves."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray, prints: np.ndarray,
                 counts: np.ndarray, owners: np.ndarray):
        self.sizes, self.words, self.prints = sizes, words, prints
        self.counts, self.owners = counts, owners
        self.starts = np.r_[0, np.cumsum(sizes)]
        self.before = np.r_[0, np.cumsum(np.bitwise_count(words), dtype=np.int64)]

    @classmethod
    def build(cls, a: np.ndarray, b: np.ndarray, counts: np.ndarray,
              owners: np.ndarray) -> HashIndex:
        """An index of distinct keys; ``counts`` and ``owners`` belong to them in turn."""
        left, sizes, levels = np.arange(len(a)), [], []
        while len(left):
            if len(sizes) == MAX_LEVELS:
                raise ValueError("keys are not distinct")
            size = -(-max(64, int(SPACE * len(left))) // 64) * 64
            places = _places(a[left], b[left], len(sizes), size)
            alone = np.bincount(places, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            left = left[~alone[places]]
        empty = np.empty(0, "<u8")
        index = cls(np.array(sizes, "<i8"), np.concatenate([empty, *levels]), empty, empty, empty)
        order = np.empty(len(a), np.int64)
        order[index.find(a, b)] = np.arange(len(a))
        return cls(index.sizes, index.words, b[order].astype("<u8"), counts[order].astype("<i8"),
                   owners[order].astype("<i8"))

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The index of every key that was added; of any other, some index or -1."""
        found, left = np.full(len(a), -1, np.int64), np.arange(len(a))
        for level, size in enumerate(self.sizes):
            bits = self.starts[level] + _places(a[left], b[left], level, int(size))
            word, shift = self.words[bits >> 6], (bits & 63).astype(np.uint64)
            here = (word >> shift & np.uint64(1)).astype(bool)
            lower = word & ((np.uint64(1) << shift) - np.uint64(1))
            found[left[here]] = (self.before[bits >> 6] + np.bitwise_count(lower))[here]
            left = left[~here]
        return found

    def owned_by(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key was added, and the owner of those that were."""
        at = self.find(a, b)
        if not len(self.prints):
            return np.zeros(len(a), bool), at
        return (at >= 0) & (self.prints[at] == b), self.owners[at]

    def to_bytes(self) -> bytes:
        arrays = [self.sizes, self.words, self.prints, self.counts, self.owners]
        return struct.pack("<5q", *map(len, arrays)) + b"".join(x.tobytes() for x in arrays)

    @classmethod
    def from_bytes(cls, packed: bytes) -> HashIndex:
        arrays, at = [], 40
        for n, kind in zip(struct.unpack("<5q", packed[:40]), ("<i8", "<u8", "<u8", "<i8", "<i8")):
            arrays.append(np.frombuffer(packed, kind, n, at))
            at += 8 * n
        return cls(*arrays)
