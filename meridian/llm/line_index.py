"""A minimal perfect hash over 64-bit keys with a fingerprint and a count per key.

The keys themselves are not stored.  A key finds its slot through a few bit
arrays, one per level: at each level a key that hashes to a place of its own
is settled there, the others go on to the next.  The slot then holds 32 more
bits of the key, to turn away keys that were never put in, and the count.
"""

from __future__ import annotations

from dataclasses import dataclass
from io import BytesIO

import numpy as np

from meridian.llm.text_arrays import mix

#: Places per key and level; two places let about 60 % of the keys settle at each level.
SPACIOUS = 2


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(~keys) >> np.uint64(32)).astype(np.uint32)


@dataclass
class CountIndex:
    levels: list[np.ndarray]
    ranks: list[np.ndarray]
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> CountIndex:
        """Index distinct ``keys``; every key gets a slot, whatever their number."""
        keys, left, levels = keys.astype(np.uint64), np.arange(len(keys)), []
        while len(left):
            size = SPACIOUS * len(left) + 1
            at = _place(keys[left], len(levels), size)
            taken = np.bincount(at, minlength=size) == 1
            levels.append(taken)
            left = left[~taken[at]]
        index = cls(levels, [], np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.int64))
        index._rank()
        slots, _ = index._slots(keys)
        index.fingerprints[slots], index.counts[slots] = _fingerprint(keys), counts
        return index

    def _rank(self) -> None:
        before = 0
        for taken in self.levels:
            self.ranks.append(np.cumsum(taken, dtype=np.int64) - 1 + before)
            before += int(taken.sum())

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (taken, rank) in enumerate(zip(self.levels, self.ranks)):
            at = _place(keys[left], level, len(taken))
            settled = taken[at]
            slots[left[settled]] = rank[at[settled]]
            left = left[~settled]
        found = np.ones(len(keys), bool)
        found[left] = False
        return slots, found

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key, 0 for keys that are not in the index (but for one in 2**32 of them)."""
        if not len(self.counts):
            return np.zeros(len(keys), np.int64)
        keys = keys.astype(np.uint64)
        slots, found = self._slots(keys)
        return np.where(found & (self.fingerprints[slots] == _fingerprint(keys)), self.counts[slots], 0)

    def to_bytes(self) -> bytes:
        out = BytesIO()
        np.savez(out, fingerprints=self.fingerprints, counts=self.counts.astype(np.min_scalar_type(int(self.counts.max(initial=0)))),
                 sizes=np.array([len(x) for x in self.levels], np.int64), **{f"level{k}": np.packbits(x) for k, x in enumerate(self.levels)})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> CountIndex:
        with np.load(BytesIO(content)) as saved:
            levels = [np.unpackbits(saved[f"level{k}"], count=int(n)).astype(bool) for k, n in enumerate(saved["sizes"])]
            index = cls(levels, [], saved["fingerprints"], saved["counts"].astype(np.int64))
        index._rank()
        return index
