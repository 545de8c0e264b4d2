"""Cuckoo filter over 64-bit hashes: set membership with deletion."""

from __future__ import annotations

import numpy as np

WAYS = 4  # slots in a bucket


class CuckooFilter:
    """Answers "may contain" for 64-bit hashes in two bytes each.

    An added hash is always found. Another is found by mistake about once in
    8,000 times. Only hashes that were added may be deleted. All methods take
    arrays and work on whole arrays at a time.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots.reshape(-1, WAYS)

    @classmethod
    def sized(cls, items: int) -> CuckooFilter:
        """An empty filter with room for `items` at no more than 80% load."""
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, items) / (0.8 * WAYS)))))
        return cls(np.zeros(buckets * WAYS, np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).copy())

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = hashes.astype(np.int64).view(np.uint64)
        mark = (hashes >> np.uint64(48)).astype(np.uint16)
        mark[mark == 0] = 1
        return mark, (hashes & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ ((mark.astype(np.int64) * 0x5BD1E995) & (len(self.slots) - 1))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        mark, bucket = self._place(hashes)
        return ((self.slots[bucket] == mark[:, None]) | (self.slots[self._other(bucket, mark)] == mark[:, None])).any(1)

    def add(self, hashes: np.ndarray) -> bool:
        """Add all hashes; False (and nothing added) if they don't fit."""
        before, rng = self.slots.copy(), np.random.default_rng(len(hashes))
        mark, bucket = self._place(hashes)
        for turn in range(500):
            order = np.argsort(bucket, kind="stable")
            mark, bucket = mark[order], bucket[order]
            rank = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            used = self.slots[bucket] != 0
            fits = rank < WAYS - used.sum(1)
            free = np.argsort(used, axis=1, kind="stable")
            self.slots[bucket[fits], free[fits, rank[fits]]] = mark[fits]
            mark, bucket = mark[~fits], bucket[~fits]
            if not len(mark):
                return True
            if turn:  # both buckets are full: push one resident out of each
                one = np.unique(bucket, return_index=True)[1]
                way = rng.integers(0, WAYS, len(one))
                resident = self.slots[bucket[one], way]
                self.slots[bucket[one], way] = mark[one]
                mark[one] = resident
            bucket = self._other(bucket, mark)
        self.slots = before
        return False

    def delete(self, hashes: np.ndarray) -> None:
        mark, bucket = self._place(hashes)
        for m, b, other in zip(mark, bucket, self._other(bucket, mark), strict=True):
            for at in (b, other):
                way = np.flatnonzero(self.slots[at] == m)
                if len(way):
                    self.slots[at, way[0]] = 0
                    break
