"""A cuckoo filter: set membership in two bytes a key, with deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_MOVES = 200


class CuckooFilter:
    """Holds 64-bit hashes; may report a hash that was never added (1 in 8,000).

    A full table is followed by one of twice its size, so the filter grows
    with its keys.  Only hashes that were added may be removed.
    """

    def __init__(self, tables: list[bytes] | None = None, buckets: int = 1 << 8):
        self.tables = [np.frombuffer(t, np.uint16).reshape(-1, SLOTS).copy() for t in tables or []]
        self.buckets = buckets

    def to_bytes(self) -> list[bytes]:
        return [t.tobytes() for t in self.tables]

    @staticmethod
    def _places(table: np.ndarray, hashes: np.ndarray):
        """Fingerprints (never 0) and the two buckets where each may lie."""
        mask = np.uint64(len(table) - 1)
        marks = (hashes >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)
        first = hashes & mask
        return marks.astype(np.uint16), first, first ^ CuckooFilter._step(marks, mask)

    @staticmethod
    def _step(mark, mask):
        return (mark * np.uint64(0x5BD1E995)) & mask

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes), bool)
        for table in self.tables:
            marks, first, second = self._places(table, hashes)
            found |= ((table[first] == marks[:, None]) | (table[second] == marks[:, None])).any(1)
        return found

    def add(self, hashes: np.ndarray) -> None:
        for one in hashes.reshape(-1, 1):
            if not self.tables or not self._put(self.tables[-1], one):
                size = 2 * len(self.tables[-1]) if self.tables else self.buckets
                self.tables.append(np.zeros((size, SLOTS), np.uint16))
                self._put(self.tables[-1], one)

    def _put(self, table: np.ndarray, one: np.ndarray) -> bool:
        """Place one hash, moving others to their second bucket; undone if full."""
        (mark,), (first,), (second,) = self._places(table, one)
        mask, moves = np.uint64(len(table) - 1), []
        bucket = first if (table[first] == 0).any() else second
        for turn in range(MAX_MOVES):
            free = np.flatnonzero(table[bucket] == 0)
            if len(free):
                table[bucket, free[0]] = mark
                return True
            slot = turn % SLOTS
            moves.append((bucket, slot, table[bucket, slot]))
            table[bucket, slot], mark = mark, table[bucket, slot]
            bucket = bucket ^ self._step(np.uint64(mark), mask)
        for bucket, slot, mark in reversed(moves):
            table[bucket, slot] = mark
        return False

    def remove(self, hashes: np.ndarray) -> None:
        for one in hashes.reshape(-1, 1):
            for table in reversed(self.tables):
                (mark,), (first,), (second,) = self._places(table, one)
                hit = next(((b, s) for b in (first, second) for s in np.flatnonzero(table[b] == mark)), None)
                if hit:
                    table[hit] = 0
                    break
