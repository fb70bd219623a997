"""An index of live digests that can be added and deleted, as a cuckoo filter with its keys beside it.

A digest belongs in one of two buckets of four slots.  The filter holds one
byte of it per slot, which rules out nearly all buckets that don't have the
digest.  Where the byte is found, the whole digest stored for that slot
decides.  Digests make room for others by moving to their second bucket;
when that doesn't help, the index doubles and is filled again from the stored
digests.
"""

from __future__ import annotations

from collections.abc import Iterator

SLOTS = 4
MOVES = 200


class CuckooIndex:
    """Maps live digests to values.

    Digests are bytes of one length, at least 9, and evenly spread as those of
    a cryptographic hash are.
    """

    def __init__(self, buckets: int = 256):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self._mask = buckets - 1
        if buckets & self._mask:
            raise ValueError("the number of buckets must be a power of two")
        self._marks = bytearray(buckets * SLOTS)  # 0: free
        self._keys: list[bytes | None] = [None] * (buckets * SLOTS)
        self._values: list = [None] * (buckets * SLOTS)
        self._size = 0

    def __len__(self) -> int:
        return self._size

    def _place(self, digest: bytes) -> tuple[int, int]:
        """The digest's mark, never 0, and its first bucket."""
        return digest[8] or 1, int.from_bytes(digest[:8], "little") & self._mask

    def _other(self, bucket: int, mark: int) -> int:
        """The second bucket; applied to that, the first."""
        return (bucket ^ (mark * 0x5BD1E995)) & self._mask

    def _find(self, digest: bytes) -> int:
        mark, bucket = self._place(digest)
        for first in (bucket * SLOTS, self._other(bucket, mark) * SLOTS):
            slot = self._marks.find(mark, first, first + SLOTS)
            while slot >= 0:
                if self._keys[slot] == digest:
                    return slot
                slot = self._marks.find(mark, slot + 1, first + SLOTS)
        return -1

    def get(self, digest: bytes):
        """The value of a live digest, or None."""
        slot = self._find(digest)
        return None if slot < 0 else self._values[slot]

    def put(self, digest: bytes, value) -> None:
        """Add a digest, or give a live one another value."""
        slot = self._find(digest)
        if slot >= 0:
            self._values[slot] = value
            return
        if (homeless := self._insert(digest, value)) is not None:
            self._grow([homeless, *self.items()])

    def _grow(self, entries: list[tuple]) -> None:
        """Fill an index with twice as many buckets, or more, from all its ``entries``."""
        fits = False
        while not fits:
            self._clear(2 * (self._mask + 1))
            fits = all(self._insert(*entry) is None for entry in entries)

    def _insert(self, digest: bytes, value) -> tuple | None:
        """Put a new digest in; returns the entry that found no place, if any."""
        mark, bucket = self._place(digest)
        for turn in range(MOVES):
            for at in (bucket, self._other(bucket, mark)):
                slot = self._marks.find(0, at * SLOTS, at * SLOTS + SLOTS)
                if slot >= 0:
                    self._marks[slot], self._keys[slot], self._values[slot] = mark, digest, value
                    self._size += 1
                    return None
            bucket = at
            slot = bucket * SLOTS + turn % SLOTS
            moved = self._marks[slot], self._keys[slot], self._values[slot]
            self._marks[slot], self._keys[slot], self._values[slot] = mark, digest, value
            mark, digest, value = moved
            bucket = self._other(bucket, mark)
        return digest, value

    def pop(self, digest: bytes):
        """Delete a digest; returns its value, or None if it wasn't live."""
        slot = self._find(digest)
        if slot < 0:
            return None
        value = self._values[slot]
        self._marks[slot], self._keys[slot], self._values[slot] = 0, None, None
        self._size -= 1
        return value

    def items(self) -> Iterator[tuple]:
        """All live digests with their values."""
        return ((key, value) for key, value in zip(self._keys, self._values) if key is not None)
