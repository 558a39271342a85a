"""A cuckoo filter (Fan et al., 2014) with vectorised insert, delete and lookup."""

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500
_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """Cuckoo filter with four 16-bit fingerprints per bucket, where 0 marks an empty slot.

    Each key is a row of two 64-bit hashes. There are no false negatives, and the false positive rate is about
    1 in 10,000. Only inserted keys may be deleted.
    """

    def __init__(self, table: bytes):
        self.buckets = np.frombuffer(table, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()

    @classmethod
    def holding(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct keys, with capacity for at least 50% more."""
        n_buckets = 1 << (len(keys) // 2).bit_length()
        while not (
            cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * n_buckets))
        ).insert(keys):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self.buckets.tobytes()

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (keys[:, 0] % len(self.buckets)).astype(np.int64), (
            keys[:, 1] % 0xFFFF + 1
        ).astype(np.uint16)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (
            buckets ^ (fingerprints.astype(np.int64) * _HASH_MULTIPLIER >> 8)
        ) % len(self.buckets)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        buckets, fingerprints = self._locate(keys)
        candidates = np.hstack(
            [self.buckets[buckets], self.buckets[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert the keys and return whether all of them fit. If not, the filter is incomplete and must be rebuilt."""
        if np.count_nonzero(self.buckets) + len(keys) > self.buckets.size:
            return False
        buckets, fingerprints = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                break
            # Insert one fingerprint per bucket. Any non-zero fingerprint it evicts moves to its alternate bucket.
            targets, insert_idx = np.unique(buckets, return_index=True)
            is_empty = self.buckets[targets] == 0
            slots = np.where(
                is_empty.any(axis=1),
                is_empty.argmax(axis=1),
                rng.integers(_SLOTS_PER_BUCKET, size=len(targets)),
            )
            self.buckets[targets, slots], fingerprints[insert_idx] = (
                fingerprints[insert_idx],
                self.buckets[targets, slots],
            )
            buckets[insert_idx] = self._other(targets, fingerprints[insert_idx])
            buckets = buckets[fingerprints != 0]
            fingerprints = fingerprints[fingerprints != 0]
        return not len(fingerprints)

    def delete(self, keys: np.ndarray) -> None:
        buckets, fingerprints = self._locate(keys)
        while len(fingerprints):
            in_bucket = (self.buckets[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other(buckets, fingerprints))
            targets, delete_idx = np.unique(buckets, return_index=True)
            is_match = self.buckets[targets] == fingerprints[delete_idx, None]
            if not is_match.any(axis=1).all():
                raise KeyError("A key to delete is not in the filter.")
            self.buckets[targets, is_match.argmax(axis=1)] = 0
            buckets = np.delete(buckets, delete_idx)
            fingerprints = np.delete(fingerprints, delete_idx)
