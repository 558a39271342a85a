"""Bloom filter cascade (Larisch et al., 2017) for exact membership tests over a known universe of keys."""

import dataclasses
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from seasonloom.llm.batches import digests_to_uint64_pairs
from seasonloom.llm.tasks import share
from seasonloom.runtime import stage_to_parquet

# Far below the size-optimal false positive rate of 0.5, because every level costs a Spark job.
_LEVEL_ERROR_RATE = 1 / 256
# The multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclasses.dataclass(frozen=True)
class BloomFilter:
    """One cascade level. Keys are pairs of 64-bit hashes, from which each level derives different bit positions."""

    level: int
    n_hashes: int
    n_words: int
    words: np.ndarray | None = None

    def _positions(
        self, keys: np.ndarray, hash_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's word index and bit mask for the given hash function."""
        hashes = keys[:, 0] + keys[:, 1] * (64 * self.level + hash_index)
        for multiplier in _HASH_MULTIPLIERS:
            hashes = (hashes ^ (hashes >> 30)) * multiplier
        return ((hashes >> 16) % self.n_words).astype(np.int64), np.uint64(1) << (
            hashes >> 58
        )

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        candidate_indices = np.arange(len(keys))
        for hash_index in range(self.n_hashes):
            word_indices, bit_masks = self._positions(
                keys[candidate_indices], hash_index
            )
            candidate_indices = candidate_indices[
                self.words[word_indices] & bit_masks != 0
            ]
        return candidate_indices

    @classmethod
    def build(
        cls, keys_df: DataFrame, n_keys: int, error_rate: float, level: int
    ) -> "BloomFilter":
        """Build a filter by setting bits per partition and merging the words with a bitwise OR."""
        n_hashes = math.ceil(-math.log2(error_rate))
        empty_filter = cls(
            level, n_hashes, math.ceil(n_keys * n_hashes / math.log(2) / 64)
        )

        def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words = np.zeros(empty_filter.n_words, np.uint64)
            for batch in batches:
                for hash_index in range(n_hashes):
                    np.bitwise_or.at(
                        words,
                        *empty_filter._positions(
                            digests_to_uint64_pairs(batch["key"]), hash_index
                        ),
                    )
            nonzero_indices = np.flatnonzero(words)
            yield pa.record_batch(
                {"word": nonzero_indices, "bits": words[nonzero_indices].view(np.int64)}
            )

        merged = (
            keys_df.mapInArrow(set_bits, "word long, bits long")
            .groupBy("word")
            .agg(bit_or("bits"))
            .toArrow()
        )
        words = np.zeros(empty_filter.n_words, np.uint64)
        words[merged[0].to_numpy()] = merged[1].to_numpy().view(np.uint64)
        return dataclasses.replace(empty_filter, words=words)

    def sift(self, keys_df: DataFrame) -> DataFrame:
        broadcast_filter = share(keys_df.sparkSession, self)

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                batch.take(
                    broadcast_filter.value.passing(
                        digests_to_uint64_pairs(batch["key"])
                    )
                )
                for batch in batches
            )

        return keys_df.mapInArrow(filter_batches, keys_df.schema)


def build_cascade(
    members_df: DataFrame,
    universe_df: DataFrame,
    universe_size: int,
    error_rate: float | None = None,
) -> list[BloomFilter]:
    """Build a cascade that separates ``members_df`` from the rest of ``universe_df``. Both need a 16-byte ``key``.

    Level 0 stores the members, level 1 the non-members that pass level 0, level 2 the members that pass
    level 1, and so on until a level has no false positives. By default, level 0 is sized so that expected false
    positives among ``universe_size`` keys do not exceed the member count, which keeps the cascade under
    10 bytes per member for any corpus.
    """
    levels = []
    included_df = members_df
    excluded_df = universe_df
    while n_keys := included_df.count():
        default_rate = (
            _LEVEL_ERROR_RATE
            if levels
            else min(_LEVEL_ERROR_RATE, n_keys / max(1, universe_size))
        )
        bloom = BloomFilter.build(
            included_df, n_keys, error_rate or default_rate, len(levels)
        )
        false_positives_df = (
            bloom.sift(excluded_df)
            if levels
            else bloom.sift(excluded_df).distinct().join(members_df, "key", "left_anti")
        )
        included_df, excluded_df = (
            stage_to_parquet(false_positives_df, "false-positives"),
            included_df,
        )
        levels.append(bloom)
    return levels


def cascade_contains(levels: Sequence[BloomFilter], keys: np.ndarray) -> np.ndarray:
    """Return a membership mask. A key is a member if it passes an odd number of levels before any rejects it."""
    is_member = np.zeros(len(keys), bool)
    candidate_indices = np.arange(len(keys))
    for bloom in levels:
        candidate_indices = candidate_indices[bloom.passing(keys[candidate_indices])]
        is_member[candidate_indices] ^= True
    return is_member
