"""Exact Hamming-distance self-join of 64-bit fingerprints, based on the generalized pigeonhole principle.

The bits are split into ``m`` partitions, with thresholds of at least -1 that sum to ``distance - m + 1``. Any two
fingerprints within ``distance`` are then within the threshold in at least one partition (Qin et al., 2018).
Thresholds are allocated per fingerprint, so each can skip the partitions in which its value is frequent.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    from_json,
    lit,
    posexplode,
    transform,
    when,
)

from seasonloom.llm.batches import balanced_slices
from seasonloom.llm.tasks import sum_over_batches
from seasonloom.runtime import join_skewed, stage_to_parquet

FINGERPRINT_BITS = 64

# Candidate counts are estimated from exact histograms over chunks of at most this many bits.
_CHUNK_BITS = 11
# Each probe is a shuffled row, which costs about as much as verifying this many candidates.
_PROBE_COST = 16
_PROBES_PER_BATCH = 2**20


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack 64-bit values into a matrix with one row per value and bit ``i`` in column ``i``."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with the given bit positions set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _flip_masks(bits: Sequence[int], radius: int) -> list[int]:
    return [
        _bitmask(subset)
        for count in range(radius + 1)
        for subset in itertools.combinations(bits, count)
    ]


def _hamming_ball_sizes(n_bits: int, distance: int) -> np.ndarray:
    """Return the number of values in a Hamming ball of each radius from 0 to ``distance``."""
    return np.cumsum([float(math.comb(n_bits, count)) for count in range(distance + 1)])


def _split_bit_chunks(bits: Sequence[int]) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / _CHUNK_BITS))


def _chunk_values(matrix: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    return matrix[:, chunk] @ (1 << np.arange(len(chunk)))


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds ``[partition, query]``, given ``costs[partition, threshold + 1, query]``.

    Threshold ``t`` uses ``t + 1`` units from a budget of ``distance + 1``. Dynamic programming tracks the
    minimum cost of each unit count over the partitions processed so far.
    """
    n_parts, n_choices, n_queries = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[units::-1] + cost[: units + 1] for units in range(n_choices)
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    units = np.zeros((n_parts, n_queries), int)
    units[0] = n_choices - 1
    for part in range(n_parts - 1, 0, -1):
        units[part] = backpointers[part - 1][units[0], np.arange(n_queries)]
        units[0] -= units[part]
    return units - 1


def choose_partition_count(n_fingerprints: int, distance: int) -> int:
    """Return the cheapest partition count. Narrow partitions need fewer probes but collide more in a large corpus."""

    def estimate_cost(n_parts: int) -> float:
        width = FINGERPRINT_BITS // n_parts
        units = [len(split) for split in np.array_split(range(distance + 1), n_parts)]
        n_probes = sum(
            _hamming_ball_sizes(width, distance)[count - 1] for count in units
        )
        return n_parts * _PROBE_COST + n_probes * (
            _PROBE_COST + n_fingerprints / 2**width
        )

    return min(range(1, distance + 2), key=estimate_cost)


def partition_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, n_parts: int
) -> list[list[int]]:
    """Split the bits into equal-width partitions, greedily adding the bit most correlated with a partition's members.

    ``cooccurrence[i, j]`` counts the fingerprints with both bits set. Grouping correlated bits concentrates skew
    in some partitions and leaves the others selective, which non-uniform thresholds can exploit.
    """
    mean = cooccurrence.diagonal() / n_fingerprints
    stddev = np.sqrt(mean * (1 - mean))
    scale = np.outer(stddev, stddev)
    covariance = np.abs(cooccurrence / n_fingerprints - np.outer(mean, mean))
    correlation = np.divide(
        covariance, scale, out=np.zeros_like(scale), where=scale > 0
    )
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for width in map(len, np.array_split(range(FINGERPRINT_BITS), n_parts)):
        members = []
        for _ in range(width):
            members.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, members or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(members)
    return partitions


def _bit_cooccurrence(batch: pa.RecordBatch) -> np.ndarray:
    matrix = to_bit_matrix(batch["fingerprint"].to_numpy()).astype(float)
    return matrix.T @ matrix


@dataclass(frozen=True)
class _Estimator:
    """Cost model for threshold allocation and probe generation.

    ``rings[partition][chunk][d, value]`` is the fraction of fingerprints whose chunk is at Hamming distance
    exactly ``d`` from ``value``.
    """

    partitions: list[list[int]]
    rings: list[list[np.ndarray]]
    n_prints: int
    distance: int

    @classmethod
    def fit(
        cls,
        fingerprints: DataFrame,
        n_fingerprints: int,
        partitions: list[list[int]],
        distance: int,
    ) -> "_Estimator":
        chunks = [chunk for bits in partitions for chunk in _split_bit_chunks(bits)]
        values = np.arange(2**_CHUNK_BITS)

        def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
            matrix = to_bit_matrix(batch["fingerprint"].to_numpy())
            return np.array(
                [
                    np.bincount(_chunk_values(matrix, chunk), None, len(values))
                    for chunk in chunks
                ]
            )

        def compute_distance_pmf(frequencies: np.ndarray) -> np.ndarray:
            pmf = np.zeros((distance + 1, len(values)))
            for flip_mask in _flip_masks(range(_CHUNK_BITS), distance):
                pmf[flip_mask.bit_count()] += frequencies[values ^ flip_mask]
            return pmf

        pmfs = map(
            compute_distance_pmf,
            sum_over_batches(
                fingerprints, (len(chunks), len(values)), compute_histograms
            )
            / n_fingerprints,
        )
        return cls(
            partitions,
            [[next(pmfs) for _ in _split_bit_chunks(bits)] for bits in partitions],
            n_fingerprints,
            distance,
        )

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate candidate plus probe costs, shaped for ``allocate_thresholds``. Assumes independent chunks."""
        matrix = to_bit_matrix(fingerprints)
        costs = np.zeros((len(self.partitions), self.distance + 2, len(fingerprints)))
        for cost, bits, chunk_pmfs in zip(costs, self.partitions, self.rings):
            distance_pmf = np.eye(self.distance + 1, 1)
            for chunk, chunk_pmf in zip(_split_bit_chunks(bits), chunk_pmfs):
                query_pmf = chunk_pmf[:, _chunk_values(matrix, chunk)]
                distance_pmf = np.array(
                    [
                        (distance_pmf[d::-1] * query_pmf[: d + 1]).sum(axis=0)
                        for d in range(self.distance + 1)
                    ]
                )
            n_probes = _hamming_ball_sizes(len(bits), self.distance)[:, None]
            cost[1:] = (
                self.n_prints * distance_pmf.cumsum(axis=0) + _PROBE_COST * n_probes
            )
        return costs

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield every join key within the allocated threshold for each fingerprint and partition."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            for part, (bits, thresholds) in enumerate(
                zip(self.partitions, allocate_thresholds(self.costs(fingerprints)))
            ):
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    queries = fingerprints[thresholds == threshold]
                    flip_masks = np.array(_flip_masks(bits, threshold))
                    for rows in balanced_slices(
                        np.full(len(queries), len(flip_masks)), _PROBES_PER_BATCH
                    ):
                        keys = (
                            (queries[rows, None] & _bitmask(bits)) ^ flip_masks
                        ).ravel()
                        repeated_queries = np.repeat(queries[rows], len(flip_masks))
                        yield pa.record_batch(
                            {
                                "fingerprint": repeated_queries,
                                "part": np.full(len(keys), part),
                                "key": keys,
                            }
                        )


def _split_skewed_buckets(
    entries: DataFrame,
    skewed_buckets: DataFrame,
    remaining_bits: list[list[int]],
    radius: int,
) -> DataFrame:
    """Split skewed buckets by extending the join key with every variant of the remaining bits within ``radius``."""
    part = col("part").cast("int")
    flagged = join_skewed(
        entries,
        skewed_buckets.withColumn("crowded", lit(True)),
        ["part", "key"],
        "count",
        "left",
    )
    flip_masks = from_json(
        lit(str([_flip_masks(bits, radius) for bits in remaining_bits])),
        "array<array<long>>",
    )[part]
    remaining_masks = array(
        *(lit(_bitmask(bits)).cast("long") for bits in remaining_bits)
    )
    full_key = (
        col("fingerprint").bitwiseAND(remaining_masks[part]).bitwiseOR(col("key"))
    )
    keys = when(
        col("crowded"), transform(flip_masks, lambda mask: full_key.bitwiseXOR(mask))
    ).otherwise(array("key"))
    return flagged.select("fingerprint", "part", explode(keys).alias("key"))


def find_hamming_pairs(
    fingerprints: DataFrame,
    distance: int,
    n_parts: int | None = None,
    max_bucket: int = 128,
) -> DataFrame:
    """Return all fingerprint pairs ``high > low`` that differ in at most ``distance`` bits.

    The input must be materialized and have distinct ``fingerprint`` values. The output may contain duplicate
    pairs. ``n_parts`` and ``max_bucket`` affect only performance.

    A large cluster of near-duplicates causes skew in every partition. Its buckets use a meet-in-the-middle join
    instead of an all-pairs comparison: each side flips up to half the distance in the remaining bits, so the work
    per fingerprint does not grow with the cluster size.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be 0 to {FINGERPRINT_BITS - 1} bits.")
    fingerprints = fingerprints.select("fingerprint")
    n_fingerprints = max(1, fingerprints.count())
    cooccurrence = sum_over_batches(
        fingerprints, (FINGERPRINT_BITS, FINGERPRINT_BITS), _bit_cooccurrence
    )
    partitions = partition_bits(
        cooccurrence,
        n_fingerprints,
        n_parts or choose_partition_count(n_fingerprints, distance),
    )
    estimator = _Estimator.fit(fingerprints, n_fingerprints, partitions, distance)

    probes = stage_to_parquet(
        fingerprints.mapInArrow(
            estimator.probes, "fingerprint long, part long, key long"
        ),
        "probes",
    )
    keys = array(
        *(col("fingerprint").bitwiseAND(_bitmask(bits)) for bits in partitions)
    )
    index = fingerprints.select("fingerprint", posexplode(keys).alias("part", "key"))

    remaining_bits = [
        sorted(set(range(FINGERPRINT_BITS)) - set(bits)) for bits in partitions
    ]
    probe_radius = math.ceil(distance / 2)
    skew_threshold = max(
        max_bucket, int(_hamming_ball_sizes(len(remaining_bits[-1]), probe_radius)[-1])
    )
    skewed_buckets = stage_to_parquet(
        index.groupBy("part", "key").count().filter(col("count") > skew_threshold),
        "crowded-buckets",
    )
    if not skewed_buckets.isEmpty():
        probes = _split_skewed_buckets(
            probes, skewed_buckets, remaining_bits, probe_radius
        )
        index = _split_skewed_buckets(
            index, skewed_buckets, remaining_bits, distance - probe_radius
        )

    high, low = col("high"), col("low")
    candidates = probes.toDF("high", "part", "key").join(
        index.toDF("low", "part", "key"), ["part", "key"]
    )
    return candidates.filter(
        (high > low) & (bit_count(high.bitwiseXOR(low)) <= distance)
    ).select(high, low)
