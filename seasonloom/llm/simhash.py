"""Near-duplicate detection with SimHash fingerprints of word shingles."""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from seasonloom.llm.components import connected_components
from seasonloom.llm.frames import doc_id, document_key, text_bytes, unique_column_name
from seasonloom.llm.pigeonhole import (
    FINGERPRINT_BITS,
    to_bit_matrix,
    find_hamming_pairs,
)
from seasonloom.llm.tasks import row_udf
from seasonloom.runtime import join_skewed, stage_to_parquet

_HASH_SEED = 42
# Bit counts are summed as uint16, so limit each step to avoid overflow.
_SHINGLES_PER_STEP = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash, whose bits are those set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            itertools.islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(b" ".join, shingles),
            itertools.repeat(_HASH_SEED),
        ),
        np.uint64,
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bit_counts += to_bit_matrix(hashes[start : start + _SHINGLES_PER_STEP]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = row_udf(
        lambda text: fingerprint(text, shingle_words), pa.int64(), text_bytes()
    )
    return stage_to_parquet(
        docs.select(
            doc_id(),
            document_key().alias("document"),
            fingerprint_col.alias("fingerprint"),
        ),
        "fingerprints",
    )


def _assign_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``root`` (the connected component label) and ``component_id``. Identical fingerprints share one node."""
    node_aggs = F.min("doc_id").alias("component_id"), count("*").alias("copies")
    nodes = stage_to_parquet(
        fingerprints.groupBy("fingerprint").agg(*node_aggs), "distinct-fingerprints"
    )
    roots = connected_components(find_hamming_pairs(nodes, max_distance)).toDF(
        "fingerprint", "root"
    )
    connected_nodes = stage_to_parquet(
        nodes.join(roots, "fingerprint"), "linked-fingerprints"
    )
    component_aggs = F.min("component_id").alias("component_id"), count("*").alias(
        "members"
    )
    components = stage_to_parquet(
        connected_nodes.groupBy("root").agg(*component_aggs), "fingerprint-groups"
    )
    labeled_nodes = join_skewed(
        connected_nodes.drop("component_id"), components, ["root"], "members"
    )
    isolated_nodes = nodes.join(roots, "fingerprint", "left_anti").withColumn(
        "root", col("fingerprint")
    )
    return join_skewed(
        fingerprints,
        stage_to_parquet(
            labeled_nodes.unionByName(isolated_nodes), "fingerprint-labels"
        ),
        ["fingerprint"],
        "copies",
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Words are split on ASCII whitespace, with A-Z lowercased. Shingles are weighted by frequency, and a text with
    fewer than ``shingle_words`` words forms a single shingle. Fingerprints match if their Hamming distance is at
    most ``max_distance``; the search is exact, with no false negatives.

    Null or blank text has fingerprint 0, which is matched like any other. Long texts are not truncated, and a bit
    set in exactly half of the hashes is 0. Duplicate rows are all returned, and sharing an id does not connect
    rows. Null ids are ignored when taking the minimum, so ``component_id`` is null only if every id in the group
    is null. Other columns are ignored. Empty input returns no rows.
    """
    grouped = _assign_components(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Ties, including groups where every id is null, are broken by the
    smallest text hash and then arbitrarily.
    """
    grouped = _assign_components(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    join_key = unique_column_name(docs, "document")
    min_id_rows = grouped.filter(col("doc_id").eqNullSafe(col("component_id")))
    canonical_keys = (
        min_id_rows.groupBy("root")
        .agg(F.min("document").alias(join_key))
        .select(join_key)
    )
    # The staged key has nullable fields. Cast up front, as an implicit cast in the join would shuffle the texts again.
    keyed_docs = docs.withColumn(
        join_key, document_key().cast(canonical_keys.schema[join_key].dataType)
    )
    return (
        keyed_docs.dropDuplicates([join_key])
        .join(canonical_keys, join_key)
        .drop(join_key)
    )
