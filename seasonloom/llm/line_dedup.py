"""Cross-document line deduplication, backed by an index that supports incremental inserts and deletes."""

import dataclasses
import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    xxhash64,
)

from seasonloom.llm.batches import digests_to_uint64_pairs
from seasonloom.llm.cuckoo import CuckooFilter
from seasonloom.llm.frames import doc_id, text_bytes, join_lookup
from seasonloom.llm.tasks import row_udf
from seasonloom.runtime import join_skewed, stage_to_parquet

_MIN_SHARDS = 256
_REFERENCES_PER_SHARD = 2**20
_FILTER_SCHEMA = "shard long, cells binary"
_TABLE_NAMES = ("references", "counts", "filters")
_SETTING_NAMES = ("min_chars", "min_docs", "n_shards")
_DEDUP_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]
)


def _hash_line(line: bytes, min_chars: int) -> bytes | None:
    """Return the first 128 bits of the stripped, ASCII-lowercased line's SHA-256, or None if it is too short."""
    line = line.strip().lower()
    long_enough = len(line) >= 4 * min_chars or len(line.decode()) >= min_chars
    return hashlib.sha256(line).digest()[:16] if long_enough else None


def _extract_line_references(docs: DataFrame, min_chars: int) -> DataFrame:
    def hash_lines(text: bytes) -> list[bytes]:
        return sorted(
            {_hash_line(line, min_chars) for line in text.split(b"\n")} - {None}
        )

    line_key = explode(row_udf(hash_lines, pa.list_(pa.binary()), text_bytes()))
    return docs.filter(col("doc_id").isNotNull()).select(
        line_key.alias("key"), doc_id()
    )


def _count_references(references: DataFrame) -> DataFrame:
    counts = references.groupBy("key").agg(
        count_distinct("doc_id").alias("n_docs"), F.min("doc_id").alias("owner")
    )
    return stage_to_parquet(counts, "line-counts")


def _shard_id(n_shards: int) -> Column:
    return pmod(xxhash64("key"), lit(n_shards)).alias("shard")


def _serialize_filter(shard: tuple, cuckoo_filter: CuckooFilter | None) -> pa.Table:
    cells = None if cuckoo_filter is None else cuckoo_filter.to_bytes()
    return pa.table({"shard": pa.array(shard), "cells": pa.array([cells], pa.binary())})


def _build_filters(keys: DataFrame) -> DataFrame:
    def build_shard_filter(shard: tuple, rows: pa.Table) -> pa.Table:
        return _serialize_filter(
            shard,
            CuckooFilter.holding(digests_to_uint64_pairs(rows.sort_by("key")["key"])),
        )

    return keys.groupBy("shard").applyInArrow(build_shard_filter, _FILTER_SCHEMA)


def _update_filter(shard: tuple, stored: pa.Table, changes: pa.Table) -> pa.Table:
    """Apply the changes to a shard's filter. ``cells`` is null if the filter is missing or exceeds its capacity."""
    if not stored.num_rows:
        return _serialize_filter(shard, None)
    cuckoo_filter = CuckooFilter(stored["cells"][0].as_py())
    changes = changes.sort_by("key")
    cuckoo_filter.delete(
        digests_to_uint64_pairs(changes["key"].filter(pc.invert(changes["enters"])))
    )
    all_inserted = cuckoo_filter.insert(
        digests_to_uint64_pairs(changes["key"].filter(changes["enters"]))
    )
    return _serialize_filter(shard, cuckoo_filter if all_inserted else None)


def _probe_filter(stored: pa.Table, keys: pa.Table) -> pa.Table:
    if not stored.num_rows:
        return keys.select(["key"]).slice(0, 0)
    return keys.select(["key"]).filter(
        CuckooFilter(stored["cells"][0].as_py()).contains(
            digests_to_uint64_pairs(keys["key"])
        )
    )


@dataclasses.dataclass(frozen=True)
class LineIndex:
    """Inverted index from line hashes to documents. Updates write only the delta and return a new index.

    ``references`` has one row per line key and document. ``counts`` has each key's exact document count and its
    ``owner``, the smallest id among those documents. ``filters`` has one cuckoo filter per shard, containing the
    keys found in at least ``min_docs`` documents: a key is inserted when its count reaches that threshold and
    deleted when it drops below. The filters take a few bytes per duplicate line and rule out most lines without
    a join to ``counts``, which removes their false positives and determines when a key can be safely deleted.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_chars: int
    min_docs: int
    n_shards: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        min_chars: int = 10,
        min_docs: int = 2,
        n_shards: int | None = None,
    ) -> "LineIndex":
        """Index all lines with at least ``min_chars`` code points.

        Each task loads one shard at a time. The default shard count is sized for ``docs``; if the index will
        grow much larger, set ``n_shards`` to one shard per million expected lines.
        """
        references = stage_to_parquet(
            _extract_line_references(docs, min_chars), "line-references"
        )
        n_shards = n_shards or max(
            _MIN_SHARDS, references.count() // _REFERENCES_PER_SHARD
        )
        counts = _count_references(references)
        filters = _build_filters(
            counts.filter(col("n_docs") >= min_docs).select("key", _shard_id(n_shards))
        )
        return cls(
            references,
            counts,
            stage_to_parquet(filters, "line-filters"),
            min_chars,
            min_docs,
            n_shards,
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add documents to the index. Inserts are idempotent; to replace a document's text, delete it first."""
        added = stage_to_parquet(
            _extract_line_references(docs, self.min_chars), "line-references"
        )
        return self._updated(self.references.unionByName(added), added)

    def delete(self, ids: DataFrame) -> "LineIndex":
        """Remove documents by ``doc_id``. Lines they owned are reassigned to the next smallest id."""
        ids = stage_to_parquet(ids.select(doc_id()).distinct(), "deleted-ids")
        removed = self.references.join(ids, "doc_id", "left_semi")
        return self._updated(self.references.join(ids, "doc_id", "left_anti"), removed)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Deduplicate the original text of any documents against the current index. See ``dedup_lines``."""
        return self._without_shared(
            docs,
            stage_to_parquet(
                _extract_line_references(docs, self.min_chars), "line-references"
            ),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. Saving and reloading compacts accumulated updates into plain tables."""
        for name in _TABLE_NAMES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = (lit(getattr(self, name)).alias(name) for name in _SETTING_NAMES)
        self.counts.sparkSession.range(1).select(*settings).write.parquet(
            f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        settings = spark.read.parquet(f"{path}/settings").first().asDict()
        return cls(
            **{name: spark.read.parquet(f"{path}/{name}") for name in _TABLE_NAMES},
            **settings,
        )

    def _repeated(self, counts: DataFrame) -> DataFrame:
        return counts.filter(col("n_docs") >= self.min_docs)

    def _updated(
        self, references: DataFrame, changed_references: DataFrame
    ) -> "LineIndex":
        """Recount the keys in ``changed_references`` and update the filters for those that crossed ``min_docs``."""
        affected_keys = stage_to_parquet(
            changed_references.groupBy("key").agg(count("*").alias("n_docs")),
            "touched-lines",
        )
        old_counts = stage_to_parquet(
            self.counts.join(affected_keys, "key", "left_semi"), "line-counts"
        )
        weights = (
            affected_keys.unionByName(old_counts.drop("owner"))
            .groupBy("key")
            .agg(F.sum("n_docs").alias("n_docs"))
        )
        new_counts = _count_references(
            join_skewed(
                references, stage_to_parquet(weights, "line-weights"), ["key"], "n_docs"
            )
        )
        counts = self.counts.join(affected_keys, "key", "left_anti").unionByName(
            new_counts
        )

        old_keys, new_keys = (
            self._repeated(df).select("key") for df in (old_counts, new_counts)
        )
        inserts = new_keys.subtract(old_keys)
        deletes = old_keys.subtract(new_keys)
        changes = inserts.withColumn("enters", lit(True)).unionByName(
            deletes.withColumn("enters", lit(False))
        )
        filters = self._changed_filters(
            stage_to_parquet(
                changes.select("*", _shard_id(self.n_shards)), "line-changes"
            ),
            counts,
        )
        return dataclasses.replace(
            self, references=references, counts=counts, filters=filters
        )

    def _changed_filters(self, changes: DataFrame, counts: DataFrame) -> DataFrame:
        """Apply the changes to the filters. Missing or full filters are rebuilt to fit from the exact counts."""
        shards = changes.select("shard").distinct()
        stored = stage_to_parquet(
            self.filters.join(shards, "shard", "left_semi"), "line-filters"
        )
        updated = (
            stored.groupBy("shard")
            .cogroup(changes.groupBy("shard"))
            .applyInArrow(_update_filter, _FILTER_SCHEMA)
        )
        updated = stage_to_parquet(updated, "line-filters")
        filters = self.filters.join(shards, "shard", "left_anti").unionByName(
            updated.dropna()
        )
        shards_to_rebuild = updated.filter(col("cells").isNull())
        if shards_to_rebuild.isEmpty():
            return filters
        keys = (
            self._repeated(counts)
            .select("key", _shard_id(self.n_shards))
            .join(shards_to_rebuild, "shard", "left_semi")
        )
        return filters.unionByName(
            stage_to_parquet(_build_filters(keys), "line-filters")
        )

    def _without_shared(self, docs: DataFrame, references: DataFrame) -> DataFrame:
        keys = (
            references.select("key").distinct().select("key", _shard_id(self.n_shards))
        )
        candidates = (
            self.filters.groupBy("shard")
            .cogroup(keys.groupBy("shard"))
            .applyInArrow(_probe_filter, "key binary")
        )
        duplicates = stage_to_parquet(
            self._repeated(self.counts).join(candidates, "key", "left_semi"),
            "shared-lines",
        )
        lines_to_drop = join_skewed(references, duplicates, ["key"], "n_docs").filter(
            col("doc_id") != col("owner")
        )
        min_chars = self.min_chars

        def drop_lines(
            text: bytes, drop_keys: list[bytes] | None
        ) -> tuple[bytes, int, int]:
            lines, drop_keys = text.split(b"\n"), set(drop_keys or ())
            retained_lines = (
                [line for line in lines if _hash_line(line, min_chars) not in drop_keys]
                if drop_keys
                else lines
            )
            return (
                b"\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )

        drop_keys_by_doc = lines_to_drop.groupBy("doc_id").agg(collect_set("key"))
        return join_lookup(
            docs,
            col("doc_id"),
            drop_keys_by_doc,
            lambda drop_keys: row_udf(
                drop_lines, _DEDUP_RESULT_TYPE, text_bytes(), drop_keys
            ),
        )


def dedup_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents from ``text``, except in the one with the smallest id.

    Text is split on line feeds, and lines are compared after stripping ASCII whitespace and lowercasing A-Z. Lines
    shorter than ``min_chars`` code points are always kept. Adds ``n_lines`` (the original count) and ``n_dropped``.

    Null text counts as one empty line and is returned as an empty string; long texts are not truncated. Rows with
    the same id count as one document, so duplicate rows are not deduplicated against each other, and every row is
    returned. Rows with a null id keep all their lines and do not affect other rows. Other columns are preserved
    unless an output column has the same name. Empty input returns no rows.
    """
    index = LineIndex.build(docs, min_chars, min_docs)
    return index._without_shared(docs, index.references)
