"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

A single Burrows-Wheeler transform (BWT) of the corpus would need a shuffle for each refinement of its interleave.
Instead, windows are partitioned by anchor so that all copies of a string land in one task, and each task merges
the BWTs of its own shards. Partitioning only determines which windows are compared; every repeat is detected
from a merged BWT.
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    transform,
)

from seasonloom.functions.columns import let
from seasonloom.llm.anchors import split_into_segments, may_repeat_itself
from seasonloom.llm.batches import strings_to_buffers, text_slices
from seasonloom.llm.bwt import WORD_BYTES, repeated_runs
from seasonloom.llm.frames import document_key, text_bytes, join_lookup
from seasonloom.llm.tasks import row_udf
from seasonloom.runtime import join_skewed, repartition_by_key, stage_to_parquet

MAX_WINDOW_LENGTH = 1024
# Maximum total size of one anchor's segments in a single merge.
MAX_ANCHOR_BYTES = 2**19

_MERGE_BYTES = 3 * 2**16 - 2**13
_MAX_SLICE_BYTES = 2**22
_TEXT_KEY = ("major", "minor")
_SEGMENT_KEY = ("anchor", "digest")
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_DEDUP_RESULT_TYPE = pa.struct(
    [("kept", pa.binary()), ("removed", pa.list_(_SPAN_TYPE))]
)


def _build_segments(texts: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Split texts into segments and return each one's position, anchor and digest, without its bytes."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["bytes"], _MAX_SLICE_BYTES):
                data, offsets = strings_to_buffers(batch["bytes"][rows])
                text_idx, starts, windows, anchors = split_into_segments(
                    data, offsets, length, anchor_length
                )
                slices = map(
                    slice, starts.tolist(), (starts + windows + length - 1).tolist()
                )
                contents = list(map(data.tobytes().__getitem__, slices))
                digests = np.fromiter(
                    map(xxhash.xxh3_64_intdigest, contents), np.uint64
                ).view(np.int64)
                periodic = np.fromiter(
                    map(may_repeat_itself, contents, itertools.repeat(length)), bool
                )
                columns = {
                    name: batch[name][rows].take(text_idx)
                    for name in (*_TEXT_KEY, "weight")
                }
                position = {
                    "offset": (starts - offsets[text_idx]).astype(np.int32),
                    "windows": windows.astype(np.int32),
                }
                yield pa.record_batch(
                    columns
                    | position
                    | {"anchor": anchors, "digest": digests, "periodic": periodic}
                )

    schema = "major long, minor long, weight long, offset int, windows int, anchor long, digest long, periodic boolean"
    return stage_to_parquet(texts.mapInArrow(segment_batches, schema), "segments")


def _filter_candidate_segments(segments: DataFrame, max_segments: int) -> DataFrame:
    """Drop segments that cannot contain a repeat, and flag those with a skewed anchor as ``crowded``."""
    occurrences = F.sum(col("weight") + col("periodic").cast("int")).alias("sightings")
    anchors = segments.groupBy("anchor").agg(occurrences, count("*").alias("rows"))
    shared = anchors.filter("sightings > 1").select(
        "anchor", "rows", (col("rows") > max_segments).alias("crowded")
    )
    candidates = join_skewed(
        segments.drop("periodic"),
        stage_to_parquet(shared, "shared-anchors"),
        ["anchor"],
        "rows",
    )
    return stage_to_parquet(candidates, "candidate-segments")


def _fetch_distinct_segments(
    candidates: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Deduplicate segments, summing their weights and fetching the bytes from one copy of each."""
    metadata_cols = (*_SEGMENT_KEY, "crowded", "weight", "rows")
    distinct = candidates.groupBy(*_SEGMENT_KEY, "crowded", "windows").agg(
        F.sum("weight").alias("weight"),
        count("*").alias("rows"),
        F.min(struct(*_TEXT_KEY, "offset")).alias("copy"),
    )
    request_list = collect_list(struct(*metadata_cols, "copy.offset", "windows")).alias(
        "wanted"
    )
    requests = distinct.groupBy(
        *(col("copy")[name].alias(name) for name in _TEXT_KEY)
    ).agg(request_list)

    def extract_segments(text: Column) -> Column:
        def extract_segment(request: Column) -> Column:
            content = substring(
                text, request["offset"] + 1, request["windows"] + (length - 1)
            )
            return struct(
                *(request[name].alias(name) for name in metadata_cols),
                content.alias("bytes"),
            )

        return transform("wanted", extract_segment)

    joined = texts.drop("weight").join(requests, list(_TEXT_KEY))
    return stage_to_parquet(
        joined.select(inline(let(col("bytes"), extract_segments))), "distinct-segments"
    )


def _merge_by_anchor(segments: DataFrame, length: int) -> DataFrame:
    """Find the runs of repeated windows in each segment. Each merge spans a few shards and never splits an anchor."""

    def search_block(block: list[tuple]) -> pa.RecordBatch:
        anchors, digests, row_counts, weights, contents = zip(*block)
        segment_idx, starts, ends = repeated_runs(contents, np.array(weights), length)
        keys = {"anchor": anchors, "digest": digests, "rows": row_counts}
        columns = {
            name: np.array(values, np.int64)[segment_idx]
            for name, values in keys.items()
        }
        return pa.record_batch(columns | {"start": starts, "end": ends})

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        block, block_bytes = [], 0
        # Deduplicate: repeated input rows emit a segment more than once, but its weight already counts them all.
        for row, _ in itertools.groupby(rows):
            if block_bytes >= _MERGE_BYTES and row[0] != block[-1][0]:
                yield search_block(block)
                block, block_bytes = [], 0
            block.append(row)
            block_bytes += len(row[-1])
        if block:
            yield search_block(block)

    partitioned = repartition_by_key(
        segments.select(*_SEGMENT_KEY, "rows", "weight", "bytes"), "anchor"
    )
    schema = "anchor long, digest long, rows long, start long, end long"
    return partitioned.sortWithinPartitions(*_SEGMENT_KEY).mapInArrow(
        search_partition, schema
    )


def _find_repeated_windows(
    texts: DataFrame, length: int, anchor_lengths: Sequence[int], max_segments: int
) -> DataFrame:
    """Return the runs ``[start, end)`` of positions where a repeated window starts, for keyed and weighted texts.

    The distinct segments of skewed anchors, such as boilerplate in many contexts, are processed recursively as a
    smaller corpus, using longer anchors to spread them across partitions. The last anchor is the whole window, so
    all windows that share it are equal.
    """
    anchor_length, *remaining_lengths = anchor_lengths
    candidates = _filter_candidate_segments(
        _build_segments(texts, length, anchor_length), max_segments
    )
    distinct = _fetch_distinct_segments(candidates, texts, length)
    skewed = distinct.filter("crowded")
    if remaining_lengths and not skewed.isEmpty():
        skewed_texts = skewed.select(*_SEGMENT_KEY, "weight", "bytes").toDF(
            *_TEXT_KEY, "weight", "bytes"
        )
        skewed_runs = _find_repeated_windows(
            skewed_texts, length, remaining_lengths, max_segments
        ).toDF(*_SEGMENT_KEY, "start", "end")
        skewed_runs = skewed_runs.join(
            skewed.select(*_SEGMENT_KEY, "rows").distinct(), list(_SEGMENT_KEY)
        )
        runs = _merge_by_anchor(distinct.filter("NOT crowded"), length).unionByName(
            skewed_runs.distinct()
        )
    else:
        runs = _merge_by_anchor(distinct, length)
    occurrences = candidates.select(*_SEGMENT_KEY, *_TEXT_KEY, "offset")
    joined = join_skewed(
        occurrences, stage_to_parquet(runs, "repeated-runs"), _SEGMENT_KEY, "rows"
    )
    return joined.select(
        *_TEXT_KEY,
        *((col("offset") + col(name)).alias(name) for name in ("start", "end")),
    )


def _remove_spans(
    text: bytes, bounds: list[int] | None
) -> tuple[bytes, list[tuple[int, int]]]:
    """Merge overlapping or adjacent spans and remove them. ``bounds`` is flattened (start, end) pairs sorted by start."""
    if not bounds:
        return text, []
    starts, ends = np.array(bounds[::2]), np.maximum.accumulate(bounds[1::2])
    has_gap = starts[1:] > ends[:-1]
    starts, ends = (
        starts[np.append(True, has_gap)].tolist(),
        ends[np.append(has_gap, True)].tolist(),
    )
    remaining = b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
    return remaining, list(zip(starts, ends))


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, max_anchor_bytes: int = MAX_ANCHOR_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs elsewhere in the corpus.

    Adds ``kept``, the remaining UTF-8 bytes, and ``removed``, the maximal removed spans as byte offsets. A span
    boundary may fall inside a character. All occurrences are removed, so no tie-breaking is needed. Occurrences
    may overlap and may be in the same document, but never cross a document boundary. Segments with the same anchor
    and 64-bit digest are assumed to be equal. Lowering ``max_anchor_bytes`` affects only performance.

    Null text is treated as empty, text shorter than ``length`` bytes is unchanged, and long text is not truncated.
    Every row is a separate document regardless of its id, even a null one, so repeated rows count as duplicates.
    Other columns are preserved unless an output column has the same name. Empty input returns no rows.
    """
    if not WORD_BYTES <= length <= MAX_WINDOW_LENGTH:
        raise ValueError(
            f"The length must be {WORD_BYTES} to {MAX_WINDOW_LENGTH} bytes."
        )
    key = document_key()
    texts = docs.select(
        *(key[name] for name in _TEXT_KEY), lit(1).cast("long"), text_bytes()
    )
    anchor_lengths = sorted(
        {max(WORD_BYTES, int(fraction * length)) for fraction in (0.16, 0.8, 1)}
    )
    max_segments = min(max_anchor_bytes, MAX_ANCHOR_BYTES) // (2 * length)
    runs = _find_repeated_windows(
        texts.toDF(*_TEXT_KEY, "weight", "bytes"), length, anchor_lengths, max_segments
    )

    span_bounds = flatten(
        sort_array(collect_set(array("start", col("end") + (length - 1))))
    )
    spans = stage_to_parquet(
        runs.groupBy(struct(*_TEXT_KEY).alias("key")).agg(span_bounds.alias("bounds")),
        "repeated-spans",
    )
    return join_lookup(
        docs,
        key,
        spans,
        lambda bounds: row_udf(_remove_spans, _DEDUP_RESULT_TYPE, text_bytes(), bounds),
    )
