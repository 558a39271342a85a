"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

The pipeline has three steps: ``tokenize_and_split``, ``assign_sequences`` and ``assemble_sequences``. Token ids
are stored as little-endian uint32 values in a binary column, the format that a data loader memory-maps.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    when,
    xxhash64,
)

from seasonloom.functions.arrays import collect_in_order
from seasonloom.llm.batches import sizes_to_offsets, concat_ranges, text_slices
from seasonloom.llm.best_fit import Placement, best_fit_decreasing
from seasonloom.llm.frames import doc_id, text_or_empty
from seasonloom.llm.tokens import BatchTokenizer, resolve_vocabulary_path
from seasonloom.runtime import broadcast_if_small, stage_to_parquet

WINDOW = 1024

_ID_BYTES = 4
_MAX_SLICE_BYTES = 2**24
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_tokens: np.ndarray, window: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_tokens // window)
    doc_indices = np.repeat(np.arange(len(doc_tokens)), n_pieces)
    starts = window * concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(window, doc_tokens[doc_indices] - starts)
    buffers = [
        None,
        pa.py_buffer(_ID_BYTES * sizes_to_offsets(lengths)),
        pa.py_buffer(token_ids.astype("<u4", copy=False)),
    ]
    piece_tokens = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": piece_tokens,
        }
    )


def tokenize_and_split(
    docs: DataFrame,
    window: int = WINDOW,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of ``window`` tokens plus any remainder.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, ``doc_tokens`` and ``ids``.
    The tokenizer is a byte-level BPE and defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.

    Null or empty text produces only ``end_id``; long texts are split, never truncated. Every row is a separate
    document, including duplicates and rows with a null id. Other columns are ignored. Empty input returns no rows.
    """
    tokenizer_json = resolve_vocabulary_path(
        tokenizer_path, "byte_bpe_50k.json"
    ).read_text(encoding="utf-8")
    BatchTokenizer.check(tokenizer_json)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or BatchTokenizer(tokenizer_broadcast.value)
            for rows in text_slices(batch["text"], _MAX_SLICE_BYTES):
                token_ids, offsets = tokenizer.encode(batch["text"][rows])
                yield _build_piece_batch(
                    batch["doc_id"][rows],
                    np.insert(token_ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                    window,
                )

    return docs.select(doc_id(), text_or_empty().alias("text")).mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def _rank_within_length(pieces: DataFrame, max_group_size: int) -> DataFrame:
    """Add a zero-based ``rank`` within each group of equal-length pieces.

    Lengths can be heavily skewed, so pieces are ranked within hash buckets and then offset by the cumulative
    bucket sizes. This limits the window partitions in both steps to about ``sqrt(max_group_size)`` rows.
    """
    bucket = pmod(xxhash64("doc_id", "start"), lit(math.isqrt(max_group_size) + 1))
    bucketed = pieces.withColumn("bucket", bucket)
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - col("count")
    offsets_df = (
        bucketed.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", bucket_offset.alias("before"))
    )
    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("length", "bucket").orderBy(*pieces.columns)
        )
        - 1
    )
    ranked = bucketed.withColumn("place", rank_in_bucket).join(
        offsets_df, ["length", "bucket"]
    )
    return ranked.select(*pieces.columns, (col("before") + col("place")).alias("rank"))


def assign_sequences(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``tokenize_and_split``. The ``ids`` column is optional.

    Packing is global, but only the length histogram is collected to the driver. Sequences are numbered from 0
    and filled contiguously. Ties between equal-length pieces are broken by a hash of ``doc_id`` and ``start``,
    so the result does not depend on the partitioning.
    """
    pieces = stage_to_parquet(pieces, "pieces")
    histogram = dict(pieces.groupBy("length").count().collect())
    if max(histogram, default=0) > window:
        raise ValueError(f"There are pieces of more than {window} tokens.")
    placement_rows = np.array(best_fit_decreasing(histogram, window), np.int64).reshape(
        -1, len(Placement._fields)
    )
    placements = pieces.sparkSession.createDataFrame(
        pa.table(list(placement_rows.T), Placement._fields)
    )

    ranked = _rank_within_length(pieces, max(histogram.values(), default=0)).join(
        broadcast_if_small(placements), "length"
    )
    assigned_pieces = ranked.filter("first_rank <= rank AND rank < end_rank")
    return assigned_pieces.select(
        *pieces.columns,
        expr("first_window + (rank - first_rank) DIV per_window").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % per_window * length").alias(
            "offset"
        ),
    )


def assemble_sequences(
    assigned_pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, the piece ``offsets`` (for attention masks) and ``ids``.

    ``ids`` is padded to ``window`` unless the token count is a power of two, which is already a valid batch shape.
    """
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list("offset")).alias("offsets"),
        aggregate(
            collect_in_order("ids", "offset"),
            lit(b""),
            lambda acc, ids: concat(acc, ids),
        ).alias("ids"),
    )
    padded = rpad("ids", _ID_BYTES * window, lit(pad_id.to_bytes(_ID_BYTES, "little")))
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    )
