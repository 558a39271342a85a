"""Benchmark contamination detection that tolerates reordered passages and inserted text."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from seasonloom.llm.batches import (
    buffers_to_strings,
    strings_to_buffers,
    sizes_to_offsets,
    concat_ranges,
)
from seasonloom.llm.frames import unique_column_name, text_or_empty
from seasonloom.llm.tasks import batch_udf, share
from seasonloom.llm.tiling import greedy_string_tiling, karp_rabin_hashes
from seasonloom.runtime import stage_to_parquet

# Size of the benchmark text in one broadcast block. Its index is about six times as large.
MAX_BLOCK_BYTES = 2**23

_SLICE_BYTES = 2**21
_UNKNOWN_WORD_ID = -1
_TILE_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("item_start", "text_start", "length")]
)
_MATCHES_TYPE = pa.list_(
    pa.struct(
        [
            ("item_id", pa.int64()),
            ("coverage", pa.float64()),
            ("tiles", pa.list_(_TILE_TYPE)),
        ]
    )
)
_ASCII_SEPARATOR_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else 0x20 for byte in range(256)
)


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into lowercase words and return the flattened words with each text's offset.

    A word is a run of letters, marks and digits. Chinese and Japanese have no spaces, so each character is a word.
    """
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    data, offsets = strings_to_buffers(
        pc.replace_substring_regex(texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 ")
    )
    normalized = np.frombuffer(
        data.tobytes().translate(_ASCII_SEPARATOR_TABLE), np.uint8
    )
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(buffers_to_strings(normalized, offsets))
    )
    return word_lists.flatten(), word_lists.offsets.to_numpy()


class SeedIndex:
    """Inverted index over a block of benchmark items, keyed by seed: the hash of an n-gram of ``min_match`` words."""

    def __init__(self, items: pa.Table, min_match: int, min_coverage: float):
        words, self.offsets = _tokenize_words(items["text"].combine_chunks())
        encoded = words.dictionary_encode()
        self.item_ids = items["item_id"].to_pylist()
        self.min_match = min_match
        self.min_coverage = min_coverage
        self.vocabulary = encoded.dictionary
        self.tokens = encoded.indices.to_numpy()

        starts = concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - min_match + 1, 0)
        )
        hashes = karp_rabin_hashes(self.tokens, min_match)[starts]
        seeds, counts = np.unique(hashes, return_counts=True)
        self.seeds = pd.Index(seeds)
        self.first_places = sizes_to_offsets(counts)
        self.places = starts[hashes.argsort()]

    def _candidates(self, seeds: np.ndarray) -> Iterator[int]:
        """Return the items whose seed coverage reaches ``min_coverage``. Tiles consist of seeds, so this is an upper bound."""
        posting_starts = self.first_places[seeds]
        positions = np.sort(
            self.places[
                concat_ranges(
                    posting_starts, self.first_places[seeds + 1] - posting_starts
                )
            ]
        )
        newly_covered = np.minimum(
            np.diff(positions, prepend=-self.min_match), self.min_match
        )
        items, inverse = np.unique(
            self.offsets.searchsorted(positions, "right") - 1, return_inverse=True
        )
        return items[
            np.bincount(inverse, newly_covered)
            / (self.offsets[items + 1] - self.offsets[items])
            >= self.min_coverage
        ]

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return each text's matches by looking up its seeds and running greedy string tiling on the candidate items."""
        words, offsets = _tokenize_words(texts)
        tokens = (
            pc.index_in(words, self.vocabulary).fill_null(_UNKNOWN_WORD_ID).to_numpy()
        )
        seeds = self.seeds.get_indexer(karp_rabin_hashes(tokens, self.min_match))
        hits = np.flatnonzero(seeds >= 0)
        matches_by_row = [[] for _ in range(len(texts))]
        for row, (start, end) in enumerate(
            itertools.pairwise(hits.searchsorted(offsets).tolist())
        ):
            for item_idx in (
                self._candidates(np.unique(seeds[hits[start:end]]))
                if start < end
                else ()
            ):
                item_tokens = self.tokens[
                    self.offsets[item_idx] : self.offsets[item_idx + 1]
                ]
                tiles = greedy_string_tiling(
                    item_tokens, tokens[offsets[row] : offsets[row + 1]], self.min_match
                )
                coverage = sum(tile.length for tile in tiles) / len(item_tokens)
                if coverage >= self.min_coverage:
                    matches_by_row[row].append(
                        (self.item_ids[item_idx], coverage, sorted(tiles))
                    )
        return pa.array(matches_by_row, _MATCHES_TYPE)


def _match_benchmark_block(
    items: DataFrame, min_match: int, min_coverage: float
) -> Column:
    broadcast_index = share(
        items.sparkSession, SeedIndex(items.toArrow(), min_match, min_coverage)
    )
    return batch_udf(
        lambda texts: broadcast_index.value.matches(texts),
        _MATCHES_TYPE,
        _SLICE_BYTES,
        text_or_empty(),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 5,
    min_coverage: float = 0.5,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Add ``contaminated`` and ``matches``, the benchmark items whose tile coverage is at least ``min_coverage``.

    ``benchmark`` has an integer ``item_id`` and a ``text``. A tile is a run of at least ``min_match`` words shared
    by a document and an item, ignoring case and punctuation. Each match contains ``item_id``, ``coverage`` (the
    fraction of the item's words covered) and ``tiles`` as word positions. All matches are returned, including
    ties, sorted by id.

    The documents are never shuffled, so frequent seeds cannot cause data skew. The benchmark is split by size and
    broadcast in blocks of about ``max_block_bytes``, with one pass over the documents per block.

    Null, empty and too-short texts never match, on either side, and long texts are not truncated. Each document
    is processed independently, regardless of its id or duplicates. Benchmark items are deduplicated and may have
    a null id. Input columns are preserved unless an output column has the same name. Either DataFrame may be empty.
    """
    if min_match < 2 or not 0 < min_coverage <= 1:
        raise ValueError(
            "A tile needs two words or more, and the coverage must be above 0 and at most 1."
        )
    items = stage_to_parquet(
        benchmark.select(
            col("item_id").cast("long"), text_or_empty().alias("text")
        ).distinct(),
        "items",
    )
    n_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1) / max_block_bytes
    )
    matches_col = unique_column_name(docs, "matches")
    for block_idx in range(n_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_idx
        )
        matches = _match_benchmark_block(block, min_match, min_coverage)
        if block_idx:
            docs = stage_to_parquet(docs, "checked-documents")
            matches = concat(matches_col, matches)
        docs = docs.withColumn(matches_col, matches)
    return docs.withColumns(
        {"contaminated": size(matches_col) > 0, "matches": sort_array(matches_col)}
    ).drop(matches_col)
