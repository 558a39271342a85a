"""Repeated substring detection by merging per-shard Burrows-Wheeler transforms (Holt and McMillan, 2014).

Suffixes are sorted only within a shard, which is small enough to fit in the CPU cache. The merge reads only
the BWTs. As in Egidi and Manzini (2017), it skips rows whose position is already final and computes the
longest common prefix (LCP) array as a by-product.
"""

from collections.abc import Sequence

import numpy as np

from seasonloom.llm.batches import balanced_slices, sizes_to_offsets, concat_ranges

WORD_BYTES = 8

# A 64-bit sort key packs four row indices when sorting a shard, or three when merging.
MAX_SHARD_BYTES = 2**16
MAX_MERGE_BYTES = 2**21


def pack_uint64_words(data: np.ndarray) -> np.ndarray:
    """Pack each 8-byte window into a big-endian uint64, which preserves lexicographic order."""
    return np.ndarray(len(data) - WORD_BYTES + 1, ">u8", data, strides=(1,)).astype(
        np.uint64
    )


def _split_tied_blocks(
    keys: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal sorted keys into blocks. Return the block-start mask, each block's first slot, and the tied indices."""
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
    return (
        is_boundary[:-1],
        np.maximum.accumulate(slots * is_boundary[:-1]),
        np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:])),
    )


def transform(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of a cyclic text, with rows sorted by at least their first ``depth`` bytes."""
    size, prefix_len = len(text), 6
    slots = np.arange(size)
    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.uint64)
    tied_suffixes, prefixes = (
        slots,
        pack_uint64_words(np.resize(text, size + WORD_BYTES - 1)) >> 16,
    )
    while True:
        keys = np.sort(prefixes << 16 | tied_suffixes.view(np.uint64))
        suffix_array[slots] = tied_suffixes = (keys & 0xFFFF).view(np.int64)
        _, ranks[tied_suffixes], tied_idx = _split_tied_blocks(keys >> 16, slots)
        if prefix_len >= depth or not len(tied_idx):
            return text[suffix_array - 1], suffix_array
        slots, tied_suffixes = slots[tied_idx], tied_suffixes[tied_idx]
        second_rank, third_rank = (
            ranks.take(tied_suffixes + offset, mode="wrap")
            for offset in (prefix_len, 2 * prefix_len)
        )
        prefixes, prefix_len = (
            ranks[tied_suffixes] << 32 | second_rank << 16 | third_rank,
            3 * prefix_len,
        )


def merge(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the rows of several BWTs by their first ``depth`` bytes. Rows are numbered consecutively across shards.

    Returns the row indices in merged order and the LCP of each row with the previous one. The LCP is capped at
    ``depth``, and shorter values are rounded down to whole 8-byte words. Row order within a shard is preserved.

    Rows with a common prefix form a block. Each pass splits the blocks by the block of the suffix one word later,
    which extends the sorted prefix by one word. The pass that separates two rows determines their LCP.
    """
    shard_offsets = sizes_to_offsets([len(shard) for shard in transforms])
    # Map each row to the row of the suffix one byte later, whose last column is this row's first byte.
    successor = np.concatenate(
        [
            shard.argsort(kind="stable") + offset
            for shard, offset in zip(transforms, shard_offsets)
        ]
    )
    words = np.concatenate(transforms)[successor].astype(np.uint64)
    word_successor = successor
    for bits in (8, 16, 32):
        words = words << bits | words[word_successor]
        word_successor = word_successor[word_successor]

    # Each shard's words are already sorted, so the stable sort only has to merge these runs.
    interleave = rows = words.argsort(kind="stable")
    slots = np.arange(len(rows))
    block_ids = np.empty(len(rows), np.int64)
    is_start, block_ids[rows], tied_idx = _split_tied_blocks(words[rows], slots)
    lcp = np.where(is_start, 0, depth)
    for prefix_len in range(WORD_BYTES, depth, WORD_BYTES):
        slots = slots[tied_idx]
        rows = rows[tied_idx]
        was_start = is_start[tied_idx]
        next_rows = (
            word_successor[rows]
            if prefix_len + WORD_BYTES <= depth
            else _follow_successors(successor, rows, depth - prefix_len)
        )
        keys = np.sort(
            block_ids[rows] << 42 | block_ids[next_rows] << 21 | rows, kind="stable"
        )
        interleave[slots] = rows = keys & (MAX_MERGE_BYTES - 1)
        is_start, block_ids[rows], tied_idx = _split_tied_blocks(keys >> 21, slots)
        lcp[slots[is_start & ~was_start]] = prefix_len
    return interleave, lcp


def _follow_successors(
    successor: np.ndarray, rows: np.ndarray, steps: int
) -> np.ndarray:
    for _ in range(steps):
        rows = successor[rows]
    return rows


def repeated_runs(
    texts: Sequence[bytes], weights: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return ``(text_index, start, end)`` for each run of positions where a repeated ``length``-byte substring starts.

    ``weights`` gives the occurrence count of each text. Each text must have ``length`` to ``2 * length`` bytes,
    and the total must not exceed ``MAX_MERGE_BYTES``. An interval of merged rows with an LCP of ``length`` bytes
    contains all occurrences of one substring.
    """
    sizes = np.fromiter(map(len, texts), np.int64)
    if sizes.sum() > MAX_MERGE_BYTES:
        raise ValueError("Too much text for one merge.")
    shard_bytes = MAX_SHARD_BYTES - 2 * length
    # Adjacent texts tend to be similar. Distributing them round-robin across shards keeps each shard fast to sort.
    text_order = np.argsort(
        np.arange(len(texts)) % (sizes.sum() // shard_bytes + 1), kind="stable"
    )
    data, sizes = (
        np.frombuffer(b"".join(texts[i] for i in text_order), np.uint8),
        sizes[text_order],
    )
    offsets = sizes_to_offsets(sizes)
    bounds = [
        (offsets[rows.start], offsets[rows.stop])
        for rows in balanced_slices(sizes, shard_bytes)
    ]
    shards = [transform(data[start:end], length) for start, end in bounds]
    interleave, lcp = merge([last_column for last_column, _ in shards], length)
    positions = np.concatenate(
        [suffix_array + start for (_, suffix_array), (start, _) in zip(shards, bounds)]
    )[interleave]

    # Substrings that cross a text boundary get zero weight.
    position_weights = np.zeros(len(data), np.int8)
    position_weights[concat_ranges(offsets[:-1], sizes - length + 1)] = np.repeat(
        np.minimum(weights[text_order], 2), sizes - length + 1
    )
    valid_rows = np.flatnonzero(position_weights[positions])
    interval_ids = np.cumsum(lcp < length)[valid_rows]
    positions = positions[valid_rows]
    is_repeated = np.zeros(len(data) + 1, bool)
    is_repeated[positions + 1] = (
        np.bincount(interval_ids, position_weights[positions])[interval_ids] > 1
    )
    starts, ends = np.flatnonzero(is_repeated[1:] != is_repeated[:-1]).reshape(-1, 2).T
    text_idx = offsets.searchsorted(starts, "right") - 1
    return text_order[text_idx], starts - offsets[text_idx], ends - offsets[text_idx]
