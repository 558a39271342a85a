"""Helpers for processing Arrow string batches as flat NumPy arrays, in chunks of bounded byte size."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def balanced_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split items into contiguous slices of similar total size. A slice may exceed ``max_size`` by under one item."""
    offsets = sizes_to_offsets(sizes)
    n_slices = max(1, math.ceil(offsets[-1] / max_size))
    split_points = np.searchsorted(
        offsets, np.arange(n_slices) * (offsets[-1] / n_slices)
    )
    return itertools.starmap(
        slice,
        itertools.pairwise(np.unique(np.append(split_points, len(sizes))).tolist()),
    )


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return balanced_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' bytes and their offsets into it. Strings must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``strings_to_buffers``. Offsets must fall on UTF-8 character boundaries."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def digests_to_uint64_pairs(digests: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert 16-byte digests to an ``(n, 2)`` array of unsigned 64-bit integers."""
    if isinstance(digests, pa.ChunkedArray):
        digests = digests.combine_chunks()
    return (
        strings_to_buffers(digests)[0].view("<u8").reshape(-1, 2)
        if len(digests)
        else np.empty((0, 2), np.uint64)
    )
