"""Minimizer-based text segmentation: identical byte windows always fall in segments with the same anchor.

A window's anchor is its minimizer: the smallest hash among its fixed-length substrings. It depends only on
the window's content, and adjacent windows usually share the same anchor.
"""

import numpy as np

from seasonloom.llm.batches import concat_ranges
from seasonloom.llm.bwt import WORD_BYTES, pack_uint64_words

_WINDOWS_PER_STEP = 2**14
# The multipliers of the SplitMix64 finalizer.
_MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes *= _MIX[0]
    hashes ^= hashes >> 31
    return hashes


def _compute_anchors(data: np.ndarray, length: int, anchor_length: int) -> np.ndarray:
    """Compute each window's anchor. Both the substring hashes and the sliding minima are built by span doubling."""
    hashes = _mix_hashes(pack_uint64_words(data))
    span = WORD_BYTES
    while step := min(span, anchor_length - span):
        hashes = _mix_hashes(hashes[:-step] * _MIX[1] + hashes[step:])
        span = span + step
    while step := min(span - anchor_length + 1, length - span):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes.view(np.int64)


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Split texts into segments of at most ``length`` consecutive windows that share an anchor.

    Returns ``(text_indices, starts, window_counts, anchors)``, where starts are positions in ``data``.
    Every window fully contained in one text belongs to exactly one segment.
    """
    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    previous_anchor = None
    for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_STEP):
        chunk_anchors = _compute_anchors(
            data[chunk_start : chunk_start + _WINDOWS_PER_STEP + length - 1],
            length,
            anchor_length,
        )
        change_indices = np.flatnonzero(
            np.concatenate(
                [
                    [chunk_anchors[0] != previous_anchor],
                    chunk_anchors[1:] != chunk_anchors[:-1],
                ]
            )
        )
        change_points.append(chunk_start + change_indices)
        anchors.append(chunk_anchors[change_indices])
        previous_anchor = chunk_anchors[-1]
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)

    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    bounds = np.sort(np.concatenate([change_points, offsets, window_ends]))
    text_indices = offsets[:-1].searchsorted(bounds[:-1], "right") - 1
    n_segments = np.where(
        bounds[:-1] < window_ends[text_indices], -(-np.diff(bounds) // length), 0
    )
    interval_indices = np.repeat(np.arange(len(n_segments)), n_segments)
    starts = bounds[interval_indices] + length * concat_ranges(
        np.zeros_like(n_segments), n_segments
    )
    window_counts = np.minimum(length, bounds[interval_indices + 1] - starts)
    return (
        text_indices[interval_indices],
        starts,
        window_counts,
        anchors[change_points.searchsorted(starts, "right") - 1],
    )


def may_repeat_itself(segment: bytes, length: int) -> bool:
    """Check whether a segment may contain duplicate windows, which requires the bytes they all overlap to recur."""
    last_start = len(segment) - length
    return segment.find(segment[last_start:length], last_start + 1) >= 0
