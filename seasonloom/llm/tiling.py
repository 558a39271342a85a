"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_INITIAL_SEARCH_LENGTH = 20


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


def karp_rabin_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Compute the polynomial hash, modulo 2**64, of each token window as a rescaled difference of prefix sums."""
    if len(tokens) < length:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(
        tokens.astype(np.uint64)
        * np.full(len(tokens), _HASH_BASE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    inverse_powers = np.full(
        len(tokens) - length + 1, pow(_HASH_BASE, -1, 2**64), np.uint64
    ).cumprod()
    return (prefix_sums[length:] - prefix_sums[:-length]) * inverse_powers


def _hash_unmarked_windows(
    tokens: np.ndarray, unmarked: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of the windows that contain no marked token."""
    marked_counts = np.concatenate([[0], np.cumsum(~unmarked)])
    starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
    return starts, karp_rabin_hashes(tokens, length)[starts]


def _find_maximal_matches(
    item: np.ndarray,
    text: np.ndarray,
    item_unmarked: np.ndarray,
    text_unmarked: np.ndarray,
    length: int,
) -> Iterator[Tile]:
    """Yield the maximal unmarked matches of at least ``length`` tokens. Hash matches are verified token by token."""

    def tokens_match(item_pos: int, text_pos: np.ndarray) -> np.ndarray:
        return (
            item_unmarked[item_pos]
            & text_unmarked[text_pos]
            & (item[item_pos] == text[text_pos])
        )

    text_starts, text_hashes = _hash_unmarked_windows(text, text_unmarked, length)
    order = text_hashes.argsort()
    text_starts, text_hashes = text_starts[order], text_hashes[order]
    item_starts, item_hashes = _hash_unmarked_windows(item, item_unmarked, length)
    lows, highs = (
        text_hashes.searchsorted(item_hashes, side) for side in ("left", "right")
    )
    for start, low, high in np.column_stack([item_starts, lows, highs])[
        lows < highs
    ].tolist():
        candidates, match_length = text_starts[low:high], 0
        candidates = candidates[~tokens_match(start - 1, candidates - 1)]
        while len(candidates):
            can_extend = tokens_match(start + match_length, candidates + match_length)
            if match_length >= length:
                yield from (
                    Tile(start, text_start, match_length)
                    for text_start in candidates[~can_extend].tolist()
                )
            candidates, match_length = candidates[can_extend], match_length + 1


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, until no run has at least ``min_match`` tokens.

    Tiles do not overlap in either sequence and may appear in a different order in each. Ties are broken by the
    earliest start in the item, then in the text. The search length is halved on each pass, so long matches are
    found first and the many short ones are enumerated only for tokens that are still unmarked.
    """
    # Append a marked sentinel token, which stops matches at both ends of a sequence.
    item, text = np.append(item, 0), np.append(text, 0)
    item_unmarked = np.arange(len(item)) < len(item) - 1
    text_unmarked = np.arange(len(text)) < len(text) - 1
    tiles, length = [], 2 * max(_INITIAL_SEARCH_LENGTH, min_match)
    while length > min_match and item_unmarked.sum() >= min_match:
        length = max(length // 2, min_match)
        queue = sorted(
            (-match.length, match)
            for match in _find_maximal_matches(
                item, text, item_unmarked, text_unmarked, length
            )
        )
        while queue and item_unmarked.sum() >= length:
            match = heapq.heappop(queue)[1]
            item_slice, text_slice = (
                slice(start, start + match.length) for start in match[:2]
            )
            unmarked = item_unmarked[item_slice] & text_unmarked[text_slice]
            if unmarked.all():
                item_unmarked[item_slice] = text_unmarked[text_slice] = False
                tiles.append(match)
                continue
            # A longer tile occludes part of this match, so requeue the unmarked fragments.
            for before, after in itertools.pairwise(
                [-1, *np.flatnonzero(~unmarked).tolist(), match.length]
            ):
                fragment = Tile(
                    match.item_start + before + 1,
                    match.text_start + before + 1,
                    after - before - 1,
                )
                if fragment.length >= length:
                    heapq.heappush(queue, (-fragment.length, fragment))
    return tiles
