"""Subword segmentation lattices, and the forward algorithm for summing over all segmentations of a word."""

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from seasonloom.llm.batches import (
    balanced_slices,
    strings_to_buffers,
    sizes_to_offsets,
    concat_ranges,
)

# Longer runs without whitespace are split into several words, which bounds the size and depth of a lattice.
MAX_WORD_BYTES = 4096


def read_vocabulary(path: Path) -> list[bytes]:
    """Read the pieces of a ``.tiktoken`` rank file, adding any missing single bytes so every word can be segmented."""
    pieces = [
        base64.b64decode(line.split()[0])
        for line in path.read_bytes().splitlines()
        if line
    ]
    return list(
        dict.fromkeys([*filter(None, pieces), *(bytes([byte]) for byte in range(256))])
    )


class PieceTrie:
    """Trie over the reversed bytes of the vocabulary pieces. Node 0 is the root."""

    def __init__(self, pieces: Sequence[bytes]):
        children, node_to_piece = {}, {}
        for piece_id, piece in enumerate(pieces):
            node = 0
            for byte in reversed(piece):
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            node_to_piece[node] = piece_id
        self.n_pieces = len(pieces)
        self.steps = pd.Index(list(children))
        self.pieces = np.array(
            [node_to_piece.get(node, -1) for node in range(len(children) + 1)]
        )

    def matches(
        self, data: np.ndarray, end_positions: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(i, length, piece)`` arrays for pieces of up to ``max_lengths[i]`` bytes ending at ``end_positions[i]``."""
        active = np.arange(len(end_positions))
        nodes = np.zeros(len(end_positions), np.int64)
        length = 0
        while len(active):
            nodes = (
                self.steps.get_indexer(
                    nodes << 8 | data[end_positions[active] - length]
                )
                + 1
            )
            length += 1
            pieces = self.pieces[nodes]
            matched = np.flatnonzero(pieces >= 0)
            yield active[matched], np.full(len(matched), length), pieces[matched]
            extendable = np.flatnonzero((nodes > 0) & (max_lengths[active] > length))
            active = active[extendable]
            nodes = nodes[extendable]


class Lattice:
    """Segmentation lattice for a batch of concatenated non-empty words. States are prefixes and edges are pieces.

    State 0 is the empty prefix shared by all words. The other states are ordered by prefix length and the edges
    by target state, so each vectorised step advances every word by one byte.
    """

    def __init__(self, trie: PieceTrie, data: np.ndarray, sizes: np.ndarray):
        prefix_lengths = concat_ranges(np.ones_like(sizes), sizes)
        end_positions = prefix_lengths.astype(
            np.min_scalar_type(prefix_lengths.max())
        ).argsort(kind="stable")
        position_to_state = np.empty(len(data), np.int64)
        position_to_state[end_positions] = np.arange(1, len(data) + 1)
        sorted_lengths = prefix_lengths[end_positions]

        match_columns = [
            np.concatenate(column)
            for column in zip(*trie.matches(data, end_positions, sorted_lengths))
        ]
        edge_order = match_columns[0].argsort(kind="stable")
        prefix_idx, lengths, self.pieces = (
            column[edge_order] for column in match_columns
        )
        self.sources = np.where(
            lengths == sorted_lengths[prefix_idx],
            0,
            position_to_state[end_positions[prefix_idx] - lengths],
        )
        self.targets = prefix_idx + 1
        self.finals = position_to_state[sizes.cumsum() - 1]
        self.first_edges = sizes_to_offsets(np.bincount(self.targets))
        bounds = (1 + np.cumsum(np.bincount(sorted_lengths))).tolist()
        self.levels = list(zip(bounds, bounds[1:]))

    def _edges_into(self, first_state: int, end_state: int) -> slice:
        return slice(self.first_edges[first_state], self.first_edges[end_state])

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Return forward log-probabilities indexed by ``[model, state]``, summed over all segmentations of each prefix."""
        alpha = np.zeros((len(log_probs), len(self.first_edges) - 1))
        for start, end in self.levels:
            edges = self._edges_into(start, end)
            path_scores = alpha.take(self.sources[edges], axis=1) + log_probs.take(
                self.pieces[edges], axis=1
            )
            alpha[:, start:end] = np.logaddexp.reduceat(
                path_scores, self.first_edges[start:end] - edges.start, axis=1
            )
        return alpha

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return log-likelihoods indexed by ``[model, word]`` under the unigram models ``log_probs[model, piece]``."""
        return self._forward(log_probs)[:, self.finals]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under one model, weighting each segmentation by its posterior.

        Each word's count is propagated backward from its final state and split across the incoming edges in
        proportion to their contribution to the forward probability.
        """
        alpha = self._forward(log_probs[None])[0]
        edge_weights = np.exp(
            alpha[self.sources] + log_probs[self.pieces] - alpha[self.targets]
        )
        state_counts = np.zeros(len(alpha))
        state_counts[self.finals] = word_counts
        for level in reversed(self.levels):
            edges = self._edges_into(*level)
            edge_weights[edges] *= state_counts[self.targets[edges]]
            state_counts[self.sources[edges]] += edge_weights[edges]
        return np.bincount(self.pieces, edge_weights, len(log_probs))


def build_lattices(
    trie: PieceTrie, words: pa.Array, max_bytes: int
) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Split ``words`` into batches of about ``max_bytes`` and yield ``(word_indices, lattice)`` for each batch."""
    data, offsets = strings_to_buffers(words)
    n_chunks = -(-np.diff(offsets) // MAX_WORD_BYTES)
    word_idx = np.repeat(np.arange(len(words)), n_chunks)
    bounds = np.append(
        offsets[word_idx]
        + MAX_WORD_BYTES * concat_ranges(np.zeros_like(n_chunks), n_chunks),
        len(data),
    )
    sizes = np.diff(bounds)
    for rows in balanced_slices(sizes, max_bytes):
        yield word_idx[rows], Lattice(
            trie, data[bounds[rows.start] : bounds[rows.stop]], sizes[rows]
        )
