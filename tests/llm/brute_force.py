"""Brute-force reference implementations of the operators, sharing no code with the production versions."""

import math
import re
from collections import Counter

import xxhash


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text: str | None, size: int = 3) -> int:
    words = split_words(ascii_lower(text or ""))
    shingles = (
        [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
        if words
        else []
    )
    hash_counts = Counter(
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    )
    bit_counts = [
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def hamming_pairs(fingerprints, max_distance: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a > b and ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def component_roots(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def dedup_lines(rows, min_chars: int = 10, min_docs: int = 2) -> list[tuple]:
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= min_chars:
                doc_ids_by_line.setdefault(normalize(line), set()).add(doc_id)
    min_id_by_line = {
        line: min(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= min_docs
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id is None or min_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return results


def find_repeated_offsets(texts: list[bytes], length: int) -> list[list[int]]:
    windows_per_text = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(window for windows in windows_per_text for window in windows)
    return [
        [i for i, window in enumerate(windows) if counts[window] > 1]
        for windows in windows_per_text
    ]


def remove_repeats(
    texts: list[str | None], length: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    encoded = [(text or "").encode() for text in texts]
    results = []
    for text, offsets in zip(encoded, find_repeated_offsets(encoded, length)):
        repeat_mask = bytearray(len(text))
        for start in offsets:
            repeat_mask[start : start + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        results.append(
            (kept_bytes, [match.span() for match in re.finditer(b"\1+", repeat_mask)])
        )
    return results


def greedy_tiles(item: list, text: list, min_match: int) -> list[tuple[int, int, int]]:
    item, text, tiles = list(item), list(text), []

    def get_match_length(i, j):
        size = 0
        while (
            i + size < len(item)
            and j + size < len(text)
            and item[i + size] == text[j + size]
        ):
            size += 1
        return size

    while True:
        matches = [
            (i, j, get_match_length(i, j))
            for i in range(len(item))
            for j in range(len(text))
        ]
        i, j, size = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if size < min_match:
            return tiles
        item[i : i + size], text[j : j + size] = ["used in the item"] * size, [
            "used in the text"
        ] * size
        tiles.append((i, j, size))


def best_fit_bin_loads(lengths, capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def enumerate_segmentations(word: bytes, pieces: list[bytes]) -> list[list[int]]:
    if not word:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(pieces)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :], pieces)
    ]


def word_probability(word: bytes, pieces: list[bytes], probabilities) -> float:
    return sum(
        math.prod(probabilities[piece_id] for piece_id in segmentation)
        for segmentation in enumerate_segmentations(word, pieces)
    )


def quality_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_high_confidence_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
