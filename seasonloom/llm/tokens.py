"""Batch tokenization with a byte-level BPE that encodes each distinct word only once."""

import itertools
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from seasonloom.llm.batches import (
    buffers_to_strings,
    strings_to_buffers,
    sizes_to_offsets,
    text_slices,
)

_WORDS_PER_STRING = 256
_BYTES_PER_CALL = 2**17


def resolve_vocabulary_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` in the ``TOKENIZER_DIR`` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Give the path of {default_name}, or set TOKENIZER_DIR to its folder."
        )
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces known to follow a visible character. No byte-level token crosses these boundaries.

    Only visible ASCII and two-byte characters from U+00C0 upward are recognized; none of them is whitespace.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = is_visible[:-1] & (data[1:] == 0x20)
    return starts


class BatchTokenizer:
    """Batch encoder for a ``tokenizers`` JSON definition. Its ids match encoding with ``add_special_tokens=False``."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        # A byte-level vocabulary represents each byte as one character.
        self.token_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int32)
        for token, token_id in self.tokenizer.get_vocab().items():
            self.token_bytes[token_id] = len(token)

    @staticmethod
    def check(definition: str) -> None:
        """Validate that words can be encoded independently: the text must be unmodified and split by the default regex."""
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        modifies_text = pre_tokenizer.get("add_prefix_space") or any(
            map(config.get, ("normalizer", "truncation", "padding"))
        )
        has_unsupported_tokens = any(
            token["lstrip"]
            or token["rstrip"]
            or " " in token["content"]
            or not token["content"].isascii()
            for token in config["added_tokens"]
        )
        if not is_byte_level or modifies_text or has_unsupported_tokens:
            raise ValueError("The tokenizer must be a plain byte-level BPE.")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Words are concatenated for encoding, then split again by token byte length."""
        data, offsets = strings_to_buffers(words)
        is_boundary = ~_find_word_starts(data)[offsets]
        is_boundary[::_WORDS_PER_STRING] = True
        strings = buffers_to_strings(data, offsets[is_boundary])
        encoded = (
            encoding.ids
            for rows in text_slices(strings, _BYTES_PER_CALL)
            for encoding in self.tokenizer.encode_batch_fast(
                strings[rows].to_pylist(), add_special_tokens=False
            )
        )
        ids = np.fromiter(itertools.chain.from_iterable(encoded), np.uint32)
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(self.token_bytes[ids]).searchsorted(offsets), ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = strings_to_buffers(texts)
        starts = _find_word_starts(data)
        starts[offsets] = True
        starts = np.flatnonzero(starts)
        words = buffers_to_strings(data, starts).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[starts.searchsorted(offsets)],
        )
