"""Language identification with one unigram model per language over a shared, fixed subword vocabulary.

A text's likelihood is marginalised over all of its segmentations into vocabulary pieces. Pieces never span
whitespace, so the likelihood factorises over words and each distinct word is scored only once.
"""

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from seasonloom.llm.batches import text_slices
from seasonloom.llm.frames import text_or_empty, with_struct_fields
from seasonloom.llm.lattice import PieceTrie, build_lattices, read_vocabulary
from seasonloom.llm.tasks import batch_udf, share, sum_over_batches
from seasonloom.llm.tokens import resolve_vocabulary_path
from seasonloom.runtime import repartition_by_key, stage_to_parquet

UNDETERMINED = "und"
# Caps the broadcast model at about 100 MB.
MAX_LANGUAGES = 500

# Interpolate each model with the mean of all models and a uniform distribution, so no single piece rules out a language.
_POOLED_SHARE, _UNIFORM_SHARE = 0.02, 0.001
_MAX_SLICE_BYTES = 2**24
_MAX_LATTICE_CELLS = 2**20
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, lowercased and space-prefixed, and the word and text index of each occurrence."""
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    encoded = word_lists.flatten().dictionary_encode()
    distinct_words = pc.utf8_replace_slice(pc.utf8_lower(encoded.dictionary), 0, 0, " ")
    return (
        distinct_words,
        encoded.indices.to_numpy(),
        word_lists.value_parent_indices().to_numpy(),
    )


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """Unigram models with ``log_probs[language, piece]`` and ``log_priors[language]``. ``languages`` is sorted."""

    languages: list[str]
    trie: PieceTrie
    log_probs: np.ndarray
    log_priors: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods indexed by ``[language, text]``."""
        words, word_idx, text_idx = _tokenize_words(texts)
        scores = np.zeros((len(self.languages), len(words)))
        for lattice_word_idx, lattice in build_lattices(
            self.trie, words, _MAX_LATTICE_CELLS // (8 + len(self.languages))
        ):
            np.add.at(
                scores,
                np.s_[:, lattice_word_idx],
                lattice.log_likelihoods(self.log_probs),
            )
        return np.array(
            [
                np.bincount(text_idx, word_scores[word_idx], len(texts))
                for word_scores in scores
            ]
        )

    def classify(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        if self.languages and has_letter.any():
            log_joint = (
                self.log_likelihoods(texts.filter(has_letter))
                + self.log_priors[:, None]
            )
            labels[has_letter] = np.array(self.languages, object)[
                log_joint.argmax(axis=0)
            ]
            scores[has_letter] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                axis=0
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], fields=_PREDICTION_TYPE
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch["text"], _MAX_SLICE_BYTES):
            words, word_idx, text_idx = _tokenize_words(batch["text"][rows])
            pairs, counts = np.unique(
                batch["model"][rows].to_numpy()[text_idx] << 32 | word_idx,
                return_counts=True,
            )
            yield pa.record_batch(
                {
                    "model": pairs >> 32,
                    "word": words.take(pairs & 0xFFFFFFFF),
                    "count": counts,
                }
            )


def _expected_counts(
    word_counts: DataFrame, trie: Broadcast, log_probs: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece in each language (the E-step)."""
    broadcast_log_probs = share(word_counts.sparkSession, log_probs)

    def count_pieces(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(broadcast_log_probs.value.shape)
        for model_idx in batch["model"].unique().to_pylist():
            model_rows = batch.filter(pc.equal(batch["model"], model_idx))
            for word_idx, lattice in build_lattices(
                trie.value, model_rows["word"], _MAX_LATTICE_CELLS // 8
            ):
                counts[model_idx] += lattice.expected_counts(
                    broadcast_log_probs.value[model_idx],
                    model_rows["count"].to_numpy()[word_idx],
                )
        return counts

    return sum_over_batches(word_counts, log_probs.shape, count_pieces)


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    probs = counts / counts.sum(axis=1, keepdims=True)
    interpolated = (
        1 - _POOLED_SHARE - _UNIFORM_SHARE
    ) * probs + _POOLED_SHARE * probs.mean(axis=0)
    return np.log(interpolated + _UNIFORM_SHARE / counts.shape[1]).astype(np.float32)


def fit_language_model(
    labelled_docs: DataFrame,
    vocabulary_path: str | None = None,
    bytes_per_language: int = 2**22,
    iterations: int = 3,
) -> LanguageModel:
    """Estimate piece probabilities from ``text`` and ``lang`` by expectation-maximisation over all segmentations.

    The vocabulary is fixed and is read from a rank file, by default ``byte_bpe_multi_50k.tiktoken`` in
    ``TOKENIZER_DIR``. A language with more than ``bytes_per_language`` of text is downsampled to about that size,
    selecting whole documents by a hash of ``doc_id`` and ``text``. Priors are computed before sampling.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are each counted. If no rows remain,
    the model has no languages.
    """
    trie = PieceTrie(
        read_vocabulary(
            resolve_vocabulary_path(vocabulary_path, "byte_bpe_multi_50k.tiktoken")
        )
    )
    sample_key = pmod(xxhash64("doc_id", "text"), lit(2**53)) / 2**53
    examples = labelled_docs.select(
        col("lang").cast("string"),
        text_or_empty().alias("text"),
        sample_key.alias("draw"),
    )
    examples = examples.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    summary = examples.groupBy("lang").agg(
        count("*"), F.sum(octet_length("text")), F.min("draw")
    )
    language_stats = summary.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    log_probs = np.full(
        (len(language_stats), trie.n_pieces), -np.log(trie.n_pieces), np.float32
    )
    if not language_stats:
        return LanguageModel([], trie, log_probs, np.empty(0))

    languages, n_docs, n_bytes, min_sample_keys = map(list, zip(*language_stats))
    thresholds = [
        max(bytes_per_language / size, min_key)
        for size, min_key in zip(n_bytes, min_sample_keys)
    ]
    model_idx = array_position(lit(languages), col("lang")) - 1
    sample = examples.filter(col("draw") <= lit(thresholds)[model_idx]).select(
        model_idx.alias("model"), "text"
    )
    word_counts = repartition_by_key(
        sample.mapInArrow(_count_words, "model long, word string, count long"), "word"
    )
    word_counts = stage_to_parquet(
        word_counts.groupBy("model", "word").agg(F.sum("count").alias("count")),
        "training-words",
    )

    broadcast_trie = share(labelled_docs.sparkSession, trie)
    for _ in range(iterations):
        log_probs = _smoothed_log_probs(
            _expected_counts(word_counts, broadcast_trie, log_probs)
        )
    return LanguageModel(
        languages, trie, log_probs, np.log(np.divide(n_docs, sum(n_docs)))
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, predicted from the full ``text`` only.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model has no
    languages. Ties are broken by language name. Each row is classified independently, regardless of its length,
    id or duplicates. Input columns are preserved unless an output column has the same name. Empty input returns
    no rows.
    """
    broadcast_model = share(docs.sparkSession, model)
    prediction = batch_udf(
        lambda texts: broadcast_model.value.classify(texts),
        _PREDICTION_TYPE,
        _MAX_SLICE_BYTES,
        text_or_empty(),
    )
    return with_struct_fields(docs, prediction)
