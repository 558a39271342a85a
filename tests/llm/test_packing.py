"""Test that sequence packing is lossless and matches a brute-force best-fit decreasing implementation."""

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from seasonloom.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_sequences,
)
from seasonloom.llm.tokens import resolve_vocabulary_path
from tests.llm import brute_force
from tests.llm.samples import row_multiset, documents, edge_case_rows, generate_text

WINDOW, PAD = 96, 7


def test_packing_is_lossless_and_matches_best_fit_decreasing(spark):
    tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(None, "byte_bpe_50k.json"))
    )
    rows = [(doc_id, generate_text(doc_id, doc_id % 50)) for doc_id in range(150)] + [
        (200, " a" * (WINDOW - 1)),
        *edge_case_rows(),
    ]
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected.update(
            (doc_id, i, len(ids), ids[i : i + WINDOW].tobytes())
            for i in range(0, len(ids), WINDOW)
        )

    chunks_df = tokenize_and_split(documents(spark, rows), WINDOW)
    assigned_df = assign_sequences(chunks_df, WINDOW)
    chunks = assigned_df.collect()
    assert (
        Counter(
            (chunk.doc_id, chunk.start, chunk.doc_tokens, chunk.ids) for chunk in chunks
        )
        == expected
    )
    assert row_multiset(
        assign_sequences(chunks_df.repartition(5), WINDOW), "*"
    ) == Counter(map(tuple, chunks))

    sequences = (
        assemble_sequences(assigned_df, WINDOW, PAD).orderBy("sequence_id").collect()
    )
    expected_loads = brute_force.best_fit_bin_loads(
        [chunk.length for chunk in chunks], WINDOW
    )
    assert sorted(sequence.n_tokens for sequence in sequences) == expected_loads
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert chunk.offset + chunk.length in (*sequence.offsets, sequence.n_tokens)


def test_sequence_is_padded_unless_length_is_power_of_two(spark):
    chunks_df = tokenize_and_split(
        documents(spark, [(1, " a" * 63), (2, " a" * 49)]), WINDOW
    )
    sequences = (
        assemble_sequences(assign_sequences(chunks_df, WINDOW), WINDOW, PAD)
        .orderBy("sequence_id")
        .collect()
    )
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in sequences]
    assert ids == [[257] * 63 + [0], [257] * 49 + [0] + [PAD] * 46]
