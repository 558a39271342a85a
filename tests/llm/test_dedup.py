"""Tests for near-duplicate, line and substring deduplication against brute-force reference implementations."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from seasonloom import runtime
from seasonloom.llm.components import connected_components
from seasonloom.llm.cuckoo import CuckooFilter
from seasonloom.llm.line_dedup import LineIndex, dedup_lines
from seasonloom.llm.pigeonhole import find_hamming_pairs
from seasonloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from seasonloom.llm.substring_dedup import remove_repeated_substrings
from tests.helpers import get_final_plan, make_df
from tests.llm import brute_force
from tests.llm.samples import (
    assert_other_columns_preserved,
    row_multiset,
    documents,
    edge_case_rows,
    generate_text,
)


@pytest.fixture
def early_hot_keys(monkeypatch):
    monkeypatch.setattr(runtime, "MIN_HOT_ROWS", 5)


@pytest.mark.parametrize(("distance", "n_parts"), [(2, None), (2, 1), (3, 2), (4, 6)])
def test_finds_all_hamming_pairs_in_dense_and_sparse_clusters(spark, distance, n_parts):
    rng = random.Random(distance)

    def flip_random_bits(centre: int, bits: range, max_flips: int) -> int:
        return centre ^ sum(
            1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips))
        )

    centres = [rng.getrandbits(64) for _ in range(100)]
    dense_cluster = {
        flip_random_bits(centres[0], range(3, 64, 5), 6) for _ in range(1500)
    }
    fingerprints = [
        value - 2**63
        for value in dense_cluster
        | {flip_random_bits(centre, range(64), 3) for centre in centres * 4}
    ]
    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint BIGINT"
    )
    pairs = find_hamming_pairs(
        fingerprints_df, distance, n_parts, max_bucket=1
    ).toArrow()
    assert set(zip(*pairs.to_pydict().values())) == brute_force.hamming_pairs(
        fingerprints, distance
    )


def test_connected_components_on_long_chain_and_star_graph(spark, early_hot_keys):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 140)),
        (301, 300),
        (301, 300),
    ]
    edges_df = make_df(
        spark, [(max(edge), min(edge)) for edge in edges], "high BIGINT, low BIGINT"
    )
    assert dict(
        connected_components(edges_df).collect()
    ) == brute_force.component_roots(set(sum(edges, ())), edges)


def test_near_duplicate_groups(spark, early_hot_keys):
    base_text = generate_text(1, 1500)
    rows = [(20 - n, f"{base_text} {generate_text(n, 2)}") for n in range(6)] + [
        (n, base_text.upper()) for n in range(30, 42)
    ]
    rows += [(50, "two words"), (51, "TWO\n words"), *edge_case_rows()]
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    roots = brute_force.component_roots(
        fingerprints, brute_force.hamming_pairs(fingerprints, 2)
    )
    assert len(set(roots.values())) < len(roots)
    min_id_by_root = {}
    for doc_id, value in sorted(
        (row[0], value) for row, value in zip(rows, fingerprints) if row[0] is not None
    ):
        min_id_by_root.setdefault(roots[value], doc_id)
    groups = find_near_duplicate_groups(documents(spark, rows)).collect()
    actual = Counter((doc_id, value % 2**64, group) for doc_id, value, group in groups)
    assert actual == Counter(
        (row[0], value, min_id_by_root.get(roots[value]))
        for row, value in zip(rows, fingerprints)
    )


def test_drop_near_duplicates_shuffles_texts_once(spark):
    text = generate_text(1, 60)
    rows = [
        (7, text),
        *[(3, text.upper())] * 50,
        *[(None, generate_text(2, 60))] * 2,
        (9, None),
        (8, " "),
    ]
    docs_df = documents(spark, rows)
    with runtime.session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        deduped_df = drop_near_duplicates(docs_df)
        assert (
            len(re.findall("Exchange .*_document_", get_final_plan(deduped_df))) == 2
        ), "one for each side of the join"
        assert row_multiset(deduped_df, "doc_id", "text") == Counter(
            [(3, text.upper()), (None, generate_text(2, 60)), (8, " ")]
        )
    assert deduped_df.dtypes == docs_df.dtypes


LINE_DEDUP_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def test_dedup_lines_keeps_shared_lines_only_in_lowest_doc_id(spark, early_hot_keys):
    rows = [
        (
            3,
            "All rights reserved\nninechars\nÉÉÉÉÉÉÉÉÉ\nÉÉÉÉÉÉÉÉÉÉ\nall rights reserved\n",
        ),
        (
            7,
            " ALL RIGHTS RESERVED\r\nninechars\nÉÉÉÉÉÉÉÉÉ\néééééééééé\n\xa0all rights reserved\nÉÉÉÉÉÉÉÉÉÉ",
        ),
        *((doc_id, "all rights reserved") for doc_id in range(10, 20)),
        *edge_case_rows(),
    ]
    result_df = dedup_lines(documents(spark, rows))
    actual = row_multiset(result_df, *LINE_DEDUP_COLUMNS)
    assert actual == Counter(brute_force.dedup_lines(rows))
    assert (
        7,
        "ninechars\nÉÉÉÉÉÉÉÉÉ\néééééééééé\n\xa0all rights reserved",
        6,
        2,
    ) in actual
    assert_other_columns_preserved(result_df, "n_lines")


def test_line_index_reflects_inserts_and_deletes(spark, tmp_path):
    def count_filter_entries(index: LineIndex) -> int:
        return sum(
            np.count_nonzero(CuckooFilter(row.cells).buckets)
            for row in index.filters.collect()
        )

    rng = random.Random(0)
    rows = [
        (doc_id, "\n".join(generate_text(rng.randrange(150), 5) for _ in range(9)))
        for doc_id in range(40)
    ]
    initial_rows, new_rows = rows[30:], rows[:30]
    initial_index = LineIndex.build(documents(spark, initial_rows), n_shards=3)
    initial_index.insert(documents(spark, new_rows + initial_rows[:2])).save(
        str(tmp_path)
    )
    updated_index = LineIndex.load(spark, str(tmp_path))
    assert row_multiset(
        updated_index.deduplicate(documents(spark, rows)), *LINE_DEDUP_COLUMNS
    ) == Counter(brute_force.dedup_lines(rows))
    assert (
        count_filter_entries(updated_index)
        == updated_index.counts.filter("n_docs > 1").count()
        > 3 * count_filter_entries(initial_index)
    )

    reverted_index = updated_index.delete(
        documents(spark, [*new_rows, (999, None), (None, None)])
    )
    assert row_multiset(
        reverted_index.deduplicate(documents(spark, initial_rows)), *LINE_DEDUP_COLUMNS
    ) == Counter(brute_force.dedup_lines(initial_rows))
    assert row_multiset(reverted_index.counts, "*") == row_multiset(
        initial_index.counts, "*"
    ) and count_filter_entries(reverted_index) == count_filter_entries(initial_index)


@pytest.mark.parametrize(("length", "max_anchor_bytes"), [(200, 1200), (21, 2**19)])
def test_removes_repeated_substrings_despite_anchor_skew(
    spark, early_hot_keys, length, max_anchor_bytes
):
    shared_passage = generate_text(1, 45)
    boundary_text = generate_text(2, 99)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {shared_passage} {generate_text(doc_id + 50, 30)}",
        )
        for doc_id in range(10, 50)
    ]
    rows += [
        (1, f"<{boundary_text[:200]}>"),
        (2, f"[{boundary_text[:200]}]"),
        (3, f"<{boundary_text[300:499]}>"),
        (4, f"[{boundary_text[300:499]}]"),
    ]
    rows += [
        (5, generate_text(5, 40, "fr") * 2),
        (6, "ab" * 101),
        *((doc_id, generate_text(7, 40)) for doc_id in range(60, 80)),
    ]
    rows += edge_case_rows()
    result_df = remove_repeated_substrings(
        documents(spark, rows), length, max_anchor_bytes
    )
    actual = Counter(
        (row.doc_id, row.kept, *map(tuple, row.removed)) for row in result_df.collect()
    )
    expected = brute_force.remove_repeats([text for _, text in rows], length)
    assert actual == Counter(
        (row[0], kept_bytes, *spans) for row, (kept_bytes, spans) in zip(rows, expected)
    )
    assert (1, b"<>", (1, 201)) in actual and (6, b"", (0, 202)) in actual
    assert_other_columns_preserved(result_df, "kept")
