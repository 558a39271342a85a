"""The array code that runs inside tasks, against brute force on generated inputs."""

import json
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seasonloom.llm import anchors, bwt
from seasonloom.llm.batches import balanced_slices, sizes_to_offsets
from seasonloom.llm.best_fit import best_fit_decreasing
from seasonloom.llm.cuckoo import CuckooFilter
from seasonloom.llm.language import LanguageModel
from seasonloom.llm.lattice import PieceTrie, build_lattices
from seasonloom.llm.pigeonhole import (
    allocate_thresholds,
    to_bit_matrix,
    partition_bits,
    choose_partition_count,
)
from seasonloom.llm.simhash import fingerprint
from seasonloom.llm.tiling import greedy_string_tiling
from seasonloom.llm.tokens import BatchTokenizer, resolve_vocabulary_path
from tests.llm import brute_force

deterministic_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
two_letter_bytes = st.text("ab", min_size=1, max_size=80).map(str.encode)


@deterministic_settings
@given(st.lists(st.integers(0, 30)), st.integers(1, 40))
def test_slices_cover_all_items_and_stay_near_the_size(sizes, limit):
    parts = [sizes[rows] for rows in balanced_slices(np.array(sizes, int), limit)]
    assert sum(parts, []) == sizes
    assert all(sum(part) <= limit + max(part) for part in parts)


@deterministic_settings
@given(st.text("aAbÉé \t\n\x1c\xa0", max_size=40), st.integers(1, 4))
def test_fingerprint(text, size):
    assert fingerprint(text.encode(), size) % 2**64 == brute_force.simhash(text, size)


def test_allocation_is_the_cheapest_that_the_pigeonhole_principle_allows():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1)
    thresholds = allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all()
    allowed = [units for units in np.ndindex(5, 5, 5) if sum(units) == 4]
    for query in range(40):
        cheapest = min(allowed, key=lambda units: costs[range(3), units, query].sum())
        assert tuple(thresholds[:, query] + 1) == cheapest


def test_correlated_bits_share_a_partition():
    matrix = to_bit_matrix(
        np.random.default_rng(0).integers(2**63, size=4000)
    ).astype(float)
    matrix[:, [17, 40, 62]] = matrix[:, [3]]
    partitions = partition_bits(matrix.T @ matrix, len(matrix), 3)
    assert sorted(sum(partitions, [])) == list(range(64))
    assert any({3, 17, 40, 62} <= set(bits) for bits in partitions)


def test_partitions_widen_as_the_corpus_grows():
    assert [choose_partition_count(size, 2) for size in (10**5, 10**10)] == [3, 2]


def test_cuckoo_filter_inserts_deletes_and_reports_overflow():
    keys = np.random.default_rng(0).integers(2**63, size=(60_000, 2)).astype(np.uint64)
    cuckoo = CuckooFilter(CuckooFilter.holding(keys[:10_000]).to_bytes())
    assert cuckoo.insert(keys[10_000:29_000])
    cuckoo.delete(keys[:5_000])
    assert cuckoo.contains(keys[5_000:29_000]).all()
    assert (
        cuckoo.contains(keys[:5_000]).sum() + cuckoo.contains(keys[29_000:]).sum() < 15
    )
    assert not cuckoo.insert(keys[29_000:37_700])


def test_deleting_a_key_leaves_another_with_the_same_tag_and_bucket():
    twins = np.array([[8, 5], [8, 5 + 0xFFFF]], np.uint64)
    cuckoo = CuckooFilter.holding(twins)
    cuckoo.delete(twins[:1])
    assert cuckoo.contains(twins[1:]).all()
    cuckoo.delete(twins[1:])
    assert not cuckoo.contains(twins).any()


@deterministic_settings
@given(
    st.integers(1, 33).flatmap(
        lambda top: st.tuples(st.just(top), st.lists(st.integers(1, top), max_size=90))
    )
)
def test_best_fit_on_a_histogram_equals_going_piece_by_piece(case):
    capacity, lengths = case
    loads, placed = Counter(), Counter()
    for run in best_fit_decreasing(Counter(lengths), capacity):
        assert run.first_rank == placed[run.length]
        for step in range(run.end_rank - run.first_rank):
            window = run.first_window + step // run.per_window
            assert (
                loads[window] == run.first_offset + step % run.per_window * run.length
            )
            loads[window] += run.length
            placed[run.length] += 1
    assert placed == Counter(lengths) and sorted(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == brute_force.best_fit_bin_loads(lengths, capacity)


def test_the_plan_for_a_trillion_pieces_is_small():
    counts = np.random.default_rng(0).integers(10**8, 2 * 10**9, 1024).tolist()
    assert len(best_fit_decreasing(dict(enumerate(counts, 1)), 1024)) < 20_000


@pytest.fixture(scope="module")
def tokenizers():
    definition = resolve_vocabulary_path(None, "byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )
    return BatchTokenizer(definition), Tokenizer.from_str(definition)


FRAGMENTS = [*" \n\t\xa0\x85 　\x1c\0'sé中😀1.", "  ", " the", "ll", "<|endoftext|>"]


@deterministic_settings
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_tokenizing_by_distinct_words_changes_no_id(tokenizers, texts):
    ids, offsets = tokenizers[0].encode(pa.array(["skipped", *texts])[1:])
    expected = [
        tokenizers[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_a_tokenizer_that_rewrites_text_is_refused(tokenizers):
    with pytest.raises(ValueError, match="byte-level"):
        BatchTokenizer.check(
            json.dumps(
                json.loads(tokenizers[1].to_str()) | {"normalizer": {"type": "NFC"}}
            )
        )


@deterministic_settings
@given(st.lists(two_letter_bytes, min_size=1, max_size=4), st.integers(8, 30))
def test_merged_transforms_are_in_suffix_order_with_their_common_prefixes(
    shards, depth
):
    transforms = [
        bwt.transform(np.frombuffer(shard, np.uint8), depth) for shard in shards
    ]
    rotations = [
        (shard * (depth + 1))[start : start + depth]
        for shard, (_, starts) in zip(shards, transforms)
        for start in starts
    ]
    interleave, common = bwt.merge(
        [last_column for last_column, _ in transforms], depth
    )
    assert interleave.tolist() == sorted(
        range(len(rotations)), key=rotations.__getitem__
    )
    for shared, before, row in zip(common[1:], interleave, interleave[1:]):
        exact = max(
            size
            for size in range(depth + 1)
            if rotations[before][:size] == rotations[row][:size]
        )
        assert shared == (depth if exact == depth else exact - exact % bwt.WORD_BYTES)


@pytest.mark.parametrize(("count", "length"), [(1, 8), (40, 11), (6000, 18)])
def test_repeated_runs_over_one_or_several_shards(count, length):
    random = np.random.default_rng(count)
    sizes = random.integers(length, 2 * length, count)
    texts = [random.integers(2, size=size, dtype=np.uint8).tobytes() for size in sizes]
    weights = random.choice([1, 1, 1, 5], count)
    found = [[] for _ in texts]
    for text, start, end in zip(*bwt.repeated_runs(texts, weights, length)):
        found[text] += range(start, end)
    copies = [text for text, weight in zip(texts, weights) if weight > 1]
    assert found == brute_force.find_repeated_offsets(texts + copies, length)[:count]


@deterministic_settings
@given(
    st.lists(
        two_letter_bytes | st.just(b"") | st.just(b"a" * 70), min_size=1, max_size=6
    ),
    st.integers(8, 12),
)
def test_segments_hold_each_window_once_and_equal_windows_share_an_anchor(
    texts, anchor_length
):
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "_WINDOWS_PER_STEP", 16)
        segments = anchors.split_into_segments(
            np.frombuffer(data, np.uint8), offsets, 12, anchor_length
        )
    places, anchor_of = [], {}
    for text, first, windows, anchor in zip(*segments):
        segment = data[first : first + windows + 11]
        assert 0 < windows <= 12
        assert anchors.may_repeat_itself(
            segment, 12
        ) or brute_force.find_repeated_offsets([segment], 12) == [[]]
        for start in range(first, first + windows):
            places.append((text, start - offsets[text]))
            assert anchor_of.setdefault(data[start : start + 12], anchor) == anchor
    assert places == [
        (number, start)
        for number, text in enumerate(texts)
        for start in range(len(text) - 11)
    ]


@deterministic_settings
@given(
    st.lists(st.integers(0, 1), max_size=45),
    st.lists(st.integers(0, 2), max_size=30),
    st.integers(1, 6),
)
def test_tiling_is_exactly_greedy(item, noise, min_match):
    text = item[10:] + noise + item[:25]
    tiles = greedy_string_tiling(np.array(item, int), np.array(text, int), min_match)
    assert tiles == brute_force.greedy_tiles(item, text, min_match)


@deterministic_settings
@given(st.lists(st.text("ab", min_size=1, max_size=9), min_size=1, max_size=5))
def test_the_lattice_sums_over_every_spelling(words):
    pieces = [b"a", b"b", b"ab", b"ba", b"aa", b"abab", b"bbb"]
    models = np.random.default_rng(0).dirichlet(np.ones(len(pieces)), 2)
    [(_, lattice)] = build_lattices(PieceTrie(pieces), pa.array(words), 1000)
    expected = [
        [brute_force.word_probability(word.encode(), pieces, model) for word in words]
        for model in models
    ]
    np.testing.assert_allclose(
        np.exp(lattice.log_likelihoods(np.log(models))), expected
    )

    uses = np.zeros(len(pieces))
    for word, total in zip(words, expected[0]):
        for spelling in brute_force.enumerate_segmentations(word.encode(), pieces):
            np.add.at(uses, spelling, 3 * models[0][spelling].prod() / total)
    np.testing.assert_allclose(
        lattice.expected_counts(np.log(models[0]), np.full(len(words), 3)), uses
    )


def test_every_byte_of_a_very_long_word_counts_and_a_tie_goes_to_the_first_language():
    model = LanguageModel(
        ["x", "y"],
        PieceTrie([b" ", b"a", b"b"]),
        np.log(np.full((2, 3), 1 / 3)),
        np.zeros(2),
    )
    texts = pa.array(["ab" * 100_000, "b"])
    np.testing.assert_allclose(
        model.log_likelihoods(texts)[0], np.log(1 / 3) * np.array([200_001, 2])
    )
    assert model.classify(texts).to_pylist() == [{"lang_pred": "x", "score": 0.5}] * 2
