"""Tests for the document and page filters: secrets, quality, URLs, contamination and language."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, md5, unhex

from seasonloom.llm.batches import digests_to_uint64_pairs
from seasonloom.llm.bloom import build_cascade, cascade_contains
from seasonloom.llm.decontamination import find_contamination
from seasonloom.llm.jobs import URL_RULES
from seasonloom.llm.language import fit_language_model, identify_languages
from seasonloom.llm.quality import QualityRule, evaluate_quality
from seasonloom.llm.url_filter import apply_url_rules
from tests.helpers import get_final_plan, make_df
from tests.llm import brute_force
from tests.llm.samples import (
    SYLLABLES,
    assert_other_columns_preserved,
    row_multiset,
    documents,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
)

# All credentials in this file are fake test values.
FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "madeUP/0" * 5
FAKE_HEX_TOKEN = "0123456789ab" * 2


def test_quality_counts_match_reference_without_udfs_or_shuffles(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(["a ", "b ", "a\n", "#é\xa0\v", "\n \n"], [9, 5, 2, 1, 1], k=n)
        )
        for n in range(80)
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result_df = evaluate_quality(documents(spark, rows))
    actual = row_multiset(
        result_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == Counter(
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in rows
    )
    assert not re.search("Python|Arrow|Exchange|Generate", get_final_plan(result_df))
    assert_other_columns_preserved(result_df, "kept", "n_lines", "n_words")


def test_each_quality_rule_flags_violating_documents(spark):
    words = [f"the {word}" for word in generate_text(1, 40).split()]
    cases = {
        " ".join(words): [],
        " ".join(words[:5]): [],
        "a b c d e " * 2 + " ".join(words[:20]): [],
        "a b c d e " * 2 + " ".join(words[:19]): ["repeat_word_ratio"],
        " 1234567890 ".join(words[:5]): [],
        None: ["n_words"],
        " | ".join(words): ["symbol_ratio"],
        " ".join(words).upper(): ["capital_ratio"],
        generate_text(2, 60): ["stop_word_ratio"],
        "\n".join([" ".join(words), *"abaabba"]): ["dup_line_ratio"],
        " 1234567890 ".join(words): ["non_letter_ratio"],
        "\n- ".join(words): ["bullet_line_ratio"],
        "...\n".join(words): ["ellipsis_line_ratio"],
    }
    docs_df = documents(spark, list(enumerate(cases)))
    assert {
        row.text: (row.failed_rules, row.kept)
        for row in evaluate_quality(docs_df).collect()
    } == {
        text: (failed_rules, not failed_rules) for text, failed_rules in cases.items()
    }
    assert row_multiset(
        evaluate_quality(docs_df, [QualityRule("n_words", high=10)]).filter("kept"),
        "doc_id",
    ) == {(1,): 1, (5,): 1}


def test_bloom_cascade_is_exact_despite_high_false_positive_rate(spark):
    universe_df = spark.range(3000, numPartitions=2).select(
        "id", unhex(md5(col("id").cast("string"))).alias("key")
    )
    levels = build_cascade(
        universe_df.filter("id < 100").drop("id"),
        universe_df.drop("id"),
        3000,
        error_rate=0.25,
    )
    keys = universe_df.toArrow()
    assert len(levels) > 3
    np.testing.assert_array_equal(
        cascade_contains(levels, digests_to_uint64_pairs(keys["key"])),
        keys["id"].to_numpy() < 100,
    )


@pytest.mark.parametrize("rules_per_cascade", [100, 4])
def test_longest_matching_url_rule_takes_precedence(spark, rules_per_cascade):
    extra_rules = [
        ("allow", "Tie.org", None),
        ("block", "tie.org", ""),
        ("block", None, "/"),
        (None, "org", "/"),
    ]
    rules_df = make_df(
        spark,
        [*URL_RULES, URL_RULES[0], *extra_rules],
        "verdict STRING, host STRING, path STRING",
    )
    long_path = "/fr/" + "é" * 50_000
    cases = [
        (
            "https://WWW.Example.com/en/1?x#y",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
        ("x://É.net/es/\n://y", "É.net", "/es/\n://y", "net/es/", "block"),
        (f"http://net{long_path}", "net", long_path, "net/fr/", "block"),
        ("http://tie.org", "tie.org", "", "tie.org", "block"),
        ("example.com/en/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages_df = with_colliding_columns(
        make_df(spark, [case[:1] for case in cases], "url STRING")
    )
    result_df = apply_url_rules(pages_df, rules_df, rules_per_cascade=rules_per_cascade)
    assert row_multiset(result_df, "url", "host", "path", "rule", "verdict") == Counter(
        cases
    )
    assert not re.search("Join|Exchange", get_final_plan(result_df))
    assert_other_columns_preserved(result_df)


@pytest.mark.parametrize("max_block_bytes", [2**20, 200])
def test_detects_verbatim_reordered_and_reformatted_benchmark_items(
    spark, max_block_bytes
):
    words = generate_text(1, 40, "fr").split()
    other_item = generate_text(2, 12)
    item = " ".join(words)
    chunks = [" ".join(words[start : start + 5]) for start in range(0, 40, 5)]
    items = [
        (7, item),
        (7, item),
        (None, other_item),
        (8, None),
        (9, "too short"),
        (10, "一二三四五六七八"),
    ]
    cases = [
        (f"{generate_text(3, 30_000)} {item}", [(7, 1.0, 1)]),
        (" then ".join(reversed(chunks)), [(7, 1.0, 8)]),
        ("“" + "”,\n".join(words).upper(), [(7, 1.0, 1)]),
        (" ".join(words[:20]), [(7, 0.5, 1)]),
        (" ".join(words[:19] * 3), []),
        (" ".join(reversed(words)), []),
        (f"{item}. {other_item}", [(None, 1.0, 1), (7, 1.0, 1)]),
        ("零一二三四五六。", [(10, 0.75, 1)]),
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    benchmark_df = make_df(spark, items, "item_id BIGINT, text STRING")
    result_df = find_contamination(
        documents(spark, rows + edge_case_rows()),
        benchmark_df,
        max_block_bytes=max_block_bytes,
    )
    actual = result_df.collect()
    assert len(actual) == len(rows + edge_case_rows())
    for row in actual:
        matches = [
            (match.item_id, match.coverage, len(match.tiles)) for match in row.matches
        ]
        assert matches == dict(cases).get(row.text, [])
        assert row.contaminated == bool(row.matches)
    assert_other_columns_preserved(result_df, "matches")


def test_all_rows_pass_with_empty_benchmark_or_url_rules(spark):
    docs_df = documents(spark, edge_case_rows())
    assert (
        find_contamination(docs_df, make_df(spark, [], "item_id BIGINT, text STRING"))
        .filter("contaminated")
        .isEmpty()
    )
    empty_rules_df = make_df(spark, [], "verdict STRING, host STRING, path STRING")
    assert row_multiset(
        apply_url_rules(
            make_df(spark, [("http://a.com/",)], "url STRING"), empty_rules_df
        ),
        "verdict",
    ) == {("allow",): 1}


def test_language_model_trains_on_sample_and_predicts_on_full_text(spark):
    train_rows = [
        (doc_id, generate_text(doc_id, 40, lang), lang)
        for lang in SYLLABLES
        for doc_id in range(30)
    ]
    train_rows += [
        (None, None, "xx"),
        (1, "123", "xx"),
        (2, generate_text(2, 40), None),
    ]
    model = fit_language_model(
        make_df(spark, train_rows, "doc_id BIGINT, text STRING, lang STRING"),
        bytes_per_language=3000,
    )
    assert model.languages == ["de", "en", "fr"]

    expected = {
        generate_text(seed, 6, lang).upper(): lang
        for lang in SYLLABLES
        for seed in range(100, 120)
    }
    expected |= {
        f"{generate_text(1, 5000, 'fr')} {generate_text(2, 20_000, 'de')}": "de",
        None: "und",
        "": "und",
        "12 + 34": "und",
    }
    rows = [*enumerate(expected), *edge_case_rows()]
    result_df = identify_languages(documents(spark, rows), model)
    actual = result_df.collect()
    assert len(actual) == len(rows)
    assert {
        row.text: row.lang_pred for row in actual if row.text in expected
    } == expected
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 <= row.score <= 1
        for row in actual
    )
    assert_other_columns_preserved(result_df, "score")
