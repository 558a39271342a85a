"""Tests for the corpus jobs and pipeline on sample data, edge-case rows and empty tables."""

import hashlib
import html
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from seasonloom.llm import jobs
from seasonloom.llm.__main__ import main
from seasonloom.llm.tokens import resolve_vocabulary_path
from seasonloom.runtime import stage_to_parquet
from tests.helpers import make_df, read_arrow_table
from tests.llm import brute_force
from tests.llm.samples import (
    row_multiset,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def folder(data_sets):
    return data_sets["small"]


@pytest.fixture(scope="module")
def docs(folder):
    return read_arrow_table(folder, "documents").sort_by("doc_id").to_pydict()


@pytest.fixture
def run(spark, folder):
    return lambda job: sorted(job(spark, folder).collect())


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def test_secret_findings(spark, data_sets):
    docs = (
        read_arrow_table(data_sets["sample"], "documents").sort_by("doc_id").to_pydict()
    )
    actual = sorted(jobs.secret_findings(spark, data_sets["sample"]).collect())
    assert any(row.n_assign for row in actual)
    for row, text in zip(actual, docs["text"], strict=True):
        spans = brute_force.find_high_confidence_secrets(text)
        span_strings = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(span[0] for span in spans)
        assert row[1:5] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            sha256(",".join(span_strings)),
        )
        assert set(span_strings) <= set(row.spans.split(","))


def test_simhash_groups(run, docs):
    fingerprints = list(map(brute_force.simhash, docs["text"]))
    roots = brute_force.component_roots(
        fingerprints, brute_force.hamming_pairs(fingerprints, 2)
    )
    min_id_by_root = {}
    expected = [
        (doc_id, f"{value:016x}", min_id_by_root.setdefault(roots[value], doc_id))
        for doc_id, value in zip(docs["doc_id"], fingerprints)
    ]
    assert run(jobs.simhash_groups) == expected


def test_shared_line_removal(run, docs):
    deduped_rows = brute_force.dedup_lines(list(zip(docs["doc_id"], docs["text"])))
    assert run(jobs.shared_line_removal) == [
        (doc_id, *counts, sha256(text)) for doc_id, text, *counts in deduped_rows
    ]


def test_packing_plan(run, docs):
    tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(None, "byte_bpe_50k.json"))
    )
    expected = []
    for doc_id, text in zip(docs["doc_id"], docs["text"]):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = {
            start: token_ids[start : start + 1024]
            for start in range(0, len(token_ids), 1024)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids))
            for start, chunk in chunks.items()
        ]
    actual = run(jobs.packing_plan)
    assert [row[:5] for row in actual] == expected
    assert sum(row.length for row in actual) > 0.97 * 1024 * len(
        {row.sequence_id for row in actual}
    )


def test_url_verdicts(run, folder):
    expected = []
    for page in read_arrow_table(folder, "pages").to_pylist():
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            (domain + prefix, verdict)
            for verdict, domain, prefix in jobs.URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        expected.append((page["page_id"], host, path, *longest_match))
    assert run(jobs.url_verdicts) == sorted(expected)


def test_repeated_substring_removal(run, docs):
    sizes = [len(text.encode()) for text in docs["text"]]
    results = zip(docs["doc_id"], sizes, brute_force.remove_repeats(docs["text"], 200))
    expected = [
        (doc_id, size, size - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc_id, size, (kept_bytes, spans) in results
    ]
    assert run(jobs.repeated_substring_removal) == expected


def test_benchmark_contamination(run, docs, folder):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = list(
        map(normalize, read_arrow_table(folder, "benchmark")["text"].to_pylist())
    )
    expected = [
        any(item in text for item in items) for text in map(normalize, docs["text"])
    ]
    assert (
        any(expected)
        and [row.contaminated for row in run(jobs.benchmark_contamination)] == expected
    )


def test_quality_verdicts(run, docs, folder):
    actual = run(jobs.quality_verdicts)
    assert [row[1:6] for row in actual] == list(
        map(brute_force.quality_counts, docs["text"])
    )
    assert all(
        row.base_failed == (row.n_words < 10 or 5 * row.n_repeat_words > row.n_words)
        for row in actual
    )
    labels = {
        row["doc_id"]: bool(row["quality"])
        for row in read_arrow_table(folder, "labels").to_pylist()
    }
    labelled_rows = [
        row for row in actual if row.doc_id in labels and row.n_words >= 10
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in labelled_rows]) > 0.95


def test_page_main_texts(run, folder):
    expected = []
    for page in read_arrow_table(folder, "pages").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert run(jobs.page_main_texts) == sorted(expected)


def test_language_accuracy_on_held_out_documents(run, docs):
    actual = run(jobs.document_languages)
    assert [row.held_out for row in actual] == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs["doc_id"]
    ]
    assert (
        np.mean(
            [
                row.lang_pred == lang
                for row, lang in zip(actual, docs["lang"])
                if row.held_out
            ]
        )
        > 0.95
    )


@pytest.mark.parametrize(
    "job", [*jobs.JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_no_rows(spark, folder, tmp_path, job):
    for name in ("documents", "pages", "benchmark"):
        pq.write_table(read_arrow_table(folder, name)[:0], tmp_path / f"{name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []


def test_each_pipeline_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_text = generate_text(50, 30)
    footer = generate_text(51, 6)
    long_text = generate_text(52, 3000)
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    rows = [
        (doc_id, f"{generate_text(doc_id, 40)}\n{footer}", "en") for doc_id in range(3)
    ]
    rows += [
        (3, generate_text(3, 40, "de"), "de"),
        (4, f"{generate_text(4, 20)} {benchmark_text}", "en"),
        (5, long_text, "en"),
    ]
    rows += [
        (6, long_text.replace(" ", "  "), None),
        *((*row, None) for row in edge_case_rows()),
    ]
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    stage_dfs = [
        with_colliding_columns(
            make_df(spark, [(*row, None, None) for row in rows], schema)
        )
    ]
    for name, stage_fn in corpus_pipeline.STAGES:
        stage_dfs.append(
            stage_to_parquet(stage_fn(spark, stage_dfs[-1], str(tmp_path)), name)
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    stage_doc_ids = [Counter(row.doc_id for row in df.collect()) for df in stage_dfs]
    assert stage_doc_ids[0] - stage_doc_ids[1] == Counter(
        [900, 901, 902, None, 2**63 - 1]
    )
    deduped_rows = brute_force.dedup_lines(
        stage_dfs[1].select("doc_id", "text").collect()
    )
    assert row_multiset(stage_dfs[2], "doc_id", "text", "n_chars") == Counter(
        (doc_id, text, len(text)) for doc_id, text, *_ in deduped_rows
    )
    assert stage_doc_ids[2] - stage_doc_ids[3] == Counter([6, 905, None])
    assert stage_doc_ids[3] - stage_doc_ids[4] == Counter([4])
    assert row_multiset(stage_dfs[5].filter("start = 0"), "doc_id") == row_multiset(
        stage_dfs[4], "doc_id"
    )


def test_readme_example_runs(spark, folder):
    readme = Path(jobs.__file__).with_name("README.md").read_text(encoding="utf-8")
    namespace = {"spark": spark, "data_dir": folder}
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert namespace["sequences"].count() > 10


def test_cli_runs_job(spark, folder, docs, tmp_path):
    main(["quality_verdicts", "--data-dir", folder, "--output", f"{tmp_path}/verdicts"])
    assert pq.read_table(tmp_path / "verdicts").num_rows == len(docs["text"])
