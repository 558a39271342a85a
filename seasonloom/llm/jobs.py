"""Jobs that run each operator on a full table in a data directory and return a compact audit report.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text). Where an operator returns texts or token ids, the report contains their hashes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from seasonloom.llm.credentials import DETECTORS, scan_secrets
from seasonloom.llm.decontamination import find_contamination
from seasonloom.llm.extraction import extract_main_text
from seasonloom.llm.language import fit_language_model, identify_languages
from seasonloom.llm.line_dedup import dedup_lines
from seasonloom.llm.packing import tokenize_and_split, assign_sequences
from seasonloom.llm.quality import BASE_RULES, evaluate_quality
from seasonloom.llm.simhash import find_near_duplicate_groups
from seasonloom.llm.substring_dedup import remove_repeated_substrings
from seasonloom.llm.url_filter import apply_url_rules
from seasonloom.runtime import ensure_min_partitions

# Each rule is a (verdict, host, path) tuple.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ensure_min_partitions(
        spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    )


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training to measure accuracy."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret count per strong detector, a hash of those spans, and all spans as a string."""
    strong_kinds = [detector.kind for detector in DETECTORS if not detector.weak]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_findings(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        size(F.filter("findings", lambda finding: finding["linked"]))
        .cast("long")
        .alias("n_linked"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's line count, dropped line count, and a hash of the remaining text.

    A line is dropped if it duplicates one in a document with a smaller id.
    """
    deduplicated = dedup_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's token id checksum and its position in a packed 1,024-token sequence."""
    chunks = tokenize_and_split(read_corpus_table(spark, data_dir, "documents"))
    return assign_sequences(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Report each page's host, path, longest matching rule and verdict. Pages that match no rule are allowed."""
    rules_df = spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    )
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules_df)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in 200-byte substrings repeated anywhere, and a hash of the remaining text."""
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, number of matched benchmark items, and highest-coverage match.

    An item matches if the document covers at least half of it. Clean documents have a coverage of 0 and a null
    ``item_id``. Ties are broken by the smallest id.
    """
    flagged_docs = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    coverages = col("matches")["coverage"]
    best_match = get(
        "matches", (array_position(coverages, array_max(coverages)) - 1).cast("int")
    )
    return flagged_docs.select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        zeroifnull(best_match["coverage"]).alias("coverage"),
        best_match["item_id"].alias("item_id"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, whether it is kept, and the rules it fails."""
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.measure for rule in BASE_RULES])
    )
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's main text and its length in code points."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language and its probability. The held-out set is excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


JOBS = (
    *(
        page_main_texts,
        url_verdicts,
        document_languages,
        quality_verdicts,
        secret_findings,
    ),
    *(
        shared_line_removal,
        simhash_groups,
        repeated_substring_removal,
        benchmark_contamination,
        packing_plan,
    ),
)
