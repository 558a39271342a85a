"""Allowlist and blocklist filtering of pages by host and path, without joining the pages to the rules."""

import hashlib
import itertools
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    greatest,
    length,
    lit,
    pmod,
    size,
    split,
    xxhash64,
)

from seasonloom.llm.batches import digests_to_uint64_pairs
from seasonloom.llm.bloom import build_cascade, cascade_contains
from seasonloom.llm.frames import (
    ascii_lower,
    unique_column_name,
    url_host,
    url_path,
    text_or_empty,
)
from seasonloom.llm.tasks import batch_udf, row_udf, share
from seasonloom.runtime import stage_to_parquet

VERDICTS = ("block", "allow")

# Keeps each broadcast Bloom filter cascade under 40 MB.
MAX_RULES_PER_CASCADE = 4_000_000

_MAX_SLICE_BYTES = 2**20
# Fields are ordered so that the greater struct is the rule with higher precedence.
_RANKED_RULE_TYPE = pa.struct(
    {
        "length": pa.int64(),
        "host_length": pa.int64(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)


def _key(verdict: str, rule: str) -> bytes:
    return hashlib.blake2b(f"{verdict} {rule}".encode(), digest_size=16).digest()


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Return each valid rule's hash key and shape (host label count and path length)."""
    host = ascii_lower(text_or_empty("host"))
    path = text_or_empty("path")
    valid_rules = rules.filter(
        host.rlike("^[^/]+$") & path.rlike("^(/|$)") & col("verdict").isin(*VERDICTS)
    )
    key = row_udf(_key, pa.binary(), col("verdict"), concat(host, path))
    return valid_rules.select(
        key.alias("key"),
        size(split(host, r"\.")).alias("labels"),
        length(path).alias("chars"),
    )


def _generate_candidate_rules(
    host: str, path: str, shapes: Sequence[tuple[int, int]]
) -> list[tuple[str, str]]:
    """List every (verdict, rule) pair with one of ``shapes`` that would match the URL, highest precedence first."""
    labels = host.split(".")
    candidates = [
        (".".join(labels[-depth:]), path[:path_len])
        for depth, path_len in shapes
        if path_len <= len(path)
    ]
    candidates.sort(
        key=lambda rule: (len(rule[0]) + len(rule[1]), len(rule[0])), reverse=True
    )
    return [
        (verdict, domain + prefix)
        for domain, prefix in dict.fromkeys(candidates)
        for verdict in VERDICTS
    ]


def _find_best_rule(pages: DataFrame, rules: DataFrame) -> Column:
    """Look up each page's highest-precedence rule in a Bloom filter cascade built over all candidate keys."""
    shapes = [
        tuple(shape) for shape in rules.select("labels", "chars").distinct().collect()
    ]

    def candidate_keys(host: str, path: str) -> list[bytes]:
        return list(
            itertools.starmap(_key, _generate_candidate_rules(host, path, shapes))
        )

    universe = pages.select(
        explode(
            row_udf(candidate_keys, pa.list_(pa.binary()), url_host(), url_path())
        ).alias("key")
    )
    universe_size = pages.count() * len(shapes) * len(VERDICTS)
    cascade = share(
        pages.sparkSession, build_cascade(rules.select("key"), universe, universe_size)
    )

    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = enumerate(zip(hosts.to_pylist(), paths.to_pylist()))
        candidates = [
            (row, *rule)
            for row, url in urls
            for rule in _generate_candidate_rules(*url, shapes)
        ]
        keys = digests_to_uint64_pairs(
            pa.array(
                [_key(verdict, rule) for _, verdict, rule in candidates], pa.binary()
            )
        )
        best_rules = [None] * len(hosts)
        for row, verdict, rule in itertools.compress(
            candidates, cascade_contains(cascade.value, keys)
        ):
            best_rules[row] = best_rules[row] or (
                len(rule),
                len(rule.partition("/")[0]),
                verdict,
                rule,
            )
        return pa.array(best_rules, _RANKED_RULE_TYPE)

    return batch_udf(
        match_rules,
        _RANKED_RULE_TYPE,
        _MAX_SLICE_BYTES // max(1, len(shapes)) + 1,
        url_host(),
        url_path(),
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_cascade: int = MAX_RULES_PER_CASCADE,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` (its host and path, or null) and the ``verdict``.

    ``rules`` has the columns ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule takes precedence; ties go to the longer
    host, then to block. The Bloom filter cascade is built for the URLs in ``pages``, so results are exact and the
    pages are never shuffled. A rule set too large for one broadcast is applied in multiple passes.

    A null URL, or one without ``://``, has an empty host and path and gets ``default``. A rule with a null path
    matches its whole host; a rule without a host or a known verdict is skipped. Long URLs are not truncated. Rows
    are evaluated independently, including duplicates. Other columns are preserved unless an output column has the
    same name. Either DataFrame may be empty.
    """
    rules = stage_to_parquet(_prepare_rules(rules), "url-rules")
    n_passes = max(1, math.ceil(rules.count() / rules_per_cascade))
    best_col = unique_column_name(pages, "best")
    result = pages
    for pass_idx in range(n_passes):
        best_match = _find_best_rule(
            pages, rules.filter(pmod(xxhash64("key"), lit(n_passes)) == pass_idx)
        )
        if pass_idx:
            result = stage_to_parquet(result, "judged-urls")
            best_match = greatest(best_col, best_match)
        result = result.withColumn(best_col, best_match)
    rule = col(best_col)["rule"]
    verdict = coalesce(col(best_col)["verdict"], lit(default))
    return result.withColumns(
        {"host": url_host(), "path": url_path(), "rule": rule, "verdict": verdict}
    ).drop(best_col)
