"""Main text extraction from web pages, using a per-host consensus on the DOM path of the content."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, count, sort_array, when

from seasonloom.llm.frames import (
    unique_column_name,
    url_host,
    text_or_empty,
    with_struct_fields,
)
from seasonloom.llm.markup import ParsedPage
from seasonloom.llm.tasks import row_udf
from seasonloom.runtime import fits_broadcast, join_skewed, stage_to_parquet

_EXTRACTION_TYPE = pa.struct(
    [("text", pa.string()), ("content_path", pa.string()), ("by_consensus", pa.bool_())]
)


def _best_path(scores: dict[str, float]) -> str:
    return max(scores, key=scores.get)


def _vote_for_content_path(source: str) -> str | None:
    scores = ParsedPage(source).scores()
    return _best_path(scores) if max(scores.values()) > 0 else None


def _extract_page_text(source: str, winners: list[str] | None) -> tuple[str, str, bool]:
    page = ParsedPage(source)
    scores = page.scores()
    consensus_scores = {
        path: score for path, score in scores.items() if path in (winners or ())
    }
    path = _best_path(consensus_scores or scores)
    return page.text(path), path, bool(consensus_scores)


def host_paths(
    pages: DataFrame, min_share: float = 0.25, min_votes: int = 2
) -> DataFrame:
    """Return each ``host`` with its ``n_pages`` and ``winners``, the consensus content paths.

    Each page votes for the path of its highest-scoring container. A path wins with at least ``min_votes`` and
    more than ``min_share`` of the host's votes, so a host can have several templates, but their number is
    bounded. Votes are aggregated map-side before the shuffle.
    """
    votes = pages.select(
        url_host().alias("host"),
        row_udf(_vote_for_content_path, pa.string(), text_or_empty("html")).alias(
            "path"
        ),
    )
    vote_counts = stage_to_parquet(votes.groupBy("host", "path").count(), "path-votes")
    total_votes = F.sum(when(col("path").isNotNull(), col("count")))
    host_stats = vote_counts.groupBy("host").agg(
        F.sum("count").alias("n_pages"),
        total_votes.alias("cast"),
        count("*").alias("rows"),
    )
    host_stats = stage_to_parquet(host_stats, "hosts")
    is_winner = (
        (col("host") != "")
        & (col("count") >= min_votes)
        & (col("count") > min_share * col("cast"))
    )
    winning_paths = join_skewed(vote_counts, host_stats, ["host"], "rows").filter(
        is_winner
    )
    winners = winning_paths.groupBy("host").agg(
        sort_array(collect_list("path")).alias("winners")
    )
    return stage_to_parquet(
        host_stats.select("host", "n_pages").join(winners, "host", "left"), "host-paths"
    )


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Extract the main ``text`` from ``html``, and add it with its ``content_path`` and a ``by_consensus`` flag.

    ``paths`` is the output of ``host_paths`` and is computed from ``pages`` by default. Each page uses the
    highest-scoring consensus path of its host that it contains. If it has none, it falls back to its own
    highest-scoring container, taking the first on a tie. Menus, headers, footers, sidebars, notices, adverts,
    forms, scripts and comments are removed even inside that container. Character references are decoded, and
    blocks are joined with single spaces.

    Null or empty HTML yields an empty text. Malformed, very long and deeply nested pages are parsed in full. Pages
    without a host, such as those with a null URL, have no consensus. Duplicate rows each vote and are all returned.
    Input columns are preserved unless an output column has the same name. Empty input returns no rows.
    """
    host_col, weight_col, winners_col = temp_cols = [
        unique_column_name(pages, name) for name in ("host", "n_pages", "winners")
    ]
    paths = (
        (host_paths(pages) if paths is None else paths)
        .select("host", "n_pages", "winners")
        .toDF(*temp_cols)
    )
    pages_with_host = pages.withColumn(host_col, url_host())
    if fits_broadcast(paths):
        joined = pages_with_host.join(broadcast(paths), host_col, "left")
    else:
        joined = join_skewed(pages_with_host, paths, [host_col], weight_col, "left")
    return with_struct_fields(
        joined,
        row_udf(
            _extract_page_text,
            _EXTRACTION_TYPE,
            text_or_empty("html"),
            col(winners_col),
        ),
    ).drop(*temp_cols)
