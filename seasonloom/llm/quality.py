"""Threshold-based text quality rules, compiled into a single projection of built-in Spark functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from seasonloom.functions.columns import let
from seasonloom.llm.frames import text_or_empty, with_struct_fields

REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that it for was with as on be by at this are from have not or
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les des en un du une que est pour qui dans par sur au avec pas
    de la que el en y a los del se las por un para con no una su al es
""".split()

# Ratio metrics that rules can use in addition to raw counts, as (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "non_letter_ratio": ("n_non_letters", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Requires a count or ratio to be within ``[low, high]`` for texts with at least ``min_words`` words."""

    measure: str
    low: float = 0.0
    high: float = float("inf")
    min_words: int = 0

    def broken(self, counts: Column) -> Column:
        if self.measure in RATIOS:
            numerator, denominator = RATIOS[self.measure]
            value = try_divide(counts[numerator], counts[denominator])
        else:
            value = counts[self.measure]
        return (counts["n_words"] >= self.min_words) & ~value.between(
            self.low, self.high
        )


# The base rules are language-agnostic; the others target prose in the languages covered by STOP_WORDS.
BASE_RULES = (
    QualityRule("n_words", low=10),
    QualityRule("repeat_word_ratio", high=0.2),
)
RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", low=2, high=15),
    QualityRule("symbol_ratio", high=0.1),
    QualityRule("stop_word_ratio", low=0.02, min_words=50),
    QualityRule("capital_ratio", high=0.5),
    QualityRule("non_letter_ratio", high=0.4, min_words=50),
    QualityRule("dup_line_ratio", high=0.5),
    QualityRule("bullet_line_ratio", high=0.9, min_words=50),
    QualityRule("ellipsis_line_ratio", high=0.3, min_words=50),
)


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate n-gram windows.

    Sorting makes duplicates adjacent. Each duplicate window adds only the words not covered by the previous one.
    """

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_entries, index - 1)
            next_entry = get(sorted_entries, index + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    entries = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(entries), find_duplicate_starts), count_covered_words)
    )


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))
    windows = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > REPEAT_WINDOW, let(windows, _count_repeated_words)
        ).otherwise(0),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\s]")),
        "n_lines": size(lines),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]"),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add each text's counts, ``failed_rules`` (the out-of-bounds metrics, in rule order) and ``kept``.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words in any 5-gram that occurs more than once in the text.
    Requires no shuffle and runs no Python on the executors.

    Null text is treated as empty: all counts are 0, and a ratio with a zero denominator never fails a rule.
    Thresholds are inclusive, and long texts are not truncated. Rows are evaluated independently, so duplicate
    rows, null ids and empty input need no special handling. Other columns are preserved unless an output column
    has the same name.
    """
    text = text_or_empty()
    all_words = regexp_extract_all(text, lit(r"\S+"), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))

    def apply_rules(counts: Column) -> Column:
        violations = array(*(when(rule.broken(counts), rule.measure) for rule in rules))
        failed_rules = array_compact(violations.cast("array<string>"))
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    text_counts = let(
        all_words,
        lambda words: let(
            all_lines,
            lambda lines: _compute_text_counts(text, words, lines, stop_words),
        ),
    )
    return with_struct_fields(docs, let(text_counts, apply_rules))
