"""Cleaning, filtering and row numbering for long-format panels."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    avg,
    col,
    collect_list,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
)

from seasonloom.functions.numbers import (
    exact_mean,
    finite_or_null,
    is_finite,
    is_missing,
)
from seasonloom.panel import Panel

TimeBound = str | dt.date | None


def average_repeats(
    df: DataFrame, panel: Panel, measures: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate by series and non-null timestamp, averaging each measure's finite values (null if none).

    Duplicates are partially aggregated before the shuffle, and the shuffle key includes the
    timestamp, so a series that dominates the input does not cause skew.
    """
    means = [
        exact_mean(finite_or_null(name)).alias(name)
        for name in measures or [panel.value]
    ]
    return df.filter(isnotnull(panel.time)).groupBy(*panel.keys, panel.time).agg(*means)


def drop_missing_points(df: DataFrame, panel: Panel) -> DataFrame:
    """Drop rows without a finite value, then deduplicate with ``average_repeats``."""
    return average_repeats(df.filter(is_finite(panel.value)), panel)


def filter_time_range(
    df: DataFrame, panel: Panel, start: TimeBound = None, end: TimeBound = None
) -> DataFrame:
    """Filter rows to ``[start, end)``. Each bound is optional and may be a partial date such as ``"1990"``."""
    time = col(panel.time)
    if start is not None:
        df = df.filter(time >= lit(str(start)).cast("timestamp_ntz"))
    if end is not None:
        df = df.filter(time < lit(str(end)).cast("timestamp_ntz"))
    return df


def train_test_split(
    df: DataFrame, panel: Panel, cutoff: str | dt.date
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows before ``cutoff`` and test rows at or after it."""
    return filter_time_range(df, panel, end=cutoff), filter_time_range(
        df, panel, start=cutoff
    )


def missing_rows(df: DataFrame, panel: Panel) -> DataFrame:
    """Return the rows whose value is null or NaN."""
    return df.filter(is_missing(panel.value))


def _row_has_no_nulls(df: DataFrame) -> Column:
    all_not_null = lit(True)
    for name in df.columns:
        all_not_null &= isnotnull(name)
    return all_not_null


def drop_nulls(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column. Unlike ``dropna``, this keeps NaN."""
    return df.filter(_row_has_no_nulls(df))


def require_no_nulls(df: DataFrame) -> DataFrame:
    """Add a lazy assertion that fails on the first null when the rows are evaluated. Needs no extra pass."""
    return df.filter(
        isnull(
            assert_true(
                _row_has_no_nulls(df), f"Null in one of the columns {df.columns}"
            )
        )
    )


def with_position(df: DataFrame, panel: Panel, name: str = "position") -> DataFrame:
    """Add a 1-based row number within each series, ordered by time."""
    return df.withColumn(name, row_number().over(panel.ordered).cast("long"))


def head_and_tail(
    df: DataFrame, panel: Panel, count: int = 5, skip: int = 0
) -> DataFrame:
    """Return the first and last ``count`` points of each series, with their ``side`` and ``position``.

    ``skip`` excludes that many points from each end first.
    """
    numbered_df = with_position(df, panel)
    position_from_end = F.count("*").over(panel.whole) - col("position") + 1
    rank_by_side = create_map(lit("head"), "position", lit("tail"), "from_end")
    return (
        numbered_df.withColumn("from_end", position_from_end)
        .select(*numbered_df.columns, explode(rank_by_side).alias("side", "rank"))
        .filter(col("rank").between(skip + 1, skip + count))
        .select(*panel.keys, "side", "position", panel.time, panel.value)
    )


def subtract_series_min(panel: Panel) -> Column:
    """Subtract the series minimum from the value to preserve precision for small variations around a large level."""
    return col(panel.value) - F.min(panel.value).over(panel.whole)


def standardize(df: DataFrame, panel: Panel, name: str = "z") -> DataFrame:
    """Add each point's z-score within its series; null for a single point or a constant series."""
    shifted_value = col(name)
    series_window = panel.whole
    z_score = try_divide(
        shifted_value - avg(shifted_value).over(series_window),
        stddev_samp(shifted_value).over(series_window),
    )
    return df.withColumn(name, subtract_series_min(panel)).withColumn(name, z_score)


def pack_series(df: DataFrame, panel: Panel) -> DataFrame:
    """Collect each series into one row whose time and value columns are arrays sorted by time.

    Use only for methods that need a whole series at once. With duplicates averaged first, a row takes
    16 bytes per distinct timestamp.
    """
    points = sort_array(
        collect_list(struct(panel.time, col(panel.value).cast("double").alias("value")))
    )
    return df.groupBy(*panel.keys).agg(
        points[panel.time].alias(panel.time), points["value"].alias(panel.value)
    )
