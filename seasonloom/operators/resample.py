"""Aggregations of series by calendar period, time of week and hierarchy level."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    grouping,
    isnotnull,
    lit,
    max_by,
    month,
    sequence,
    stddev_samp,
    try_divide,
    weekday,
    when,
    year,
)

from seasonloom.functions.arrays import array_sum, array_drop_nulls
from seasonloom.functions.calendar import (
    Frequency,
    add_hours,
    format_time,
    start_of_day,
    month_start,
)
from seasonloom.functions.numbers import finite_or_null
from seasonloom.operators.profiles import explode_hours
from seasonloom.panel import Panel
from seasonloom.runtime import split_by


def _daily_partial_aggregates(
    profiles: DataFrame, panel: Panel, frequency: Frequency
) -> DataFrame:
    """Split each day at period boundaries and aggregate each slice."""
    hours_per_slice = frequency.count if frequency.unit == "hour" else 24
    slices = profiles.withColumn(
        "hour", explode(sequence(lit(0), lit(23), lit(hours_per_slice)))
    )
    return slices.withColumn(
        "values", array_drop_nulls(F.slice("hours", col("hour") + 1, hours_per_slice))
    ).select(
        *panel.keys,
        frequency.floor(add_hours(start_of_day("date"), "hour")).alias("period_start"),
        F.size("values").cast("long").alias("n_readings"),
        array_sum("values").alias("total"),
        array_max("values").alias("peak"),
    )


def resample(profiles: DataFrame, panel: Panel, frequency: Frequency) -> DataFrame:
    """Compute the count, ``total``, ``mean`` and ``peak`` of the readings in each non-empty period.

    Periods of up to a day fit within one profile and need no shuffle.
    """
    periods = _daily_partial_aggregates(profiles, panel, frequency)
    if frequency.unit not in ("hour", "day"):
        periods = periods.groupBy(*panel.keys, "period_start").agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum("total").alias("total"),
            F.max("peak").alias("peak"),
        )
    return periods.filter("n_readings > 0").select(
        *panel.keys,
        lit(frequency.name).alias("grain"),
        "period_start",
        frequency.shift("period_start", 1).alias("period_end"),
        "n_readings",
        "total",
        expr("total / n_readings AS mean"),
        "peak",
    )


def weekly_profile(profiles: DataFrame, panel: Panel) -> DataFrame:
    """Compute count, ``mean`` and ``std`` per weekday and hour; ``index`` is ``mean`` divided by the series mean."""
    # Partition by series before exploding so the aggregation and the window share one shuffle.
    hourly_stats = (
        explode_hours(
            split_by(profiles, *panel.keys).withColumn("weekday", weekday("date")),
            panel,
        )
        .filter(isnotnull(panel.value))
        .groupBy(*panel.keys, "weekday", col("hour").alias("hour_of_day"))
        .agg(
            count("*").alias("n_readings"),
            F.sum(panel.value).alias("total"),
            stddev_samp(panel.value).alias("std"),
        )
    )
    mean = expr("total / n_readings")
    series_mean = F.sum("total").over(panel.whole) / F.sum("n_readings").over(
        panel.whole
    )
    indexed_stats = hourly_stats.withColumns(
        {"mean": mean, "index": try_divide(mean, series_mean)}
    )
    return indexed_stats.select(
        *panel.keys, "weekday", "hour_of_day", "n_readings", "mean", "std", "index"
    )


def monthly_totals(df: DataFrame, panel: Panel, name: str = "total") -> DataFrame:
    """Sum the finite values per series and ``month_start``; a month with rows but no finite values sums to 0."""
    return (
        df.filter(isnotnull(panel.time))
        .groupBy(*panel.keys, month_start(panel.time).alias("month_start"))
        .agg(coalesce(F.sum(finite_or_null(panel.value)), lit(0.0)).alias(name))
    )


def with_season_labels(df: DataFrame, panel: Panel) -> DataFrame:
    """Return the panel columns with ``year``, ``month_num`` and ``month_name`` for use in a seasonal plot."""
    return df.select(
        *panel.keys,
        panel.time,
        year(panel.time).alias("year"),
        month(panel.time).alias("month_num"),
        format_time(panel.time, "%b").alias("month_name"),
        panel.value,
    )


def year_end_values(df: DataFrame, panel: Panel) -> DataFrame:
    """Return each year's ``last_month`` and ``last_value``, with the series' ``first_year`` and ``n_years``."""
    return (
        df.groupBy(*panel.keys, year(panel.time).alias("year"))
        .agg(
            month(F.max(panel.time)).alias("last_month"),
            max_by(panel.value, panel.time).alias("last_value"),
        )
        .withColumns(
            {
                "first_year": F.min("year").over(panel.whole),
                "n_years": count("*").over(panel.whole),
            }
        )
    )


def hierarchy_totals(
    df: DataFrame, panel: Panel, attributes: Sequence[str]
) -> DataFrame:
    """Sum the series at each timestamp for every subset of the string columns in ``attributes``.

    ``level`` concatenates the grouping column names, or is ``total`` for the grand total. Attributes
    outside the grouping set are empty strings.
    """
    subsets = [
        subset
        for size in range(len(attributes) + 1)
        for subset in itertools.combinations(attributes, size)
    ]
    level_name = concat_ws(
        "_", *(when(grouping(name) == 0, name) for name in attributes)
    )
    totals = df.groupingSets(
        [[*subset, panel.time] for subset in subsets], *attributes, panel.time
    ).agg(
        level_name.alias("level"),
        F.sum(panel.value).alias(panel.value),
        count("*").alias("n_series"),
    )
    return totals.select(
        expr("IF(level = '', 'total', level) AS level"),
        *(coalesce(name, lit("")).alias(name) for name in attributes),
        panel.time,
        panel.value,
        "n_series",
    )
