"""Monthly peaks of individual series and of their sum."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    array_position,
    broadcast,
    col,
    count,
    day,
    explode,
    expr,
    first,
    get,
    inline,
    isnotnull,
    lit,
    min_by,
    month,
    percentile,
    struct,
    try_divide,
    when,
)

from seasonloom.functions.calendar import add_hours, start_of_day, month_start
from seasonloom.panel import Panel


def peak_candidates(profiles: DataFrame, panel: Panel) -> DataFrame:
    """Select the readings that can be a monthly peak: each daily maximum, and midnight on the 1st."""
    peak_hour = (array_position("hours", array_max("hours")) - 1).cast("int")
    candidate_hours = when(day("date") == 1, array(peak_hour, lit(0))).otherwise(
        array(peak_hour)
    )
    return (
        profiles.withColumn("hour", explode(candidate_hours))
        .select(
            *panel.keys,
            add_hours(start_of_day("date"), "hour").alias(panel.time),
            get("hours", "hour").alias(panel.value),
        )
        .filter(isnotnull(panel.value))
    )


def earliest_peak(value_col: str, time_col: str) -> list[Column]:
    """Return aggregate expressions for the maximum value (``peak``) and its earliest timestamp (``peak_time``)."""
    return [
        F.max(value_col).alias("peak"),
        min_by(time_col, struct(-col(value_col), time_col)).alias("peak_time"),
    ]


def monthly_extremes(df: DataFrame, panel: Panel) -> DataFrame:
    """Compute ``peak``, its earliest ``peak_time`` and ``opening`` per series and calendar month.

    ``opening`` is the value at midnight on the 1st. Each row depends only on that month's readings,
    so months can be refreshed independently.
    """
    opening_value = when(
        col(panel.time) == start_of_day(month_start(panel.time)), col(panel.value)
    )
    return df.groupBy(*panel.keys, month_start(panel.time).alias("month_start")).agg(
        *earliest_peak(panel.value, panel.time), F.max(opening_value).alias("opening")
    )


def include_closing_midnight(extremes: DataFrame, panel: Panel) -> DataFrame:
    """Recompute peaks from ``monthly_extremes`` so each month includes the next month's first midnight.

    No row is added for the month before a series' first month.
    """
    current_month_peak = struct("month_start", "peak", "peak_time")
    is_after_first_month = col("month_start") > F.min("month_start").over(panel.whole)
    previous_month_candidate = struct(
        add_months("month_start", -1).alias("month_start"),
        when(col("is_later"), col("opening")).alias("peak"),
        start_of_day("month_start").alias("peak_time"),
    )
    return (
        extremes.withColumn("is_later", is_after_first_month)
        .select(
            *panel.keys, inline(array(current_month_peak, previous_month_candidate))
        )
        .filter("peak IS NOT NULL")
        .groupBy(*panel.keys, "month_start")
        .agg(*earliest_peak("peak", "peak_time"))
    )


def monthly_peaks(
    df: DataFrame, panel: Panel, closed: Literal["both", "left"] = "both"
) -> DataFrame:
    """Compute ``peak`` and ``peak_time`` per series and month; ``closed`` sets which boundaries are inclusive."""
    if closed not in ("both", "left"):
        raise ValueError(f"closed must be 'both' or 'left', got {closed!r}")
    extremes = monthly_extremes(df.repartition(*panel.keys), panel)
    return (
        include_closing_midnight(extremes, panel)
        if closed == "both"
        else extremes.drop("opening")
    )


def peaks_by_year(peaks: DataFrame, panel: Panel, years: Sequence[int]) -> DataFrame:
    """Pivot ``monthly_peaks`` to one row per series and ``month_num``, with a ``peak_<year>`` column per year."""
    return peaks.groupBy(*panel.keys, month("month_start").alias("month_num")).agg(
        *(
            F.max(when(F.year("month_start") == year, col("peak"))).alias(
                f"peak_{year}"
            )
            for year in years
        )
    )


def peak_box_stats(peaks: DataFrame, panel: Panel) -> DataFrame:
    """Compute box plot statistics with 1.5 IQR fences over each year's ``monthly_peaks`` (at most twelve)."""
    quartiles = percentile("peak", [0.25, 0.5, 0.75]).over(
        Window.partitionBy(*panel.keys, "year")
    )
    peaks_with_fences = (
        peaks.withColumn("year", F.year("month_start"))
        .withColumn("q", quartiles)
        .selectExpr(
            "*",
            "q[0] - 1.5D * (q[2] - q[0]) AS lower_fence",
            "q[2] + 1.5D * (q[2] - q[0]) AS upper_fence",
        )
    )
    return peaks_with_fences.groupBy(*panel.keys, "year").agg(
        count("*").alias("n_months"),
        F.min("peak").alias("min_peak"),
        *(
            first(get("q", index)).alias(name)
            for index, name in enumerate(("q1", "median", "q3"))
        ),
        F.max("peak").alias("max_peak"),
        first("lower_fence").alias("lower_fence"),
        first("upper_fence").alias("upper_fence"),
        expr("count_if(peak NOT BETWEEN lower_fence AND upper_fence) AS n_outliers"),
    )


def coincident_peaks(profiles: DataFrame, panel: Panel) -> DataFrame:
    """Compute each series' contribution to the monthly system peak, the hour when the sum of all series is highest.

    Returns ``peak_time``, the system ``total``, the series' ``value`` and ``share`` at that hour,
    and the series' own monthly maximum (``own_peak``).
    """
    system_panel = Panel((), panel.time, panel.value)
    hourly_sums_sql = ", ".join(f"sum(hours[{hour}])" for hour in range(24))
    system_profiles = profiles.groupBy("date").agg(
        expr(f"array({hourly_sums_sql})").alias("hours")
    )
    system_peaks = monthly_extremes(
        peak_candidates(system_profiles, system_panel), system_panel
    )
    value_at_peak = when(
        col("date") == col("peak_time").cast("date"), get("hours", F.hour("peak_time"))
    )
    # Safe to broadcast: one row per month is at most 119,988 narrow rows for years 1 to 9999. A null-safe
    # join condition adds no filter to either side, so both still share a single scan of the profiles.
    return (
        profiles.join(
            broadcast(system_peaks), month_start("date").eqNullSafe(col("month_start"))
        )
        .groupBy("month_start", *panel.keys, "peak_time", col("peak").alias("total"))
        .agg(
            F.max(value_at_peak).alias("value"),
            F.max(array_max("hours")).alias("own_peak"),
        )
        .filter("own_peak IS NOT NULL")
        .withColumn("share", try_divide("value", "total"))
    )
