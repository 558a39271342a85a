"""Day profiles: the internal representation of hourly series.

A profile is one row ``(keys, date, hours)`` whose array holds the day's 24 values, with null for
missing hours. Hourly operators shuffle, sort and window these rows, 24 times fewer than in a
long-format table, and unpivot only the result.
"""

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
)

from seasonloom.functions.arrays import (
    array_count,
    collect_in_order,
    has_no_missing_values,
    array_drop_nulls,
)
from seasonloom.functions.calendar import add_hours, calendar_date, start_of_day
from seasonloom.functions.numbers import finite_or_null, is_missing, parse_numbers
from seasonloom.operators.series import filter_time_range
from seasonloom.panel import Panel
from seasonloom.runtime import split_by
from seasonloom.sources.tables import HOUR_COLUMNS

# Selects the ``hour_mask`` bits up to and including the row's hour. Only valid after ``explode_hours``.
UP_TO_HOUR_MASK_SQL = "(shiftleft(2, hour) - 1)"

_HOUR_VALUE_EXPRS = tuple(f"get(hours, {hour})" for hour in range(24))
_IS_FINITE_SQL = "abs({}) < double('inf')"


def _hourly_means(value_exprs: Sequence[str]) -> Column:
    """Aggregate each SQL expression to its mean, with no rounding error when all its values are identical.

    A mean of n rows is off by less than n rounding errors, so a mean that close to the minimum is snapped to it.
    Unlike ``numbers.exact_mean``, this needs no maximum, which matters when shuffling 24 sets of aggregates.
    """
    means_sql, mins_sql = (
        ", ".join(f"{agg_func}({expr})" for expr in value_exprs)
        for agg_func in ("avg", "min")
    )
    snap_to_min_sql = f"(mean, low) -> IF(abs(mean - low) <= count(*) * {math.ulp(0.5)}D * abs(low), low, mean)"
    return F.expr(
        f"IF(count(*) < 3, array({means_sql}), zip_with(array({means_sql}), array({mins_sql}), {snap_to_min_sql}))"
    ).alias("hours")


def record_date() -> Column:
    """Return the date of a wide-format daily record, or null if it is invalid."""
    return calendar_date("year", "month", "day")


def invalid_date_records(records: DataFrame) -> DataFrame:
    """Return the wide-format daily records that have no valid calendar date, unchanged."""
    return records.filter(record_date().isNull())


def _before(cutoff: dt.date) -> Column:
    """Match records before ``cutoff``, comparing raw date parts so predicate pushdown can use file statistics."""
    return F.expr(
        f"year < {cutoff.year} OR year = {cutoff.year} AND (month < {cutoff.month} OR month = {cutoff.month} AND day < {cutoff.day})"
    )


def records_to_profiles(
    records: DataFrame,
    panel: Panel,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Convert each wide record ``(keys, year, month, day, h1..h24)`` dated in ``[start, end)`` to a profile.

    Duplicates, NaN and infinities are kept. Records with invalid dates are dropped.
    """
    if start is not None:
        records = records.filter(~_before(start))
    if end is not None:
        records = records.filter(_before(end))
    hour_dtypes = {
        name: data_type for name, data_type in records.dtypes if name in HOUR_COLUMNS
    }
    if "string" in hour_dtypes.values():
        # Schema inference assigns a numeric type to columns whose values contain no comma.
        string_casts = {
            name: col(name).cast("string")
            for name, data_type in hour_dtypes.items()
            if data_type != "string"
        }
        records, hours = records.withColumns(string_casts), parse_numbers(*HOUR_COLUMNS)
    else:
        hours = array(*HOUR_COLUMNS).cast("array<double>")
    return records.select(
        *panel.keys, record_date().alias("date"), hours.alias("hours")
    ).filter("date IS NOT NULL")


def hour_mask() -> Column:
    """Return an integer bitmask in which bit h is set if the profile has a finite value for hour h."""
    is_complete = has_no_missing_values("hours") & F.expr(
        _IS_FINITE_SQL.format("array_max(hours) - array_min(hours)")
    )
    bits_sql = f"transform(hours, (cell, hour) -> IF({_IS_FINITE_SQL.format('cell')}, shiftleft(1, hour), 0))"
    return when(is_complete, 2**24 - 1).otherwise(
        F.expr(f"aggregate({bits_sql}, 0, (mask, bit) -> mask | bit)")
    )


def merge_profiles(profiles: DataFrame, panel: Panel) -> DataFrame:
    """Deduplicate to one profile per series and date by averaging each hour's finite values.

    The same pass yields the daily audit metrics ``n_records``, ``n_missing`` (null or NaN values across
    all records) and ``hours_with_value``; Spark prunes any that are unused. The shuffle key includes
    the date, so one large series does not cause skew. The shuffle precedes the aggregation because a day's partial
    sums, counts and minima are three times the size of its profile, and a scan task would buffer them for a whole file.
    """
    finite_exprs = [
        f"IF({_IS_FINITE_SQL.format(expr)}, {expr}, NULL) AS {name}"
        for expr, name in zip(_HOUR_VALUE_EXPRS, HOUR_COLUMNS)
    ]
    n_missing = when(has_no_missing_values("hours"), 0).otherwise(
        size(F.filter("hours", is_missing))
    )
    return (
        split_by(
            profiles.withColumns({"n_missing": n_missing, "mask": hour_mask()}),
            *panel.keys,
            "date",
        )
        .selectExpr("*", *finite_exprs)
        .groupBy(*panel.keys, "date")
        .agg(
            _hourly_means(HOUR_COLUMNS),
            count("*").alias("n_records"),
            F.sum("n_missing").alias("n_missing"),
            bit_count(bit_or("mask")).cast("long").alias("hours_with_value"),
        )
    )


def panel_to_profiles(df: DataFrame, panel: Panel) -> DataFrame:
    """Pivot a long-format panel to profiles, averaging the finite values within each hour."""
    time = col(panel.time)
    readings = df.select(
        *panel.keys,
        time.cast("date").alias("date"),
        F.hour(time).alias("hour"),
        finite_or_null(panel.value).alias("cell"),
    )
    means = _hourly_means([f"IF(hour = {hour}, cell, NULL)" for hour in range(24)])
    return readings.groupBy(*panel.keys, "date").agg(means)


def day_profiles(
    df: DataFrame,
    panel: Panel,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Return cleaned profiles for ``[start, end)`` from wide records, a long-format panel or stored profiles."""
    if "hours" in df.columns:
        return filter_time_range(df, Panel(panel.keys, "date"), start, end)
    if set(HOUR_COLUMNS) <= set(df.columns):
        return merge_profiles(records_to_profiles(df, panel, start, end), panel).select(
            *panel.keys, "date", "hours"
        )
    return panel_to_profiles(filter_time_range(df, panel, start, end), panel)


def explode_hours(profiles: DataFrame, panel: Panel) -> DataFrame:
    """Explode each profile into 24 rows, adding ``hour`` and the panel's time and value columns."""
    # A non-outer explode would add a filter on the array, which would parse every value again.
    return (
        profiles.withColumn(panel.time, start_of_day("date"))
        .select("*", posexplode_outer("hours").alias("hour", panel.value))
        .withColumn(panel.time, add_hours(panel.time, "hour"))
    )


def to_panel(profiles: DataFrame, panel: Panel, keep_nulls: bool = False) -> DataFrame:
    """Unpivot profiles to one row per hour, dropping null values unless ``keep_nulls`` is set."""
    readings = explode_hours(profiles, panel).select(*panel.columns)
    return readings if keep_nulls else readings.filter(isnotnull(panel.value))


def numbered_readings(profiles: DataFrame, panel: Panel) -> DataFrame:
    """Unpivot like ``to_panel`` and add a 1-based ``position``. Each series is contiguous and in time order."""
    cumulative_count = F.sum(bit_count("mask")).over(panel.whole.orderBy("date"))
    days = profiles.withColumn("mask", hour_mask()).withColumn(
        "n_earlier", cumulative_count - bit_count("mask")
    )
    position = F.expr(
        f"n_earlier + bit_count(mask & {UP_TO_HOUR_MASK_SQL}) AS position"
    )
    return (
        explode_hours(days, panel)
        .filter(isnotnull(panel.value))
        .select(*panel.columns, position)
    )


def _non_null_hours() -> Column:
    all_hours = sequence(lit(0), lit(23))
    hours_with_value = F.filter(all_hours, lambda hour: get("hours", hour).isNotNull())
    return when(has_no_missing_values("hours"), all_hours).otherwise(hours_with_value)


def last_reading_time() -> Column:
    """Return the timestamp of a profile's last non-null value, or null if it has none."""
    return add_hours(start_of_day("date"), array_max(_non_null_hours()))


def pack_profiles(profiles: DataFrame, panel: Panel) -> DataFrame:
    """Collect each series into arrays like ``series.pack_series``, without unpivoting the profiles first."""
    times = transform(_non_null_hours(), lambda hour: add_hours("day_start", hour))
    days = profiles.withColumn("day_start", start_of_day("date")).select(
        *panel.keys,
        "day_start",
        struct(times.alias("times"), array_drop_nulls("hours").alias("values")).alias(
            "day"
        ),
    )
    sorted_days = collect_in_order("day", "day_start")
    return days.groupBy(*panel.keys).agg(
        flatten(sorted_days["times"]).alias(panel.time),
        flatten(sorted_days["values"]).alias(panel.value),
    )


def latest_days(profiles: DataFrame, panel: Panel, n_readings: int) -> DataFrame:
    """Return the fewest trailing days of each series that contain its last ``n_readings`` readings."""
    reverse_cumulative_count = F.sum("n_readings").over(
        panel.whole.orderBy(desc("date"))
    )
    return (
        profiles.withColumn("n_readings", array_count("hours"))
        .withColumn("n_later", reverse_cumulative_count - col("n_readings"))
        .filter(col("n_later") < n_readings)
        .select(profiles.columns)
    )


def split_into_blocks(profiles: DataFrame, panel: Panel, block_size: int) -> DataFrame:
    """Split each series into blocks of ``block_size`` consecutive readings, skipping gaps.

    This lets methods that index by position rather than by time access lags of up to ``block_size``
    while keeping row size bounded. Returns the keys, ``block`` (0-based), ``values`` (shorter only in the
    last block), ``previous`` (the preceding block's values, or empty) and ``last_time`` (the timestamp of
    the last reading on the block's last date).
    """
    days = split_by(profiles, *panel.keys)
    days = days.withColumns(
        {"values": array_drop_nulls("hours"), "last_time": last_reading_time()}
    )
    start = col("start")
    end = col("end")
    block_start = col("block") * block_size
    slice_start = greatest(start, block_start)
    block_slice = F.slice(
        "values",
        (slice_start - start + 1).cast("int"),
        (least(end, block_start + block_size) - slice_start).cast("int"),
    )
    return (
        days.withColumn("end", F.sum(size("values")).over(panel.whole.orderBy("date")))
        .withColumn("start", end - size("values"))
        .filter(start < end)
        .withColumn(
            "block",
            explode(sequence(floor(start / block_size), floor((end - 1) / block_size))),
        )
        .groupBy(*panel.keys, "block")
        .agg(
            flatten(collect_in_order(block_slice, "date")).alias("values"),
            F.max("last_time").alias("last_time"),
        )
        .withColumn(
            "previous",
            coalesce(lag("values").over(panel.whole.orderBy("block")), array()),
        )
    )
