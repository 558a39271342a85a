"""Data quality checks for irregular days, missing values and invalid values."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    date_diff,
    explode,
    hour,
    lead,
    lit,
    map_from_arrays,
    trunc,
    unix_date,
    weekday,
    when,
    year,
)

from seasonloom.functions.columns import quoted
from seasonloom.functions.numbers import (
    exact_mean,
    finite_or_null,
    is_missing,
    parse_numbers,
)
from seasonloom.operators.grid import explode_range
from seasonloom.operators.profiles import explode_hours
from seasonloom.panel import Panel
from seasonloom.runtime import split_by


def day_completeness(daily_df: DataFrame, panel: Panel) -> DataFrame:
    """Count the hourly rows per date in ``merge_profiles`` output, and flag dates where the count is not 24."""
    n_hours = col("n_records") * 24
    return daily_df.select(
        *panel.keys,
        "date",
        n_hours.alias("n_hours"),
        "hours_with_value",
        (n_hours != 24).alias("irregular"),
    )


def missing_by_day(daily_df: DataFrame, panel: Panel) -> DataFrame:
    """Return the dates in ``merge_profiles`` output that have missing values, with their counts."""
    return daily_df.filter("n_missing > 0").select(*panel.keys, "date", "n_missing")


def missing_calendar(daily_df: DataFrame, panel: Panel) -> DataFrame:
    """Expand ``merge_profiles`` output to each series' full date range; ``n_missing`` is null for dates with no record."""
    days_to_next = coalesce(
        date_diff(lead("date").over(panel.whole.orderBy("date")), "date"), lit(1)
    )
    date = date_add("date", col("days_later").cast("int"))
    return explode_range(
        daily_df.select(*panel.keys, "date", "n_missing"), days_to_next, "days_later"
    ).select(
        *panel.keys,
        date.alias("date"),
        year(date).alias("year"),
        trunc(date, "week").alias("week_start"),
        weekday(date).alias("weekday"),
        when(col("days_later") == 0, col("n_missing")).alias("n_missing"),
    )


def hourly_duplicate_stats(profiles: DataFrame, panel: Panel) -> DataFrame:
    """Summarize ``records_to_profiles`` output per series and hour: record count and finite-value count, mean and range."""
    # Colocate each date's records before unpivoting, and aggregate only the dates that have duplicate records.
    day_keys = [*panel.keys, "date"]
    value = finite_or_null(panel.value)
    records = split_by(profiles, *day_keys).withColumn(
        "n_records", count("*").over(Window.partitionBy(*day_keys))
    )
    hourly_df = explode_hours(records, panel)
    duplicates_df = (
        hourly_df.filter("n_records > 1")
        .groupBy(*day_keys, panel.time, "n_records")
        .agg(
            count(value).alias("n_values"),
            exact_mean(value).alias(panel.value),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
        .drop("date")
    )
    stat_cols = dict.fromkeys((panel.value, "min_value", "max_value"), value)
    unique_df = hourly_df.filter("n_records = 1").withColumns(
        stat_cols | {"n_values": value.isNotNull().cast("long")}
    )
    return duplicates_df.unionByName(unique_df.select(duplicates_df.columns))


def validate_hours(
    profiles: DataFrame,
    panel: Panel,
    spike_above: float,
    dropout_below: float,
    days: int = 7,
    min_days: int = 5,
) -> DataFrame:
    """Return one row per profile hour, with its ``typical`` baseline value and a ``status``.

    The baseline is the median of the same hour over the ``days`` dates before and after, provided at least
    ``min_days`` of them have a value. The status is ``missing`` for a null value and ``unchecked`` when there is no
    positive baseline. Otherwise it is ``spike`` if the value is strictly above ``spike_above`` times the baseline,
    ``dropout`` if it is strictly below ``dropout_below`` times the baseline, and ``ok`` in between.
    """
    day_window = panel.whole.orderBy(unix_date("date"))
    neighbour_days = concat(
        *(
            collect_list("hours").over(day_window.rangeBetween(*bounds))
            for bounds in ((-days, -1), (1, days))
        )
    )
    peer_exprs = [f"get(get(around, {day}), hour)" for day in range(2 * days)]
    # A descending sort puts the nulls last.
    peer_cols = {
        "peers": F.expr(f"sort_array(array({', '.join(peer_exprs)}), false)"),
        "n_peers": F.expr(
            " + ".join(f"int({expr} IS NOT NULL)" for expr in peer_exprs)
        ),
    }
    median = F.expr(
        "get(peers, int((n_peers - 1) / 2)) / 2 + get(peers, int(n_peers / 2)) / 2"
    )
    value = col(panel.value)
    typical = col("typical")
    status = (
        when(value.isNull(), "missing")
        .when(typical.isNull() | (typical <= 0), "unchecked")
        .when(value > spike_above * typical, "spike")
        .when(value < dropout_below * typical, "dropout")
        .otherwise("ok")
    )
    return (
        explode_hours(
            split_by(profiles, *panel.keys).withColumn("around", neighbour_days), panel
        )
        .withColumns(peer_cols)
        .select(
            *panel.columns, when(col("n_peers") >= min_days, median).alias("typical")
        )
        .withColumn("status", status)
    )


def hourly_rows_by_day(df: DataFrame, panel: Panel, *extra_aggs: Column) -> DataFrame:
    """Audit a long-format batch or streaming DataFrame per series and date, including any ``extra_aggs``.

    Distinct hours are counted with a 24-bit mask, which keeps streaming state at a fixed size.
    """
    hour_bit = call_function("shiftleft", lit(1), hour(panel.time))
    return (
        df.groupBy(*panel.keys, col(panel.time).cast("date").alias("date"))
        .agg(
            count("*").alias("n_hours"),
            bit_count(bit_or(hour_bit)).cast("long").alias("distinct_hours"),
            count_if(is_missing(panel.value)).alias("n_missing"),
            *extra_aggs,
        )
        .withColumn("irregular", F.expr("n_hours != 24 OR distinct_hours != 24"))
    )


def null_counts(df: DataFrame, numeric_text: Collection[str] = ()) -> DataFrame:
    """Return one row per column with its counts of null, NaN, unparseable and valid values, computed in one pass.

    Only the string columns listed in ``numeric_text`` are parsed as numbers.
    """
    count_exprs = []
    positions = {name: index for index, name in enumerate(numeric_text)}
    for name, data_type in df.dtypes:
        value = (
            f"parsed_cells[{positions[name]}]" if name in positions else quoted(name)
        )
        is_nan = (
            f"isnan({value})"
            if name in positions or data_type in ("float", "double")
            else "false"
        )
        count_exprs.append(
            f"struct(count({quoted(name)}) AS present, count({value}) AS read, count_if({is_nan}) AS nan)"
        )
    parsed = (
        df.withColumn("parsed_cells", parse_numbers(*positions)) if positions else df
    )
    totals = parsed.agg(
        count("*").alias("n_rows"),
        F.expr(f"array({', '.join(count_exprs)})").alias("figures"),
    )
    counts_by_column = map_from_arrays(lit(df.columns), "figures")
    return totals.select(
        "n_rows", explode(counts_by_column).alias("column_name", "n")
    ).selectExpr(
        "column_name",
        "n_rows - n.present AS n_null",
        "n.nan AS n_nan",
        "n.present - n.read AS n_unreadable",
        "n.read - n.nan AS n_numbers",
    )
