"""Gap detection and imputation for time series."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    date_add,
    desc,
    element_at,
    expr,
    get,
    isnotnull,
    last,
    lead,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from seasonloom.functions.arrays import array_count, array_sum
from seasonloom.functions.calendar import HOURLY, hours_between
from seasonloom.operators.grid import explode_range
from seasonloom.operators.profiles import explode_hours, pack_profiles, to_panel
from seasonloom.operators.series import TimeBound, with_position
from seasonloom.panel import Panel
from seasonloom.runtime import split_by


def interpolate(
    df: DataFrame, panel: Panel, measures: Sequence[str] | None = None
) -> DataFrame:
    """Linearly interpolate null measures by row position within each series.

    Leading nulls stay null, and trailing nulls are forward-filled with the last known value.
    """
    position = col("row_position")
    # Use two expanding window frames; a frame ending at unboundedFollowing would take quadratic time.
    forward_window = panel.ordered.rowsBetween(Window.unboundedPreceding, 0)
    backward_window = panel.whole.orderBy(desc(panel.time)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    neighbours, filled = {}, {}
    for name in measures or [panel.value]:
        known_point = when(
            isnotnull(name), struct(position.alias("at"), col(name).alias("value"))
        )
        neighbours[f"{name}_before"] = last(known_point, ignorenulls=True).over(
            forward_window
        )
        neighbours[f"{name}_after"] = last(known_point, ignorenulls=True).over(
            backward_window
        )
        before = col(f"{name}_before")
        after = col(f"{name}_after")
        delta = try_divide(
            (after.value - before.value) * (position - before.at), after.at - before.at
        )
        filled[name] = coalesce(before.value + delta, before.value)
    return (
        with_position(df, panel, "row_position")
        .withColumns(neighbours)
        .withColumns(filled)
        .select(df.columns)
    )


def _find_gaps(profiles: DataFrame, panel: Panel, until: TimeBound = None) -> DataFrame:
    """Return the reading before each gap, with ``next_time``, ``next_value`` and the gap length ``n_hours``.

    Only readings at the boundary of a consecutive run or a day can border a gap, so only those are shuffled.
    """
    is_boundary = expr("get(hours, hour - 1) IS NULL OR get(hours, hour + 1) IS NULL")
    boundary_df = (
        explode_hours(profiles, panel)
        .filter(isnotnull(panel.value) & is_boundary)
        .select(*panel.columns, expr("get(hours, hour + 1) IS NULL").alias("ends_run"))
    )
    series_end = lit(until and str(until)).cast("timestamp_ntz")
    return (
        split_by(boundary_df, *panel.keys)
        .withColumn(
            "next_time", coalesce(lead(panel.time).over(panel.ordered), series_end)
        )
        .withColumn(
            "next_value", coalesce(lead(panel.value).over(panel.ordered), panel.value)
        )
        .withColumn("n_hours", hours_between(panel.time, "next_time") - 1)
        .filter("ends_run AND n_hours > 0")
    )


def find_gap_runs(profiles: DataFrame, panel: Panel) -> DataFrame:
    """Return each run of consecutive missing hours between two readings of a series."""
    return _find_gaps(profiles, panel).select(
        *panel.keys,
        HOURLY.shift(panel.time, 1).alias("gap_start"),
        col("next_time").alias("gap_end"),
        "n_hours",
    )


def interpolate_hours(
    profiles: DataFrame, panel: Panel, until: TimeBound = None
) -> DataFrame:
    """Return a gapless long-format panel from each series' first reading to its last, with an ``interpolated`` flag.

    If ``until`` is given, the last reading is forward-filled up to that time (exclusive).
    """
    step = col("index") + 1
    value = col(panel.value)
    filled = explode_range(
        _find_gaps(profiles, panel, until), col("n_hours"), "index"
    ).select(
        *panel.keys,
        HOURLY.shift(panel.time, step).alias(panel.time),
        (value + (col("next_value") - value) * step / (col("n_hours") + 1)).alias(
            panel.value
        ),
        lit(True).alias("interpolated"),
    )
    return (
        to_panel(profiles, panel)
        .withColumn("interpolated", lit(False))
        .unionByName(filled)
    )


def pack_filled_hours(profiles: DataFrame, panel: Panel) -> DataFrame:
    """Return the values of ``interpolate_hours`` as one array per series, with its length ``n`` and ``last_time``."""

    @arrow_udf("array<double>")
    def interpolate_udf(times: pa.Array, values: pa.Array) -> pa.Array:
        results = []
        for series_times, series_values in zip(times, values):
            hours = (
                series_times.values.to_numpy().astype("datetime64[h]").astype(np.int64)
            )
            results.append(
                np.interp(
                    np.arange(hours[0], hours[-1] + 1),
                    hours,
                    series_values.values.to_numpy(),
                )
            )
        return pa.array(results, pa.list_(pa.float64()))

    first_time = element_at(panel.time, 1)
    last_time = element_at(panel.time, -1)
    return pack_profiles(profiles.filter(array_max("hours").isNotNull()), panel).select(
        *panel.keys,
        (hours_between(first_time, last_time) + 1).alias("n"),
        last_time.alias("last_time"),
        interpolate_udf(panel.time, panel.value).alias(panel.value),
    )


def fill_with_local_mean(
    profiles: DataFrame, panel: Panel, radius: int = 12
) -> DataFrame:
    """Return one row per hour, with ``filled``: its reading or, if missing, the mean within ``radius`` hours."""
    if not 1 <= radius <= 24:
        raise ValueError(f"radius must be 1 to 24 hours, got {radius}")
    date_window = panel.whole.orderBy("date")

    def adjacent_day(offset: int) -> Column:
        is_adjacent = lead("date", offset).over(date_window) == date_add("date", offset)
        null_day = array_repeat(lit(None).cast("double"), 24)
        return when(is_adjacent, lead("hours", offset).over(date_window)).otherwise(
            null_day
        )

    def impute(value: Column, hour: Column) -> Column:
        window_values = F.slice(
            concat("eve", "hours", "morrow"), hour + (25 - radius), 2 * radius + 1
        )
        return coalesce(
            value, try_divide(array_sum(window_values), array_count(window_values))
        )

    daily_df = split_by(profiles, *panel.keys).withColumns(
        {"eve": adjacent_day(-1), "morrow": adjacent_day(1)}
    )
    return explode_hours(
        daily_df.withColumn("filled", transform("hours", impute)), panel
    ).select(*panel.columns, get("filled", "hour").alias("filled"))
