"""Moving averages by row count and by calendar month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, expr, isnotnull, when

from seasonloom.functions.arrays import array_sum
from seasonloom.functions.calendar import start_of_day
from seasonloom.functions.columns import quoted
from seasonloom.operators.profiles import UP_TO_HOUR_MASK_SQL, explode_hours, hour_mask
from seasonloom.panel import Panel
from seasonloom.runtime import split_by


def full_window_mean(panel: Panel, start_offset: int, end_offset: int) -> Column:
    """Return the mean over rows ``start_offset`` to ``end_offset``, or null if any is absent or null."""
    window = panel.ordered.rowsBetween(start_offset, end_offset)
    return when(
        count(panel.value).over(window) == end_offset - start_offset + 1,
        avg(panel.value).over(window),
    )


def centered_moving_average(
    df: DataFrame, panel: Panel, window_size: int, name: str = "moving_average"
) -> DataFrame:
    """Add a centred moving average over ``window_size`` rows; an even size takes one more row before than after."""
    if window_size < 1:
        raise ValueError(f"width must be positive, got {window_size}")
    return df.withColumn(
        name, full_window_mean(panel, -(window_size // 2), (window_size - 1) // 2)
    )


def _with_month_window_stats(profiles: DataFrame, panel: Panel) -> DataFrame:
    """Add the profile from one month earlier (``old_*``) and the sum and count over the days between (``inner_*``)."""

    def build_window_sql(start_interval: str, end_interval: str) -> str:
        # An interval that mixes months and days requires a cast, and only works with a timestamp sort column.
        bounds = f"CAST('{start_interval}' AS INTERVAL) PRECEDING AND CAST('{end_interval}' AS INTERVAL) PRECEDING"
        return f"(PARTITION BY {', '.join(map(quoted, panel.keys))} ORDER BY date RANGE BETWEEN {bounds})"

    month_ago_window = build_window_sql("1 month", "1 month")
    inner_window = build_window_sql("1 month -1 day", "1 day")
    days = profiles.withColumns(
        {"date": start_of_day("date"), "total": array_sum("hours"), "mask": hour_mask()}
    )
    return days.selectExpr(
        "*",
        f"first(hours) OVER {month_ago_window} AS old_hours",
        f"coalesce(first(mask) OVER {month_ago_window}, 0) AS old_mask",
        f"coalesce(sum(total) OVER {inner_window}, 0) AS inner_total",
        f"coalesce(sum(bit_count(mask)) OVER {inner_window}, 0) AS inner_count",
    )


def _compute_window_means(
    window_stats: DataFrame, panel: Panel, min_samples: int
) -> DataFrame:
    boundary_sum_sql = " + ".join(
        f"coalesce(get(IF({hour_index} <= hour, hours, old_hours), {hour_index}), 0)"
        for hour_index in range(24)
    )
    n_samples = expr(
        f"inner_count + bit_count((mask & {UP_TO_HOUR_MASK_SQL}) | (old_mask & ~{UP_TO_HOUR_MASK_SQL}))"
    )
    return (
        explode_hours(window_stats, panel)
        .filter(isnotnull(panel.value) & (n_samples >= min_samples))
        .withColumn(
            "rolling_mean", expr(f"inner_total + {boundary_sum_sql}") / n_samples
        )
    )


def rolling_month_mean(
    profiles: DataFrame, panel: Panel, min_samples: int = 1
) -> DataFrame:
    """Return each reading with its ``rolling_mean`` over ``(time - 1 calendar month, time]`` and the series' ``level``.

    Readings whose window has fewer than ``min_samples`` values are dropped, and ``level`` is the mean
    of the remaining rolling means.

    Subtracting a month clamps the day of month, so on hourly rows the frame start can move backwards (29
    March 23:00 looks back to 29 February 23:00, the next hour to 29 February 00:00), which a Spark
    range frame handles incorrectly. On dates the start is monotonic, so a window function sums the full
    days inside the frame. The two boundary days supply the remaining 24 hours: the current day up to the
    reading's hour, and the later hours of the day one month earlier.
    """
    window_stats = _with_month_window_stats(split_by(profiles, *panel.keys), panel)
    means = _compute_window_means(window_stats, panel, min_samples).select(
        *panel.columns, "rolling_mean"
    )
    return means.withColumn("level", avg("rolling_mean").over(panel.whole))
