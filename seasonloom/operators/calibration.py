"""Quantile forecasts made by shifting a seasonal baseline by the quantiles of its historical errors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    first,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    size,
    sort_array,
    unix_date,
    when,
    zip_with,
)

from seasonloom.operators.profiles import explode_hours
from seasonloom.panel import Panel

# An actual that exceeds its forecast by at most this much counts as covered, so rounding error cannot break ties.
_TIE_TOLERANCE = 1e-6


def with_lagged_hours(profiles: DataFrame, panel: Panel, lag: int) -> DataFrame:
    """Add the ``earlier`` array: for each hour of the day, the reading exactly ``lag`` clock hours before, or null."""
    if lag < 1:
        raise ValueError(f"lag must be positive, got {lag}")
    date_window = panel.whole.orderBy(unix_date("date"))
    null_day = array_repeat(lit(None).cast("double"), 24)

    def lagged_day(offset: int) -> Column:
        return coalesce(
            first("hours").over(date_window.rangeBetween(-offset, -offset)), null_day
        )

    days, hours = divmod(lag, 24)
    lagged = (
        F.slice(concat(lagged_day(days + 1), lagged_day(days)), 25 - hours, 24)
        if hours
        else lagged_day(days)
    )
    return profiles.withColumn("earlier", lagged)


def error_quantiles(
    profiles: DataFrame, panel: Panel, percents: Sequence[int]
) -> DataFrame:
    """Return the interpolated error quantile (``shift``) and error count (``n_train``) per series and ``percent``.

    Expects the output of ``with_lagged_hours``. Each series' errors are sorted in a single array, whose
    size is bounded by the series' date range. Series with no errors produce no rows.
    """
    errors = array_compact(
        zip_with("hours", "earlier", lambda actual, lagged: actual - lagged)
    )
    errors_df = profiles.groupBy(*panel.keys).agg(
        sort_array(flatten(collect_list(errors))).alias("errors")
    )
    rank = (size("errors").cast("long") - 1) * col("percent") / 100
    lower, upper = (
        get("errors", round_fn(rank).cast("int")) for round_fn in (floor, ceil)
    )
    percent_array = when(size("errors") > 0, lit(sorted(set(percents))))
    return errors_df.withColumn("percent", explode(percent_array)).select(
        *panel.keys,
        "percent",
        size("errors").cast("long").alias("n_train"),
        (lower + (upper - lower) * (rank % 1)).alias("shift"),
    )


def shifted_forecasts(
    profiles: DataFrame, shifts: DataFrame, panel: Panel
) -> DataFrame:
    """Forecast the lagged reading plus ``shift``, per ``percent`` and hour with both an actual and a lagged reading."""
    hourly_df = explode_hours(
        profiles.join(shifts.hint("merge"), list(panel.keys)), panel
    )
    forecasts = hourly_df.select(
        *panel.columns, "percent", expr("get(earlier, hour) + shift AS forecast")
    )
    return forecasts.filter(isnotnull(panel.value) & isnotnull("forecast"))


def calibration_scores(forecasts: DataFrame, panel: Panel) -> DataFrame:
    """Score the output of ``shifted_forecasts`` per series and ``percent``.

    ``score`` is twice the pinball loss, and ``coverage`` is the fraction of actuals at or below the forecast.
    """
    error = col(panel.value) - col("forecast")
    quantile = col("percent") / 100
    return forecasts.groupBy(*panel.keys, "percent").agg(
        count("*").alias("scored_hours"),
        (2 * avg(greatest(quantile * error, (quantile - 1) * error))).alias("score"),
        avg((error <= _TIE_TOLERANCE).cast("double")).alias("coverage"),
    )
