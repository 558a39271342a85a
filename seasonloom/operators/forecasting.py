"""Baseline forecasts for all series at once.

Fitting aggregates each series into one small row of state, and a model is an expression over that row:

``n``, ``first_value``, ``mean``, ``last_time``
    The length, first value, mean and last timestamp of the training series.
``tail``
    Its last values, oldest first, up to the longest lookback of the models.
``residual_mae``, ``residual_rmse``
    The MAE and RMSE of its differences at lag ``residual_lag``, i.e. the in-sample errors of a naive model.

Spark prunes the state columns that are not used. Seasons are measured in points, not clock time: fill
gaps first if they must stay aligned with the clock.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    concat,
    count,
    count_if,
    element_at,
    explode,
    expr,
    flatten,
    get,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from seasonloom.functions.arrays import (
    array_sum,
    array_tail,
    collect_in_order,
    array_drop_nulls,
)
from seasonloom.functions.calendar import Frequency
from seasonloom.functions.probability import normal_critical_value
from seasonloom.operators.autocorrelation import difference
from seasonloom.operators.profiles import (
    last_reading_time,
    latest_days,
    split_into_blocks,
)
from seasonloom.operators.series import with_position
from seasonloom.panel import Panel

# Smaller blocks of readings would only increase the number of rows to aggregate.
_MIN_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class Model:
    """A baseline model: ``forecast(step)`` predicts ``step`` points ahead and may use the last ``memory`` values."""

    alias: str
    forecast: Callable[[Column], Column]
    memory: int = 1


def seasonal_naive(season: int, alias: str = "seasonal_naive") -> Model:
    """Repeat the last ``season`` values; null at steps where the series is too short to provide a value."""
    if season < 1:
        raise ValueError(f"season must be positive, got {season}")
    return Model(
        alias, lambda step: try_element_at("tail", (step - 1) % season - season), season
    )


def naive(alias: str = "naive") -> Model:
    """Repeat the last value."""
    return seasonal_naive(1, alias)


def historic_mean(alias: str = "mean") -> Model:
    """Repeat the mean of the series."""
    return Model(alias, lambda step: col("mean"))


def drift(alias: str = "drift") -> Model:
    """Extrapolate the line through the first and last values; null for a single-point series."""

    def forecast(step: Column) -> Column:
        last_value = element_at("tail", -1)
        return last_value + try_divide(
            step * (last_value - col("first_value")), col("n") - 1
        )

    return Model(alias, forecast)


def _max_lookback(models: Sequence[Model]) -> int:
    return max(model.memory for model in models)


def _forecast_columns(models: Sequence[Model], step: Column) -> list[Column]:
    return [model.forecast(step).alias(model.alias) for model in models]


def fit(
    df: DataFrame,
    panel: Panel,
    models: Sequence[Model],
    residual_lag: int = 1,
    holdout: int = 0,
) -> DataFrame:
    """Compute the model state of each series in a long-format panel.

    The last ``holdout`` points are excluded from training and returned in the ``held_out`` array.
    """
    value, age = col(panel.value), col("age")
    indexed_df = df.withColumns(
        {
            "age": count("*").over(panel.whole)
            - row_number().over(panel.ordered)
            - holdout,
            "change": difference(panel, panel.value, residual_lag),
        }
    )
    is_train = age >= 0
    train_time = when(is_train, col(panel.time))
    residual = when(is_train, col("change"))
    state = indexed_df.groupBy(*panel.keys).agg(
        count_if(is_train).alias("n"),
        min_by(value, train_time).alias("first_value"),
        avg(when(is_train, value)).alias("mean"),
        F.max(train_time).alias("last_time"),
        collect_in_order(
            value, panel.time, where=age.between(0, _max_lookback(models) - 1)
        ).alias("tail"),
        avg(F.abs(residual)).alias("residual_mae"),
        sqrt(avg(residual * residual)).alias("residual_rmse"),
        collect_in_order(value, panel.time, where=~is_train).alias("held_out"),
    )
    return state.filter("n > 0")


def fit_profiles(
    profiles: DataFrame, panel: Panel, models: Sequence[Model], residual_lag: int = 1
) -> DataFrame:
    """Compute the model state of each series from daily profiles, without sorting hourly rows."""
    lookback = _max_lookback(models)
    blocks = split_into_blocks(
        profiles, panel, max(lookback, residual_lag, _MIN_BLOCK_SIZE)
    )
    lagged = concat(array_tail("previous", residual_lag), "values")
    residuals = zip_with(
        F.slice(lagged, residual_lag + 1, size("values")),
        lagged,
        lambda curr, prev: curr - prev,
    )
    n = F.sum(size("values"))

    def mean_loss(loss_fn: Callable[[Column], Column]) -> Column:
        total = F.sum(array_sum(transform(residuals, loss_fn)))
        return when(n > residual_lag, total / (n - residual_lag))

    return blocks.groupBy(*panel.keys).agg(
        n.alias("n"),
        min_by(get("values", 0), "block").alias("first_value"),
        (F.sum(array_sum("values")) / n).alias("mean"),
        F.max("last_time").alias("last_time"),
        array_tail(max_by(concat("previous", "values"), "block"), lookback).alias(
            "tail"
        ),
        mean_loss(lambda residual: F.abs(residual)).alias("residual_mae"),
        sqrt(mean_loss(lambda residual: residual * residual)).alias("residual_rmse"),
    )


def fit_tails(profiles: DataFrame, panel: Panel, models: Sequence[Model]) -> DataFrame:
    """Compute only ``tail`` and ``last_time``, the state that naive models need, from each series' latest days."""
    lookback = _max_lookback(models)
    recent_days = latest_days(profiles, panel, lookback).withColumn(
        "values", array_drop_nulls("hours")
    )
    values = flatten(collect_in_order("values", "date", where=size("values") > 0))
    return (
        recent_days.groupBy(*panel.keys)
        .agg(
            array_tail(values, lookback).alias("tail"),
            F.max(last_reading_time()).alias("last_time"),
        )
        .filter("last_time IS NOT NULL")
    )


def future_steps(
    state: DataFrame, panel: Panel, horizon: int, frequency: Frequency
) -> DataFrame:
    """Explode each state row into ``horizon`` rows, adding a 1-based ``step`` and its timestamp after ``last_time``."""
    if horizon < 1:
        raise ValueError(f"horizon must be positive, got {horizon}")
    steps = state.withColumn("step", explode(sequence(lit(1), lit(horizon))))
    return steps.withColumn(panel.time, frequency.shift("last_time", col("step")))


def predict(
    state: DataFrame,
    panel: Panel,
    models: Sequence[Model],
    horizon: int,
    frequency: Frequency,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per series and future ``step``, with its time, a column per model and the ``keep`` columns."""
    steps = future_steps(state, panel, horizon, frequency)
    return steps.select(
        *panel.keys, *keep, "step", panel.time, *_forecast_columns(models, col("step"))
    )


def forecast(
    df: DataFrame,
    panel: Panel,
    models: Sequence[Model],
    horizon: int,
    frequency: Frequency,
) -> DataFrame:
    """Run ``fit`` and ``predict`` in one call."""
    return predict(fit(df, panel, models), panel, models, horizon, frequency)


def predict_held_out(
    state: DataFrame, panel: Panel, models: Sequence[Model], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per value in ``held_out``, with its ``step``, the forecasts and the ``keep`` columns."""
    step = col("index") + 1
    return state.select("*", posexplode("held_out").alias("index", panel.value)).select(
        *panel.keys,
        *keep,
        step.alias("step"),
        panel.value,
        *_forecast_columns(models, step),
    )


def seasonal_naive_intervals(
    state: DataFrame,
    panel: Panel,
    season: int,
    horizon: int,
    frequency: Frequency,
    levels: Sequence[int] = (80, 95),
) -> DataFrame:
    """Return a seasonal-naive ``forecast`` with its ``sigma`` and a prediction interval (``lo_``, ``hi_``) per level.

    The state must have been fitted with ``residual_lag=season``. Errors accumulate as a random walk
    from one season to the next. Series no longer than the season produce no rows.
    """
    step = col("step")
    point_forecast = col("forecast")
    sigma = col("sigma")
    bounds = {}
    for level in levels:
        bounds[f"lo_{level}"] = point_forecast - normal_critical_value(level) * sigma
        bounds[f"hi_{level}"] = point_forecast + normal_critical_value(level) * sigma
    return (
        future_steps(state.filter(col("n") > season), panel, horizon, frequency)
        .select(
            *panel.keys,
            panel.time,
            seasonal_naive(season).forecast(step).alias("forecast"),
            (col("residual_rmse") * sqrt(ceil(step / season))).alias("sigma"),
        )
        .withColumns(bounds)
    )


def trend_index(
    df: DataFrame, panel: Panel, horizon: int, frequency: Frequency
) -> DataFrame:
    """Append ``horizon`` null-valued rows flagged ``is_future`` to each series, and number all rows in ``trend``."""
    if horizon < 0:
        raise ValueError(f"horizon must not be negative, got {horizon}")
    step = col("step")
    n_future_steps = when(
        lead(panel.time).over(panel.ordered).isNull(), horizon
    ).otherwise(0)
    return (
        with_position(df, panel)
        .withColumn("ahead", n_future_steps)
        .withColumn("step", explode(sequence(lit(0), "ahead")))
        .select(
            *panel.keys,
            when(step > 0, frequency.shift(panel.time, step))
            .otherwise(col(panel.time))
            .alias(panel.time),
            when(step == 0, col(panel.value)).alias(panel.value),
            (col("position") + step).alias("trend"),
            (step > 0).alias("is_future"),
        )
    )


def linear_trend_forecast(
    df: DataFrame, panel: Panel, horizon: int, frequency: Frequency
) -> DataFrame:
    """Extrapolate a least-squares regression of value on position, for series with at least two points."""
    coefficients = (
        with_position(df, panel)
        .groupBy(*panel.keys)
        .agg(
            count("*").alias("n"),
            F.max(panel.time).alias("last_time"),
            regr_slope(panel.value, "position").alias("slope"),
            regr_intercept(panel.value, "position").alias("intercept"),
        )
    )
    return future_steps(
        coefficients.filter("n >= 2"), panel, horizon, frequency
    ).select(
        *panel.keys,
        "step",
        panel.time,
        "slope",
        "intercept",
        expr("intercept + slope * (n + step) AS forecast"),
    )
