"""Day-ahead load model pooled across all zones.

A linear model predicts each hour's relative deviation from the median of its lagged loads, using
differences in lagged load, temperature and the weekend flag as features. Modelling relative
deviations lets small and large zones share coefficients.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    get,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    unix_date,
)

from seasonloom.functions.calendar import is_weekend
from seasonloom.functions.numbers import clip, finite_or_null
from seasonloom.operators.profiles import explode_hours
from seasonloom.operators.regression import least_squares, linear_prediction
from seasonloom.plans.load.study import (
    LOAD_PANEL,
    DEFAULT_STUDY,
    TrainTestSplit,
    read_load_profiles,
)
from seasonloom.plans.load.temperature import (
    compute_mean_temperatures,
    make_temperature_join,
    warmth,
)

# Lag features use the same hour one, two and seven days earlier.
LAG_DAYS = (1, 2, 7)

# Relative deviations are clipped to this magnitude so that spikes and dropouts cannot dominate the fit.
MAX_DEPARTURE = 0.5


def _median_of_three(a: Column, b: Column, c: Column) -> Column:
    return greatest(least(a, b), least(greatest(a, b), c))


def _lagged_field(lag: int, field: str) -> Column:
    """Return ``field`` from ``lag`` days earlier, falling back to lag 1 if that day has no reading at this hour."""
    return expr(f"IF(day_{lag}.hours[hour] IS NULL, day_1.{field}, day_{lag}.{field})")


def _build_lag_features(days: DataFrame) -> DataFrame:
    """Return hourly readings with load, scaled temperature and weekend features for each of ``LAG_DAYS``.

    Readings with no value 24 hours earlier are dropped. ``usual`` is the median of the three lagged loads
    and ``scale`` is the median of their absolute values, so both are robust to a single spike or dropout.
    """
    day_window = LOAD_PANEL.whole.orderBy("day")
    day_struct = first(struct("hours", "temperatures", "weekend"))
    feature_cols = {"warmth": warmth(get("temperatures", "hour"))}
    for lag in LAG_DAYS:
        feature_cols[f"load_{lag}"] = _lagged_field(lag, "hours[hour]")
        feature_cols[f"warmth_{lag}"] = warmth(_lagged_field(lag, "temperatures[hour]"))
        feature_cols[f"weekend_{lag}"] = _lagged_field(lag, "weekend")
    lagged_loads = [col(f"load_{lag}") for lag in LAG_DAYS]
    return (
        days.withColumns(
            {"day": unix_date("date"), "weekend": is_weekend("date").cast("double")}
        )
        .withColumns(
            {
                f"day_{lag}": day_struct.over(day_window.rangeBetween(-lag, -lag))
                for lag in LAG_DAYS
            }
        )
        .transform(explode_hours, LOAD_PANEL)
        .filter("load IS NOT NULL AND day_1.hours[hour] IS NOT NULL")
        .withColumns(feature_cols)
        .withColumns(
            {
                "usual": _median_of_three(*lagged_loads),
                "scale": _median_of_three(*map(F.abs, lagged_loads)),
            }
        )
    )


def _scaled_deviation(load: str) -> Column:
    """Return a load column's deviation from ``usual``, divided by ``scale`` and clipped to ``MAX_DEPARTURE``."""
    deviation = try_divide(col(load) - col("usual"), "scale")
    return clip(coalesce(deviation, lit(0.0)), -MAX_DEPARTURE, MAX_DEPARTURE)


def _change_from_lag_mean(
    name: str, transform: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Return the transformed feature minus the mean of its transformed lags, or 0 if any of them is null."""
    lag_mean = sum(transform(col(f"{name}_{lag}")) for lag in LAG_DAYS) / len(LAG_DAYS)
    return coalesce(transform(col(name)) - lag_mean, lit(0.0))


def pooled_load_model(
    spark: SparkSession, data_dir: str, split: TrainTestSplit = DEFAULT_STUDY
) -> DataFrame:
    """Return the pooled model's day-ahead forecasts for the holdout period, with a previous-day baseline.

    Returns one row per holdout reading ``y`` that has a reading 24 hours earlier (``day_naive``). The model
    is fitted on data before the cutoff, and each forecast uses only loads that are at least a day old.
    """
    join_temperatures = make_temperature_join(
        compute_mean_temperatures(spark, data_dir)
    )

    def build_features(start: dt.date, end: dt.date) -> DataFrame:
        return _build_lag_features(
            join_temperatures(read_load_profiles(spark, data_dir, start, end))
        )

    features = [_scaled_deviation(f"load_{lag}") for lag in LAG_DAYS]
    features += [
        _change_from_lag_mean("warmth"),
        _change_from_lag_mean("warmth", lambda value: value * value),
        _change_from_lag_mean("weekend"),
    ]
    # Weight each row in proportion to its load, because its error also scales with load.
    weight = sqrt("scale")
    fit = least_squares(
        build_features(*split.training),
        [],
        [weight * feature for feature in features],
        weight * _scaled_deviation("load"),
    )
    predicted_deviation = clip(
        linear_prediction(lit(fit.first().coefficients), features), -1.0, 1.0
    )

    cutoff, end = split.holdout
    return (
        build_features(max(split.start, cutoff - dt.timedelta(days=max(LAG_DAYS))), end)
        .filter(col("date") >= cutoff)
        .select(
            "zone_id",
            "ds",
            col("load").alias("y"),
            col("load_1").alias("day_naive"),
            coalesce(
                finite_or_null(col("usual") + col("scale") * predicted_deviation),
                "load_1",
            ).alias("forecast"),
        )
    )
