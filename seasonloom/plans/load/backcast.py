"""Imputation of missing load readings.

A ridge regression per zone and hour of day models the weather effect. The mean residual over the
surrounding weeks is then added as a local level, which tracks growth and sudden level shifts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    day,
    expr,
    get,
    lit,
    map_from_entries,
    month,
    struct,
    transform,
    unix_date,
    zip_with,
)

from seasonloom.functions.arrays import array_count, array_sum, collect_in_order
from seasonloom.functions.calendar import is_weekend
from seasonloom.functions.numbers import finite_or_null
from seasonloom.operators.profiles import explode_hours
from seasonloom.operators.regression import least_squares, linear_prediction
from seasonloom.plans.load.study import LOAD_PANEL, read_load_profiles
from seasonloom.plans.load.temperature import (
    compute_mean_temperatures,
    make_temperature_join,
    warmth,
    build_weather_features,
)

# Four weeks of hourly readings.
MIN_VISIBLE_READINGS = 672

# Ridge penalty for each regression term; the intercept is not penalized.
PENALTIES = (0.0, 0.1, 0.1, 0.1)

# The local level window extends LEVEL_DAYS to either side. The level is shrunk as if there were
# LEVEL_SHRINKAGE extra zero residuals, which matters only when the window has few readings.
LEVEL_DAYS, LEVEL_SHRINKAGE = 14, 24


def _regression_terms(hour: Column) -> list[Column]:
    """Build the regression features for an hour, treating a missing temperature as mild (``warmth`` of 0)."""
    return build_weather_features(
        coalesce(warmth(get("temperatures", hour)), lit(0.0)), col("weekend")
    )


def _fit_zone_models(days: DataFrame) -> DataFrame:
    """Fit each zone's ``model``, an array of coefficients by hour of day; null for hours with no training data."""
    train_df = explode_hours(days.withColumn("hours", col("visible")), LOAD_PANEL)
    return (
        least_squares(
            train_df,
            ["zone_id", "hour"],
            _regression_terms(col("hour")),
            col("load"),
            PENALTIES,
        )
        .groupBy("zone_id")
        .agg(
            map_from_entries(
                collect_in_order(struct("hour", "coefficients"), "hour")
            ).alias("by_hour")
        )
        .selectExpr(
            "zone_id", "transform(sequence(0, 23), hour -> by_hour[hour]) AS model"
        )
    )


def backcast_load(
    profiles: DataFrame, temperatures: DataFrame, hidden: Column
) -> DataFrame:
    """Return an ``estimate`` for every hour that is missing or on a ``hidden`` date, with any actual reading as ``y``.

    Hidden readings are excluded from the fit. Zones with too few visible readings yield no rows.
    """
    days = (
        profiles.transform(make_temperature_join(temperatures))
        .withColumns({"hidden": hidden, "weekend": is_weekend("date")})
        .withColumn("visible", expr("IF(hidden, array(), hours)"))
    )
    zone_window = LOAD_PANEL.whole
    level_window = zone_window.orderBy(unix_date("date")).rangeBetween(
        -LEVEL_DAYS, LEVEL_DAYS
    )
    residuals = zip_with("visible", "fitted", lambda actual, fitted: actual - fitted)
    days_to_impute = (
        days.join(_fit_zone_models(days).hint("merge"), "zone_id")
        .withColumn(
            "fitted",
            transform(
                "model",
                lambda model, hour: linear_prediction(model, _regression_terms(hour)),
            ),
        )
        .withColumns(
            {
                "residual": array_sum(residuals),
                "total": array_sum("visible"),
                "n": array_count("visible"),
            }
        )
        .withColumn(
            "level",
            F.sum("residual").over(level_window)
            / (F.sum("n").over(level_window) + LEVEL_SHRINKAGE),
        )
        .withColumns(
            {
                "zone_total": F.sum("total").over(zone_window),
                "zone_n": F.sum("n").over(zone_window),
            }
        )
        .filter((col("zone_n") >= MIN_VISIBLE_READINGS) & (col("n") < 24))
    )
    estimate = coalesce(
        finite_or_null(get("fitted", "hour") + col("level")),
        expr("zone_total / zone_n"),
    )
    return (
        explode_hours(days_to_impute, LOAD_PANEL)
        .filter("hidden OR load IS NULL")
        .select("zone_id", "ds", col("load").alias("y"), estimate.alias("estimate"))
    )


def load_backcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute all missing load, holding out one week in the last month of each quarter for validation.

    On the held-out days ``y`` is the actual reading, so comparing it with ``estimate`` indicates how
    accurate the estimates for the real gaps are.
    """
    hidden = month("date").isin(3, 6, 9, 12) & day("date").between(8, 14)
    return backcast_load(
        read_load_profiles(spark, data_dir),
        compute_mean_temperatures(spark, data_dir),
        hidden,
    )
