"""Correlation and regression of load against temperature."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, when

from seasonloom.functions.calendar import is_weekend, quarter_label
from seasonloom.operators.profiles import explode_hours
from seasonloom.operators.regression import least_squares, linear_prediction
from seasonloom.operators.summary import pearson_correlation
from seasonloom.plans.load.study import (
    LOAD_PANEL,
    DEFAULT_STUDY,
    TrainTestSplit,
    read_load_profiles,
)
from seasonloom.plans.load.temperature import (
    compute_mean_temperatures,
    read_station_temperatures,
    make_temperature_join,
    warmth,
    build_weather_features,
)

MIN_TRAINING_DAYS = 28


def zone_station_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of load and temperature per zone, station and quarter.

    There is no zone-to-station mapping table, but a strong ``r`` indicates a match. Results are grouped by
    quarter, pooled across years, because heating and cooling demand correlate with temperature in opposite
    directions.
    """
    profiles = (
        read_load_profiles(spark, data_dir)
        .transform(make_temperature_join(read_station_temperatures(spark, data_dir)))
        .withColumn("quarter_label", quarter_label("date"))
    )
    pairs = explode_hours(profiles, LOAD_PANEL).withColumn(
        "temperature", get("temperatures", "hour")
    )
    correlations = pearson_correlation(
        pairs, ["zone_id", "station_id", "quarter_label"], "load", "temperature"
    )
    return correlations.filter("n > 0").withColumnRenamed("n", "n_pairs")


def load_temperature_regression(
    spark: SparkSession, data_dir: str, split: TrainTestSplit = DEFAULT_STUDY
) -> DataFrame:
    """Forecast the holdout period with one regression on temperature and a weekend flag per zone and hour of day.

    The forecast is null where a fit has fewer than ``MIN_TRAINING_DAYS`` training days or no unique solution.
    """
    join_temperatures = make_temperature_join(
        compute_mean_temperatures(spark, data_dir)
    )

    def build_features(start: dt.date, end: dt.date) -> DataFrame:
        profiles = join_temperatures(read_load_profiles(spark, data_dir, start, end))
        hourly_df = explode_hours(
            profiles.withColumn("weekend", is_weekend("date")), LOAD_PANEL
        )
        return hourly_df.withColumn(
            "warmth", warmth(get("temperatures", "hour"))
        ).dropna(subset=["load", "warmth"])

    group_cols = ["zone_id", "hour"]
    features = build_weather_features(col("warmth"), col("weekend"))
    fits = least_squares(
        build_features(*split.training), group_cols, features, col("load")
    )
    is_valid_fit = col("is_unique") & (col("n") >= MIN_TRAINING_DAYS)
    return (
        build_features(*split.holdout)
        .join(fits.hint("merge"), group_cols, "left")
        .select(
            "zone_id",
            "ds",
            col("load").alias("y"),
            coalesce("n", lit(0)).alias("n_train"),
            when(is_valid_fit, linear_prediction("coefficients", features)).alias(
                "forecast"
            ),
        )
    )
