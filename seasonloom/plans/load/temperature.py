"""Shared helpers for jobs that use weather data: daily temperature profiles and regression features."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from seasonloom.operators.profiles import day_profiles, merge_profiles
from seasonloom.panel import Panel
from seasonloom.runtime import fits_broadcast, materialize, split_by
from seasonloom.sources.tables import read_table

STATION_PANEL = Panel(("station_id",), "ds", "temperature")


def read_station_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one temperature profile per station and date."""
    return day_profiles(
        read_table(spark, data_dir, "temperature_history"), STATION_PANEL
    )


def compute_mean_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one temperature profile per date, averaging each hour over the stations that have a reading."""
    return merge_profiles(
        read_station_temperatures(spark, data_dir), Panel(keys=())
    ).select("date", "hours")


def make_temperature_join(temperatures: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transformation that left-joins load profiles to ``temperatures`` on date.

    Its output is partitioned by zone, so downstream steps can unpivot and aggregate without a shuffle.
    """
    lookup_df = materialize(temperatures.withColumnRenamed("hours", "temperatures"))
    if fits_broadcast(lookup_df):
        return lambda profiles: split_by(profiles, "zone_id").join(
            broadcast(lookup_df), "date", "left"
        )
    return lambda profiles: split_by(
        profiles.join(lookup_df.hint("merge"), "date", "left"), "zone_id"
    )


def warmth(fahrenheit: Column) -> Column:
    """Centre the temperature on 60 F and scale it to about +-2, which keeps the regressions well conditioned."""
    return (fahrenheit - 60) / 20


def build_weather_features(scaled_temperature: Column, weekend: Column) -> list[Column]:
    """Return the intercept, scaled temperature, its square (load rises in both cold and heat) and a weekend flag."""
    return [
        lit(1.0),
        scaled_temperature,
        scaled_temperature * scaled_temperature,
        weekend.cast("double"),
    ]
