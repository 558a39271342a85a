"""Jobs over monthly employment per industry."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, map_from_arrays, try_element_at, year

from seasonloom.functions.calendar import MONTHLY
from seasonloom.functions.numbers import finite_or_null
from seasonloom.operators import decomposition
from seasonloom.operators.forecasting import trend_index
from seasonloom.operators.series import (
    average_repeats,
    head_and_tail,
    drop_missing_points,
    filter_time_range,
)
from seasonloom.operators.smoothing import holt_winters_forecast
from seasonloom.operators.stl import Stl
from seasonloom.panel import Panel
from seasonloom.sources.tables import read_table

INDUSTRIES = Panel()

# Manually maintained lookup of yearly observations to compare with the yearly means.
YEARLY_OBSERVATIONS = {2015: 123, 2016: 39, 2017: 78, 2018: 52, 2019: 110}


@dataclass(frozen=True)
class MonthlyStlConfig:
    """STL settings for employment: start year, smoothing spans in observations, and robustness to outliers."""

    start: str = "1990"
    seasonal_span: int = 13
    trend_span: int = 21
    robust: bool = True

    @property
    def stl(self) -> Stl:
        return Stl(12, self.seasonal_span, self.trend_span, robust=self.robust)


MONTHLY_STL = MonthlyStlConfig()
ROBUST_STL = MONTHLY_STL.stl


def _read_employment_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employment_months")


def _compute_stl_components(
    spark: SparkSession, data_dir: str, settings: MonthlyStlConfig
) -> DataFrame:
    series_df = average_repeats(
        filter_time_range(
            _read_employment_months(spark, data_dir), INDUSTRIES, settings.start
        ),
        INDUSTRIES,
    )
    return decomposition.stl(series_df, INDUSTRIES, settings.stl)


def employment_stl(
    spark: SparkSession, data_dir: str, settings: MonthlyStlConfig = MONTHLY_STL
) -> DataFrame:
    """Decompose each industry's employment into trend, seasonal and remainder components with robust STL.

    The three components sum to ``data``. They are null for an industry with a null monthly value or
    less than two years of observations.
    """
    return _compute_stl_components(spark, data_dir, settings).withColumnRenamed(
        "y", "data"
    )


def employment_stl_anomalies(
    spark: SparkSession, data_dir: str, settings: MonthlyStlConfig = MONTHLY_STL
) -> DataFrame:
    """Return the months in which an industry's STL remainder is an outlier.

    An outlier lies more than three interquartile ranges outside the industry's remainder quartiles;
    ``direction`` is ``low`` or ``high``.
    """
    return decomposition.remainder_anomalies(
        _compute_stl_components(spark, data_dir, settings), INDUSTRIES
    )


def employment_stl_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: MonthlyStlConfig = MONTHLY_STL,
    horizon: int = 24,
) -> DataFrame:
    """Forecast each industry as its seasonally adjusted level plus its latest seasonal pattern.

    Uses the same decomposition as ``employment_stl``, so an industry that cannot be decomposed yields no rows.
    """
    components = _compute_stl_components(spark, data_dir, settings)
    return decomposition.decomposition_forecast(
        components, INDUSTRIES, settings.stl.period, horizon, MONTHLY
    )


def employment_smoothing_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 24
) -> DataFrame:
    """Forecast each industry with additive Holt-Winters smoothing, fitting the parameters per industry.

    ``alpha``, ``beta`` and ``gamma`` are the level, trend and seasonal smoothing parameters, and ``rmse`` is the
    in-sample one-step error. Requires two years of observations; missing months are dropped, not filled.
    """
    series_df = drop_missing_points(
        _read_employment_months(spark, data_dir), INDUSTRIES
    )
    return holt_winters_forecast(series_df, INDUSTRIES, 12, horizon, MONTHLY)


def employment_classical_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each industry's classical additive decomposition and seasonally adjusted values.

    Simpler than ``employment_stl``: it uses a moving average and monthly means, so the seasonal pattern is
    fixed, and trend and remainder are null for the first and last six months.
    """
    return decomposition.classical(
        drop_missing_points(_read_employment_months(spark, data_dir), INDUSTRIES),
        INDUSTRIES,
        period=12,
    )


def trend_features(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Return each industry's historical and future months with a time index to use as a regression feature.

    ``trend`` numbers the observations from 1 and continues through the ``is_future`` rows, whose value
    is null.
    """
    return trend_index(
        drop_missing_points(_read_employment_months(spark, data_dir), INDUSTRIES),
        INDUSTRIES,
        horizon,
        MONTHLY,
    )


def series_head_tail(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return each industry's first and last observations, to check where its series starts and ends.

    ``side`` is ``head`` or ``tail``; in a short series an observation can appear in both.
    """
    return head_and_tail(
        average_repeats(_read_employment_months(spark, data_dir), INDUSTRIES),
        INDUSTRIES,
        count,
    )


def inline_year_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each industry's yearly mean with that year's entry in ``YEARLY_OBSERVATIONS``.

    Duplicate rows are included in the mean. ``observation`` is null for years without an entry.
    """
    observations = map_from_arrays(
        lit(list(YEARLY_OBSERVATIONS)), lit(list(YEARLY_OBSERVATIONS.values()))
    )
    return (
        _read_employment_months(spark, data_dir)
        .filter("ds IS NOT NULL")
        .groupBy("unique_id", year("ds").alias("year"))
        .agg(avg(finite_or_null("y")).alias("mean_y"))
        .withColumn(
            "observation", try_element_at(observations, col("year")).cast("long")
        )
    )
