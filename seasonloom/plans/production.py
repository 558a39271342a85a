"""Jobs that analyse quarterly beer production per producer."""

from pyspark.sql import DataFrame, SparkSession

from seasonloom.functions.calendar import QUARTERLY, quarter_label
from seasonloom.operators.autocorrelation import (
    correlogram,
    difference,
    ljung_box,
    with_lags,
)
from seasonloom.operators.forecasting import drift, forecast, historic_mean
from seasonloom.operators.series import drop_missing_points, filter_time_range
from seasonloom.panel import Panel
from seasonloom.sources.tables import read_table

PRODUCERS = Panel(("producer_id",), "ds", "beer")


def _read_production_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_missing_points(
        read_table(spark, data_dir, "production_quarters"), PRODUCERS
    )


def beer_autocorrelation(
    spark: SparkSession, data_dir: str, start: str = "2000", max_lag: int = 48
) -> DataFrame:
    """Return each producer's autocorrelation by lag, flagging lags outside the white-noise confidence band.

    White noise stays inside the band 95 percent of the time, so ``significant`` lags at multiples of
    four suggest yearly seasonality.
    """
    return correlogram(
        filter_time_range(_read_production_points(spark, data_dir), PRODUCERS, start),
        PRODUCERS,
        max_lag,
    )


def beer_lag_table(
    spark: SparkSession, data_dir: str, start: str = "2000", max_lag: int = 9
) -> DataFrame:
    """Return each quarter's volume with its lagged values and a season label, for use in a lag plot."""
    quarterly_df = filter_time_range(
        _read_production_points(spark, data_dir), PRODUCERS, start
    )
    return with_lags(
        quarterly_df.withColumn("season", quarter_label("ds")), PRODUCERS, max_lag
    )


def mean_and_drift_forecasts(
    spark: SparkSession, data_dir: str, horizon: int = 8
) -> DataFrame:
    """Forecast each producer's next ``horizon`` quarters using the historical mean and a random walk with drift.

    The drift forecast extrapolates the line through the first and last observations, and is null for a
    series with only one observation.
    """
    models = [historic_mean("mean_forecast"), drift("drift_forecast")]
    return forecast(
        _read_production_points(spark, data_dir), PRODUCERS, models, horizon, QUARTERLY
    )


def residual_ljung_box(
    spark: SparkSession, data_dir: str, season: int = 4, max_lag: int = 8
) -> DataFrame:
    """Run the Ljung-Box test for white noise on each producer's seasonal-naive residuals.

    Returns one row per producer and ``lag``, with the statistic up to that lag. A small ``p_value`` indicates
    that the residuals are autocorrelated, so the model can be improved.
    """
    residuals = _read_production_points(spark, data_dir).withColumn(
        "residual", difference(PRODUCERS, "beer", season)
    )
    return ljung_box(residuals, PRODUCERS, max_lag, column="residual")
