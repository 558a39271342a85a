"""Forecast accuracy metrics as aggregate expressions.

A metric is any function that maps an actual and a forecast column to an aggregate column. The
operators in ``operators.evaluation`` set both values of an invalid pair to null, so custom metrics
need no missing-value handling and run in the same aggregation as the built-in ones.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, greatest, sqrt, try_divide

Metric = Callable[[Column, Column], Column]


def pair_count(actual: Column, forecast: Column) -> Column:
    return count(actual - forecast)


def mae(actual: Column, forecast: Column) -> Column:
    """Mean absolute error."""
    return avg(F.abs(actual - forecast))


def rmse(actual: Column, forecast: Column) -> Column:
    """Root mean squared error."""
    error = actual - forecast
    return sqrt(avg(error * error))


def mape(actual: Column, forecast: Column) -> Column:
    """Mean absolute percentage error, as a fraction. Zero actuals are skipped."""
    return avg(F.abs(try_divide(actual - forecast, actual)))


def mape_percent(actual: Column, forecast: Column) -> Column:
    return 100 * mape(actual, forecast)


def quantile_loss(quantile: float) -> Metric:
    """Return a metric that computes the mean pinball loss for the given quantile."""
    if not 0 <= quantile <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, got {quantile}")

    def metric(actual: Column, forecast: Column) -> Column:
        error = actual - forecast
        return avg(greatest(quantile * error, (quantile - 1) * error))

    return metric


def quantile_score(quantile: float = 0.5) -> Metric:
    """Return a metric that computes twice the pinball loss, which equals the MAE for the median."""
    loss = quantile_loss(quantile)
    return lambda actual, forecast: 2 * loss(actual, forecast)


POINT_METRICS: dict[str, Metric] = {"mae": mae, "mape": mape, "rmse": rmse}
