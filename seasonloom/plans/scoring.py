"""Jobs that evaluate forecasts produced by external models."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, try_divide

from seasonloom.functions.metrics import Metric, mape_percent
from seasonloom.operators import evaluation
from seasonloom.sources.tables import read_table

POINT_MODELS = ("model_a", "model_b", "model_c")


@dataclass(frozen=True)
class PointForecastColumns:
    """Column names for the series keys, the actual value and each model's point forecast."""

    keys: tuple[str, ...] = ("unique_id",)
    actual: str = "y"
    models: tuple[str, ...] = POINT_MODELS


@dataclass(frozen=True)
class QuantileForecastColumns(PointForecastColumns):
    """Column names for quantile forecasts, with the quantile level of each column in ``models``."""

    models: tuple[str, ...] = ("q10", "q50", "q90")
    quantiles: tuple[float, ...] = (0.1, 0.5, 0.9)

    @property
    def by_model(self) -> dict[str, float]:
        return dict(zip(self.models, self.quantiles, strict=True))


POINTS = PointForecastColumns()
QUANTILES = QuantileForecastColumns()


def bias(actual: Column, forecast: Column) -> Column:
    """Return the mean error, which is positive when the forecasts are too low."""
    return avg(actual - forecast)


def max_error(actual: Column, forecast: Column) -> Column:
    return F.max(F.abs(actual - forecast))


def smape(actual: Column, forecast: Column) -> Column:
    """Return the mean of ``|actual - forecast| / (|actual| + |forecast|)``, skipping rows where both are zero."""
    return avg(try_divide(F.abs(actual - forecast), F.abs(actual) + F.abs(forecast)))


CUSTOM_METRICS = {"bias": bias, "max_error": max_error, "smape": smape}


def _read_model_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_forecasts")


def forecast_error_metrics(
    spark: SparkSession, data_dir: str, columns: PointForecastColumns = POINTS
) -> DataFrame:
    """Compute MAE, MAPE and RMSE per series, with one column per model.

    A model is scored on the rows where both its forecast and the actual are finite. MAPE is a fraction
    and skips zero actuals.
    """
    forecasts_df = _read_model_forecasts(spark, data_dir)
    return evaluation.scores_by_metric(
        forecasts_df, columns.keys, columns.models, actual=columns.actual
    )


def forecast_mape_percent(
    spark: SparkSession, data_dir: str, columns: PointForecastColumns = POINTS
) -> DataFrame:
    """Compute each model's MAPE per series, as a percentage.

    Zero actuals are skipped, and errors on negative actuals are divided by the absolute value.
    """
    forecasts_df = _read_model_forecasts(spark, data_dir)
    scores_df = evaluation.scores_by_metric(
        forecasts_df,
        columns.keys,
        columns.models,
        {"mape": mape_percent},
        columns.actual,
    )
    return scores_df.drop("metric")


def forecast_custom_metrics(
    spark: SparkSession,
    data_dir: str,
    metrics: Mapping[str, Metric] = CUSTOM_METRICS,
    columns: PointForecastColumns = POINTS,
) -> DataFrame:
    """Compute user-defined metrics, with one row per series and model and one column per metric.

    See ``functions.metrics`` for how to define a metric. The defaults are bias, maximum absolute error
    and sMAPE.
    """
    forecasts_df = _read_model_forecasts(spark, data_dir)
    return evaluation.scores_by_method(
        forecasts_df, columns.keys, columns.models, metrics, columns.actual
    )


def forecast_quantile_score(
    spark: SparkSession, data_dir: str, columns: QuantileForecastColumns = QUANTILES
) -> DataFrame:
    """Compute the quantile score (twice the pinball loss) per series and quantile.

    Doubling makes the median's ``score`` equal its mean absolute error. Quantile crossing is not
    corrected before scoring.
    """
    return evaluation.quantile_scores(
        _read_model_forecasts(spark, data_dir),
        columns.keys,
        columns.by_model,
        columns.actual,
    )


def forecast_multi_quantile_loss(
    spark: SparkSession, data_dir: str, columns: QuantileForecastColumns = QUANTILES
) -> DataFrame:
    """Compute the mean pinball loss across quantiles and the outer prediction interval's coverage per series.

    Only rows where the actual and all quantiles are finite are included, and ``n_rows`` counts them.
    Well-calibrated 0.1 and 0.9 quantiles give a ``coverage`` near 0.8.
    """
    forecasts_df = _read_model_forecasts(spark, data_dir)
    return evaluation.multi_quantile_loss(
        forecasts_df, columns.keys, columns.by_model, columns.actual
    )
