"""Streaming job that monitors forecast accuracy as hourly forecasts and actuals arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seasonloom.functions.calendar import month_start
from seasonloom.functions.metrics import POINT_METRICS, pair_count
from seasonloom.operators.evaluation import scores_by_method
from seasonloom.plans.scoring import POINT_MODELS
from seasonloom.sources.store import TableStore
from seasonloom.sources.tables import stream_table
from seasonloom.streaming.runner import upsert_aggregate, await_queries


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``daily_forecast_errors``: MAE, MAPE and RMSE per series, date and model.

    ``n_pairs`` counts the rows so far with both a finite forecast and a finite actual.
    """
    store = TableStore(spark, store_dir)
    group_keys = ["unique_id", "date"]
    hourly_forecasts = stream_table(spark, data_dir, "model_forecasts").withColumn(
        "date", col("ds").cast("date")
    )
    scores = scores_by_method(
        hourly_forecasts,
        group_keys,
        POINT_MODELS,
        {"n_pairs": pair_count, **POINT_METRICS},
    )
    await_queries(
        upsert_aggregate(
            scores,
            store,
            "daily_forecast_errors",
            [*group_keys, "method"],
            month_start("date"),
            every,
        )
    )
    return store.read("daily_forecast_errors")
