"""Jobs that summarise and forecast every tourism series."""

from pyspark.sql import DataFrame, SparkSession

from seasonloom.functions.calendar import QUARTERLY
from seasonloom.functions.keys import split_key
from seasonloom.operators.evaluation import best_model_forecast, holdout_mase
from seasonloom.operators.forecasting import drift, historic_mean, naive, seasonal_naive
from seasonloom.operators.resample import hierarchy_totals
from seasonloom.operators.series import standardize
from seasonloom.operators.summary import compute_group_means, bottom_n
from seasonloom.plans.tourism.trips import (
    ID_PARTS,
    SEASONAL_PERIOD,
    TRIPS_PANEL,
    read_tourism_points,
)
from seasonloom.sources.tables import read_table

BASELINES = (naive(), seasonal_naive(SEASONAL_PERIOD), historic_mean(), drift())


def tourism_series_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each series, along with the overall mean of the table.

    Duplicates and rows with a null timestamp are included. ``n_values`` counts the finite values in ``mean_y``.
    """
    trips_df = read_table(spark, data_dir, "tourism_quarters")
    return compute_group_means(trips_df, TRIPS_PANEL.keys, "y").withColumnRenamed(
        "mean", "mean_y"
    )


def tourism_lowest_series(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the ``count`` series with the lowest means, ranked in ascending order.

    Null means sort last, and ties are broken by ID.
    """
    return bottom_n(
        tourism_series_means(spark, data_dir).select("unique_id", "mean_y"),
        TRIPS_PANEL.keys,
        "mean_y",
        count,
    )


def tourism_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each observation's z-score within its series, so that series on different scales can be compared.

    ``z`` uses the sample standard deviation, and is null for a series that is constant or has one observation.
    """
    return standardize(read_tourism_points(spark, data_dir), TRIPS_PANEL)


def tourism_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips per quarter by state, by purpose, by both and overall.

    ``level`` identifies the grouping set, and dimensions outside it hold an empty string. ``n_series``
    counts the contributing series, which helps to detect incomplete totals.
    """
    labelled_df = read_tourism_points(spark, data_dir).select(
        "ds", "y", *split_key("unique_id", ID_PARTS)
    )
    return hierarchy_totals(
        labelled_df.fillna("", list(ID_PARTS)), TRIPS_PANEL, ["state", "purpose"]
    )


def tourism_mase(spark: SparkSession, data_dir: str, holdout: int = 8) -> DataFrame:
    """Evaluate four baselines on each series' last ``holdout`` quarters by mean absolute scaled error (MASE).

    MASE is comparable across series. A ``mase`` below 1 means that the method's MAE is smaller than the
    mean absolute year-on-year change (``scale``) in the training set.
    """
    return holdout_mase(
        read_tourism_points(spark, data_dir),
        TRIPS_PANEL,
        BASELINES,
        SEASONAL_PERIOD,
        holdout,
    )


def best_baseline_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 8
) -> DataFrame:
    """Forecast the next ``horizon`` quarters of each series using the baseline with the lowest holdout RMSE.

    ``method`` is the selected baseline and ``holdout_rmse`` its error on the last ``horizon`` observations.
    The baseline is refitted on the full series before forecasting.
    """
    return best_model_forecast(
        read_tourism_points(spark, data_dir), TRIPS_PANEL, BASELINES, horizon, QUARTERLY
    )
