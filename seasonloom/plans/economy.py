"""Jobs over yearly GDP, population and exports per economy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from seasonloom.functions.calendar import YEARLY, parse_date
from seasonloom.functions.probability import correlation_p_value
from seasonloom.operators.forecasting import linear_trend_forecast
from seasonloom.operators.gaps import interpolate
from seasonloom.operators.rolling import centered_moving_average
from seasonloom.operators.series import average_repeats
from seasonloom.operators.summary import pearson_correlation
from seasonloom.panel import Panel
from seasonloom.sources.csv_files import read_csv, split_by_date_validity
from seasonloom.sources.store import TableStore
from seasonloom.sources.tables import read_table, get_table_schema

PER_CAPITA = Panel()
EXPORTS = Panel(value="exports")


def _read_economy_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "economy_years").withColumn(
        "ds", parse_date("ds")
    )


def ingest_economy_csv(
    spark: SparkSession,
    csv_dir: str,
    store_dir: str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read ``csv_dir`` and parse full or partial dates, writing rows with invalid dates to ``economy_rejects``.

    ``1987`` and ``1987-01`` both parse as 1 January 1987. All other columns are unchanged, and
    duplicate rows are kept.
    """
    raw_df = read_csv(
        spark, csv_dir, get_table_schema("economy_years"), multiline=multiline
    )
    valid_df, rejected_df = split_by_date_validity(raw_df, ["ds"])
    TableStore(spark, store_dir).replace("economy_rejects", rejected_df)
    return valid_df


def exports_moving_average(
    spark: SparkSession, data_dir: str, width: int = 5
) -> DataFrame:
    """Return each economy's export share with its centred moving average.

    The average is null unless all ``width`` rows in the window have a value. Missing years are not
    inserted.
    """
    yearly_exports = average_repeats(_read_economy_years(spark, data_dir), EXPORTS)
    return centered_moving_average(yearly_exports, EXPORTS, width, name=f"ma_{width}")


def gdp_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GDP per capita (``y``) after interpolating gaps in each economy's GDP and population.

    Leading gaps stay null and trailing gaps are forward-filled. A population of 0
    yields null.
    """
    measures = ["gdp", "population"]
    return (
        _read_economy_years(spark, data_dir)
        .transform(average_repeats, PER_CAPITA, measures)
        .transform(interpolate, PER_CAPITA, measures)
        .withColumn("y", try_divide("gdp", "population"))
    )


def gdp_trend_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 3
) -> DataFrame:
    """Forecast each economy's GDP per capita by extrapolating its linear trend.

    ``gdp_per_capita`` is regressed on row position, and each forecast step includes the fitted ``slope``
    and ``intercept``. Requires at least two observations.
    """
    return linear_trend_forecast(
        gdp_per_capita(spark, data_dir).filter("y IS NOT NULL"),
        PER_CAPITA,
        horizon,
        YEARLY,
    )


def economy_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each economy's GDP and export share, with its two-sided p-value.

    Uses all ``n`` rows where both values are finite, regardless of date. ``r`` and ``p_value`` are null
    with fewer than three pairs or if either column is constant.
    """
    correlations = pearson_correlation(
        read_table(spark, data_dir, "economy_years"), ["unique_id"], "gdp", "exports"
    )
    return correlations.withColumn("p_value", correlation_p_value(col("r"), col("n")))
