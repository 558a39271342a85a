"""Jobs that analyse weekly air passenger counts per route and fare class."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seasonloom.functions.calendar import WEEKLY
from seasonloom.operators.gaps import interpolate
from seasonloom.operators.grid import regularize
from seasonloom.panel import Panel
from seasonloom.sources.tables import read_table

ROUTES = Panel()


def route_economy_passengers(
    spark: SparkSession, data_dir: str, fare_class: str = "Economy"
) -> DataFrame:
    """Return each route's weekly passengers for one fare class, in thousands, as ``(unique_id, ds, y)`` rows.

    ``fare_class`` must match exactly. Rows are not deduplicated or cleaned; use ``route_weekly_grid`` for that.
    """
    weekly_df = read_table(spark, data_dir, "route_weeks").filter(
        col("fare_class") == fare_class
    )
    return weekly_df.selectExpr("airports AS unique_id", "ds", "y / 1000 AS y")


def route_weekly_grid(
    spark: SparkSession, data_dir: str, fare_class: str = "Economy"
) -> DataFrame:
    """Return a regular weekly grid per route, with ``y`` as reported and ``filled`` with gaps interpolated."""
    grid_df = regularize(
        route_economy_passengers(spark, data_dir, fare_class), ROUTES, WEEKLY
    )
    return interpolate(grid_df.withColumn("filled", col("y")), ROUTES, ["filled"])
