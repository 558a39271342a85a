"""Panel definition, seasonal period and input reader shared by the tourism jobs."""

from pyspark.sql import DataFrame, SparkSession

from seasonloom.operators.series import drop_missing_points
from seasonloom.panel import Panel
from seasonloom.sources.tables import read_table

TRIPS_PANEL = Panel()

# Quarters per year.
SEASONAL_PERIOD = 4

# The hyphen-separated components of a series ID.
ID_PARTS = ("region", "state", "purpose")


def read_tourism_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one finite value per series and quarter, averaging duplicates."""
    return drop_missing_points(
        read_table(spark, data_dir, "tourism_quarters"), TRIPS_PANEL
    )
