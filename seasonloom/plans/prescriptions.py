"""Jobs that analyse monthly prescription costs per drug group."""

from pyspark.sql import DataFrame, SparkSession

from seasonloom.operators.decomposition import classical
from seasonloom.operators.resample import (
    monthly_totals,
    with_season_labels,
    year_end_values,
)
from seasonloom.panel import Panel
from seasonloom.sources.tables import read_table

CLAIMS = Panel(("atc2",), "month", "cost")
MONTHLY_COSTS = Panel(("atc2",), "month_start", "total_cost")


def _compute_monthly_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    claims = read_table(spark, data_dir, "prescription_months").filter(
        "atc2 IS NOT NULL"
    )
    return monthly_totals(claims, CLAIMS, name=MONTHLY_COSTS.value)


def prescription_seasonal_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drug group's monthly cost, with year and month labels for a seasonal plot.

    Totals cover all districts and payment categories, including refunds. A month whose rows have no
    finite cost has a total of 0.
    """
    return with_season_labels(_compute_monthly_costs(spark, data_dir), MONTHLY_COSTS)


def prescription_year_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last month and its cost per drug group and year, with the group's first year and year count.

    A seasonal plot labels each year's line at these points. A ``last_month`` below 12 indicates an
    incomplete year.
    """
    return year_end_values(
        _compute_monthly_costs(spark, data_dir), MONTHLY_COSTS
    ).withColumnRenamed("last_value", "last_cost")


def prescription_classical_multiplicative(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Decompose each drug group's monthly cost into multiplicative trend, seasonal and remainder components.

    A multiplicative model suits costs whose variation grows with their level. The components are null for
    a group with less than two years of data or with any zero or negative monthly cost.
    """
    return classical(
        _compute_monthly_costs(spark, data_dir),
        MONTHLY_COSTS,
        period=12,
        model="multiplicative",
    ).drop("adjusted")
