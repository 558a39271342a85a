"""Data profiling for arbitrary input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seasonloom.operators.summary import describe_columns
from seasonloom.sources.tables import read_table

DESCRIBED_TABLES = (
    "load_feed",
    "temperature_history",
    "economy_years",
    "prescription_months",
)


def table_describe(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...] = DESCRIBED_TABLES
) -> DataFrame:
    """Compute counts and statistics for every column of the listed tables, whose schemas need not be known.

    Numeric and time columns (as wall-clock seconds since 1970) get mean, standard deviation, min, max and exact
    quartiles; strings get min and max in code point order. Null, NaN and infinite values count as ``n_missing``.
    """
    summaries = [
        describe_columns(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in dict.fromkeys(tables)
    ]
    return reduce(DataFrame.unionByName, summaries)
