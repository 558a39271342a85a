"""Jobs that inspect, query and compact the tables written by other jobs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, lit, posexplode

from seasonloom.sources.store import TableStore


def _describe_table(name: str, table: DataFrame) -> DataFrame:
    fields = posexplode(lit([list(field) for field in table.dtypes])).alias(
        "index", "field"
    )
    return (
        table.agg(count("*").alias("row_count"))
        .select("row_count", fields)
        .select(
            lit(name).alias("table_name"),
            (col("index") + 1).alias("position"),
            get("field", 0).alias("column_name"),
            get("field", 1).alias("data_type"),
            "row_count",
        )
    )


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column, with the column's position and data type and the table's row count."""
    return reduce(
        DataFrame.unionByName,
        [_describe_table(name, table) for name, table in tables.items()],
    )


def describe_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the schema and row count of every table in a store."""
    store = TableStore(spark, store_dir)
    if not (table_names := store.tables()):
        raise FileNotFoundError(f"No tables in {store_dir}")
    return describe_tables({name: store.read(name) for name in table_names})


def query_store(spark: SparkSession, store_dir: str, sql: str) -> DataFrame:
    """Run a Spark SQL query against the tables in a store."""
    return TableStore(spark, store_dir).sql(sql)


def compact_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compact each table by merging in its accumulated upserts, then describe the store.

    Reads slow down as upserts accumulate. Run this periodically, while no other job is writing to the store.
    """
    store = TableStore(spark, store_dir)
    for name in store.tables():
        store.compact(name)
    return describe_store(spark, store_dir)
