"""Ingest raw daily records into the table store."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, year

from seasonloom.operators.profiles import (
    invalid_date_records,
    numbered_readings,
    records_to_profiles,
    to_panel,
)
from seasonloom.operators.series import require_no_nulls
from seasonloom.panel import Panel
from seasonloom.plans.load.study import (
    LOAD_PANEL,
    DEFAULT_STUDY,
    TrainTestSplit,
    read_load_profiles,
    read_load_records,
)
from seasonloom.plans.stored import describe_tables
from seasonloom.sources.csv_files import read_csv
from seasonloom.sources.store import TableStore
from seasonloom.sources.tables import RAW_TABLES, get_table_schema


def ingest_load_csv(
    spark: SparkSession,
    csv_dir: str,
    store_dir: str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Create and return the ``load`` table from the daily records in ``csv_dir``, keeping hourly values as strings.

    Records are not cleaned or deduplicated, so the table matches the source, except that empty cells
    become null. Fails if the table already exists.
    """
    store = TableStore(spark, store_dir)
    store.create(
        "load",
        read_csv(spark, csv_dir, get_table_schema("load_history"), multiline=multiline),
    )
    return store.sql("SELECT * FROM load")


def ensure_raw_table(
    store: TableStore, source_table: str, csv_dir: str, multiline: bool | None = None
) -> DataFrame:
    """Return the raw table for ``source_table``, creating it from CSV files if it does not exist."""
    schema = get_table_schema(source_table)
    return store.ensure(
        RAW_TABLES[source_table],
        lambda: read_csv(store.spark, csv_dir, schema, multiline=multiline),
    )


def set_up_raw_store(
    spark: SparkSession,
    load_csv_dir: str,
    temperature_csv_dir: str,
    store_dir: str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Create the ``load`` and ``temperature`` tables if they do not exist, and describe both.

    Idempotent. Returns one row per table and column, with the column's type and the table's row count.
    """
    store = TableStore(spark, store_dir)
    csv_dirs = {
        "load_history": load_csv_dir,
        "temperature_history": temperature_csv_dir,
    }
    return describe_tables(
        {
            RAW_TABLES[source]: ensure_raw_table(store, source, path, multiline)
            for source, path in csv_dirs.items()
        }
    )


def unpivot_load(records: DataFrame) -> DataFrame:
    """Unpivot daily records to one row per numeric hourly value. Duplicates are kept, so no shuffle is needed."""
    return to_panel(records_to_profiles(records, LOAD_PANEL), LOAD_PANEL).select(
        "zone_id", "load", "ds"
    )


def load_long_build(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite ``load_long`` with the hourly rows, and ``load_rejects`` with records that have an invalid date.

    Writes one ``(zone_id, load, ds)`` row per numeric value, including NaN and infinities. Resent records
    are not deduplicated, so an hour can appear more than once. The table is partitioned by year.
    """
    store = TableStore(spark, store_dir)
    records = read_load_records(spark, data_dir)
    store.replace("load_rejects", invalid_date_records(records))
    return store.replace("load_long", unpivot_load(records), year("ds"))


def load_train_test_split(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    split: TrainTestSplit = DEFAULT_STUDY,
) -> DataFrame:
    """Write the study period's readings to the ``train`` and ``test`` tables and return their union.

    Each series is sorted by time within its file. The write fails if any value is null.
    """
    store = TableStore(spark, store_dir)
    panel = Panel()
    split_dfs = []
    for name, period in {"train": split.training, "test": split.holdout}.items():
        profiles = read_load_profiles(spark, data_dir, *period).withColumnRenamed(
            "zone_id", "unique_id"
        )
        readings = numbered_readings(profiles, panel).select(
            *panel.columns, lit(name).alias("split"), "position"
        )
        split_dfs.append(store.replace(name, require_no_nulls(readings)))
    return reduce(DataFrame.unionByName, split_dfs)
