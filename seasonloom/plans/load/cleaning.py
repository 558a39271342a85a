"""Clean the hourly load data for modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, year

from seasonloom.operators.audits import validate_hours
from seasonloom.operators.profiles import day_profiles, invalid_date_records
from seasonloom.plans.load.study import LOAD_PANEL, read_load_records
from seasonloom.sources.store import TableStore


def load_cleaning_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    spike_above: float = 2.0,
    dropout_below: float = 0.25,
    zones: tuple[int, ...] | None = None,
) -> DataFrame:
    """Validate each hour against the same hour of day within a week on either side, and write a cleaned table.

    Overwrites and returns ``load_clean``: every hour of the recorded dates with its ``load``, the ``typical``
    (median) load of the surrounding days, a ``status``, and ``clean_load``, which imputes spikes, dropouts and
    missing values with the typical load. Imputed values are never used to impute other hours. Spikes and
    dropouts are also written to ``load_quarantine``, and records with an invalid date to ``load_rejects``.
    """
    store = TableStore(spark, store_dir)
    records = read_load_records(spark, data_dir, zones)
    store.replace("load_rejects", invalid_date_records(records))
    validated_df = validate_hours(
        day_profiles(records, LOAD_PANEL), LOAD_PANEL, spike_above, dropout_below
    )
    imputed_df = validated_df.withColumn(
        "clean_load", expr("IF(status IN ('ok', 'unchecked'), load, typical)")
    )
    clean_df = store.replace("load_clean", imputed_df, year("ds"))
    store.replace(
        "load_quarantine",
        clean_df.filter("status IN ('spike', 'dropout')").drop("clean_load"),
    )
    return clean_df
