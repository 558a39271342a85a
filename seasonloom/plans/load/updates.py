"""Incrementally update the stored load tables with late-arriving readings and corrections.

An update writes only the affected hours and months, regardless of table size. Every step is
idempotent, so an interrupted job can simply be rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, percentile_approx, year

from seasonloom.functions.calendar import month_start
from seasonloom.operators.profiles import day_profiles, record_date, to_panel
from seasonloom.operators.revisions import latest_revisions, previous_day_as_of
from seasonloom.plans.load.study import (
    LOAD_PANEL,
    read_load_profiles,
    read_load_records,
)
from seasonloom.runtime import broadcast_if_small, materialize, small_tasks
from seasonloom.sources.store import TableStore, cluster_by
from seasonloom.sources.tables import read_table

ZONE_HOUR = ["zone_id", "ds"]
ZONE_MONTH = ["zone_id", "month_start"]
# Ordering columns that ``latest_revisions`` uses to rank the revisions of the same hour.
LATEST = ["received_at", "load"]


def split_by_arrival(feed: DataFrame, count: int) -> list[DataFrame]:
    """Split the feed into ``count`` batches of roughly equal size, in order of arrival."""
    if count == 1:
        return [feed]
    arrival_time = col("received_at")
    bounds = feed.agg(
        percentile_approx(arrival_time, [index / count for index in range(1, count)])
    ).first()[0]
    batch_index = sum(
        (
            (arrival_time >= lit(str(bound)).cast("timestamp_ntz")).cast("int")
            for bound in bounds or []
        ),
        lit(0),
    )
    return [feed.filter(batch_index == index) for index in range(count)]


def _with_source(readings: DataFrame) -> DataFrame:
    source_expr = "IF(received_at IS NULL, 'history', 'feed') AS source"
    return readings.selectExpr("zone_id", "ds", "load", source_expr, "received_at")


def upsert_readings(store: TableStore, batch: DataFrame) -> None:
    """Upsert a batch into ``load_hourly``, inserting new hours and updating those with a newer revision."""
    store.upsert(
        "load_hourly",
        _with_source(latest_revisions(batch, LOAD_PANEL)),
        ZONE_HOUR,
        month_start("ds"),
        LATEST,
    )


def load_feed_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the feed into ``load_hourly`` and return the table, first creating it from the history if needed.

    The feed is applied in ``batches`` batches, in order of arrival. Each hour keeps the most recently
    received finite load, and ``source`` records whether it came from the ``feed`` or the ``history``.
    """
    store = TableStore(spark, store_dir)

    def build_from_history() -> DataFrame:
        readings = to_panel(
            cluster_by(read_load_profiles(spark, data_dir), month_start("date")),
            LOAD_PANEL,
        )
        return _with_source(
            readings.withColumn("received_at", lit(None).cast("timestamp_ntz"))
        )

    store.ensure("load_hourly", build_from_history, month_start("ds"))
    for batch in split_by_arrival(read_table(spark, data_dir, "load_feed"), batches):
        upsert_readings(store, batch)
    return store.read("load_hourly")


def upsert_deliveries(
    store: TableStore, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch into ``feed_readings``; return the affected zone-months and all their stored readings."""
    latest_df = materialize(latest_revisions(batch, LOAD_PANEL))
    partitions = store.upsert(
        "feed_readings", latest_df, ZONE_HOUR, month_start("ds"), LATEST
    )
    affected_keys = broadcast_if_small(
        latest_df.select("zone_id", month_start("ds").alias("month_start")).distinct()
    )
    stored_df = store.read("feed_readings", partitions).withColumn(
        "month_start", month_start("ds")
    )
    return affected_keys, stored_df.join(affected_keys, ZONE_MONTH, "left_semi").drop(
        "month_start"
    )


def _build_monthly_summary(readings: DataFrame, refreshed: bool) -> DataFrame:
    return readings.groupBy("zone_id", month_start("ds").alias("month_start")).agg(
        F.count("*").alias("n_readings"),
        avg("load").alias("mean_load"),
        F.max("load").alias("peak_load"),
        lit(refreshed).alias("refreshed"),
    )


def refresh_monthly_summary(
    store: TableStore, records: DataFrame, batch: DataFrame
) -> None:
    """Recompute the ``monthly_summary`` rows for the zone-months affected by ``batch``.

    A correction can lower a peak, so those months are rebuilt from their daily records and all feed
    readings received so far. Records for other months are filtered out before their values are parsed.
    """
    affected_keys, feed_df = upsert_deliveries(store, batch)
    earliest_month = affected_keys.agg(F.min("month_start")).first()[0]
    if earliest_month is None:
        return
    feed_df = materialize(feed_df)
    affected_records = records.withColumn(
        "month_start", month_start(record_date())
    ).join(affected_keys, ZONE_MONTH, "left_semi")
    history_df = to_panel(
        day_profiles(affected_records, LOAD_PANEL, start=earliest_month), LOAD_PANEL
    )
    unchanged_df = history_df.join(
        broadcast_if_small(feed_df.select(ZONE_HOUR)), ZONE_HOUR, "left_anti"
    )
    merged_df = unchanged_df.unionByName(feed_df.select(*LOAD_PANEL.columns))
    with small_tasks(records):
        store.upsert(
            "monthly_summary",
            _build_monthly_summary(merged_df, refreshed=True),
            ZONE_MONTH,
            year("month_start"),
        )


def monthly_summary_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh ``monthly_summary`` from the feed and return it, first creating it from the history if needed.

    The table holds the reading count, mean and peak load per zone and month. Only the zone-months affected
    by the feed are recomputed, and those are flagged as ``refreshed``.
    """
    store = TableStore(spark, store_dir)
    records = read_load_records(spark, data_dir)
    summary_df = _build_monthly_summary(
        to_panel(day_profiles(records, LOAD_PANEL), LOAD_PANEL), refreshed=False
    )
    store.ensure(
        "monthly_summary",
        lambda: cluster_by(summary_df, year("month_start")),
        year("month_start"),
    )
    refresh_monthly_summary(store, records, read_table(spark, data_dir, "load_feed"))
    return store.read("monthly_summary")


def feed_as_of_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous-day baseline forecast both as of each midnight and using the final revised data.

    Returns one row per zone and hour with its final load ``y``. ``live_forecast`` uses only data received by the
    start of that day, so it may come from an older day or from a value that was later corrected. Its difference
    from ``hindsight_forecast`` measures the impact of late-arriving data.
    """
    as_of_df = previous_day_as_of(read_table(spark, data_dir, "load_feed"), LOAD_PANEL)
    return as_of_df.toDF(
        "zone_id", "ds", "y", "live_forecast", "live_source_ds", "hindsight_forecast"
    )
