"""Streaming jobs for incoming day records and the live load feed.

Each job processes the available data and returns its stored table. If ``every`` is set to a trigger
interval such as ``"5 minutes"``, the job keeps running instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    inline,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

from seasonloom.functions.calendar import HOURLY, month_start
from seasonloom.functions.numbers import is_finite
from seasonloom.operators.audits import hourly_rows_by_day
from seasonloom.operators.forecasting import forecast, naive, seasonal_naive
from seasonloom.operators.peaks import include_closing_midnight, monthly_extremes
from seasonloom.operators.profiles import invalid_date_records
from seasonloom.operators.revisions import latest_revisions
from seasonloom.plans.load.ingest import unpivot_load
from seasonloom.plans.load.study import LOAD_PANEL
from seasonloom.plans.load.updates import ZONE_MONTH, upsert_deliveries
from seasonloom.runtime import broadcast_if_small, materialize
from seasonloom.sources.store import TableStore
from seasonloom.sources.tables import stream_table
from seasonloom.streaming.copies import deduplicate_stream
from seasonloom.streaming.runner import (
    append_to_table,
    for_each_batch,
    upsert_aggregate,
    await_queries,
)

LATE_AFTER_HOURS = 24

PEAKS_SCHEMA = (
    "zone_id BIGINT, month_start DATE, peak_load DOUBLE, peak_ds TIMESTAMP_NTZ"
)
LAST_DAY_SCHEMA = "zone_id BIGINT, readings ARRAY<STRUCT<ds: TIMESTAMP_NTZ, load: DOUBLE, received_at: TIMESTAMP_NTZ>>"
FORECAST_SCHEMA = (
    "zone_id BIGINT, step INT, ds TIMESTAMP_NTZ, naive DOUBLE, seasonal_naive DOUBLE"
)


def stream_load_long(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append the finite hourly loads of incoming day records to ``arrived_load``, dropping exact duplicate records.

    Each hourly value becomes one ``(zone_id, load, ds)`` row. A record that differs from an earlier one in any
    column is appended too. Records with an invalid date go to ``arrived_rejects``.
    """
    store = TableStore(spark, store_dir)
    records = stream_table(spark, data_dir, "load_history")
    hourly_load = unpivot_load(deduplicate_stream(records)).filter(is_finite("load"))
    await_queries(
        append_to_table(hourly_load, store, "arrived_load", every),
        append_to_table(invalid_date_records(records), store, "arrived_rejects", every),
    )
    return store.read("arrived_load")


def stream_day_completeness(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``feed_day_audit``: counts of rows, distinct hours, missing and late values per zone and date.

    A day is ``irregular`` unless it has exactly one row for each of its 24 hours. A row is late if it
    was received more than a day after its event time.
    """
    store = TableStore(spark, store_dir)
    n_late = count_if(col("received_at") > HOURLY.shift("ds", LATE_AFTER_HOURS)).alias(
        "n_late"
    )
    audit = hourly_rows_by_day(
        stream_table(spark, data_dir, "load_feed"), LOAD_PANEL, n_late
    )
    await_queries(
        upsert_aggregate(
            audit,
            store,
            "feed_day_audit",
            ["zone_id", "date"],
            month_start("date"),
            every,
        )
    )
    return store.read("feed_day_audit")


def update_monthly_peaks(store: TableStore, batch: DataFrame) -> None:
    """Apply a micro-batch of feed records to ``feed_monthly_peaks``.

    A correction can lower a peak, so a running maximum is not sufficient. The affected months are
    recomputed from the stored readings. The peaks of their zones are then derived from one row per month,
    and only the changed peaks are upserted.
    """
    affected_months, readings = upsert_deliveries(store, batch)
    year = F.year("month_start")
    store.upsert(
        "feed_month_extremes", monthly_extremes(readings, LOAD_PANEL), ZONE_MONTH, year
    )
    extremes, stored_peaks = (
        store.read(name).join(affected_months, "zone_id", "left_semi")
        for name in ("feed_month_extremes", "feed_monthly_peaks")
    )
    peaks = include_closing_midnight(extremes, LOAD_PANEL).toDF(*stored_peaks.columns)
    store.upsert("feed_monthly_peaks", peaks.subtract(stored_peaks), ZONE_MONTH, year)


def stream_monthly_peaks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``feed_monthly_peaks``: the peak load per zone and month, with corrections applied.

    Each hour uses the most recently received finite load. As in ``load_monthly_peaks``, a month includes
    the midnight that ends it.
    """
    store = TableStore(spark, store_dir)
    feed = stream_table(spark, data_dir, "load_feed")
    store.declare("feed_monthly_peaks", StructType.fromDDL(PEAKS_SCHEMA))
    await_queries(
        for_each_batch(feed, store, "feed_monthly_peaks", update_monthly_peaks, every)
    )
    return store.read("feed_monthly_peaks")


def _get_latest_day_readings(feed_records: DataFrame) -> DataFrame:
    """Return the latest 24 readings per zone. Readings are never deleted, so older ones are not needed again."""
    recency_rank = row_number().over(LOAD_PANEL.whole.orderBy(desc("ds")))
    return (
        latest_revisions(feed_records, LOAD_PANEL)
        .withColumn("age", recency_rank)
        .filter("age <= 24")
        .drop("age")
    )


def update_next_day_forecast(store: TableStore, batch: DataFrame) -> None:
    """Apply a micro-batch of feed records to ``next_day_forecast``, replacing the forecasts of the affected zones."""
    store.declare("last_readings", StructType.fromDDL(LAST_DAY_SCHEMA))
    new_readings = materialize(_get_latest_day_readings(batch))
    stored_readings = store.read("last_readings").join(
        broadcast_if_small(new_readings.select("zone_id")), "zone_id", "left_semi"
    )
    readings = materialize(
        _get_latest_day_readings(
            new_readings.unionByName(
                stored_readings.select("zone_id", inline("readings"))
            )
        )
    )
    readings_array = collect_list(struct("ds", "load", "received_at")).alias("readings")
    store.upsert(
        "last_readings", readings.groupBy("zone_id").agg(readings_array), ["zone_id"]
    )
    forecasts = forecast(
        readings, LOAD_PANEL, [naive(), seasonal_naive(24)], 24, HOURLY
    )
    store.upsert("next_day_forecast", forecasts, ["zone_id", "step"])


def stream_next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``next_day_forecast``: a 24-hour forecast per zone, based on its last 24 readings.

    ``naive`` repeats the last reading and ``seasonal_naive`` the last 24. A correction to any of those
    replaces the zone's forecast.
    """
    store = TableStore(spark, store_dir)
    feed = stream_table(spark, data_dir, "load_feed")
    store.declare("next_day_forecast", StructType.fromDDL(FORECAST_SCHEMA))
    await_queries(
        for_each_batch(
            feed, store, "next_day_forecast", update_next_day_forecast, every
        )
    )
    return store.read("next_day_forecast")
