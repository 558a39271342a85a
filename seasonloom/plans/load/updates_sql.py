"""DuckDB reference queries for the ``updates`` jobs, written as full recomputations."""

from seasonloom.plans.load.study_sql import LATEST_DELIVERIES_CTE, READINGS_CTE

LOAD_FEED_UPSERT = f"""
WITH {READINGS_CTE}, {LATEST_DELIVERIES_CTE}
SELECT zone_id, ds, coalesce(delivered.load, readings.load) AS load,
    if(delivered.load IS NULL, 'history', 'feed') AS source, received_at
FROM readings FULL JOIN delivered USING (zone_id, ds)
"""

MONTHLY_SUMMARY_REFRESH = f"""
SELECT zone_id, date_trunc('month', ds)::DATE AS month_start, count(*) AS n_readings, avg(load) AS mean_load,
    max(load) AS peak_load, bool_or(source = 'feed') AS refreshed
FROM ({LOAD_FEED_UPSERT}) GROUP BY ALL
"""

FEED_AS_OF_FORECASTS = f"""
WITH {LATEST_DELIVERIES_CTE},
sources AS (
    SELECT target.zone_id, target.ds, target.load AS y, max(source) AS hindsight,
        max(source) FILTER (source.received_at <= target.ds::DATE) AS live
    FROM delivered AS target
    LEFT JOIN (SELECT DISTINCT zone_id, ds, received_at, load FROM load_feed WHERE isfinite(load)) AS source
        ON source.zone_id = target.zone_id AND source.ds::TIME = target.ds::TIME AND source.ds < target.ds
    GROUP BY ALL
)
SELECT zone_id, ds, y, live.load AS live_forecast, live.ds AS live_source_ds, hindsight.load AS hindsight_forecast
FROM sources
"""
