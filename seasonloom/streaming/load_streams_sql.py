"""DuckDB SQL batch equivalents of the final tables produced by ``load_streams``."""

from seasonloom.plans.load.study_sql import (
    LATEST_DELIVERIES_CTE,
    complete_month_peaks_sql,
    hour_cells_sql,
)

STREAM_LOAD_LONG = f"""
SELECT zone_id, value AS load, ds
FROM ({hour_cells_sql("(SELECT DISTINCT * FROM load_history)", "zone_id")}) WHERE isfinite(value)
"""

STREAM_DAY_COMPLETENESS = """
SELECT zone_id, ds::DATE AS date, count(*) AS n_hours, count(DISTINCT hour(ds)) AS distinct_hours,
    count(*) FILTER (load IS NULL OR isnan(load)) AS n_missing,
    count(*) FILTER (received_at > ds + INTERVAL 24 HOUR) AS n_late,
    NOT (n_hours = 24 AND distinct_hours = 24) AS irregular
FROM load_feed GROUP BY zone_id, date
"""

STREAM_MONTHLY_PEAKS = (
    f"WITH {LATEST_DELIVERIES_CTE} {complete_month_peaks_sql('delivered')}"
)

STREAM_NEXT_DAY_FORECAST = f"""
WITH {LATEST_DELIVERIES_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY ds) AS t, count(*) OVER (PARTITION BY zone_id) AS n
    FROM delivered
)
SELECT s.zone_id, step, s.ds + to_hours(step) AS ds, s.load AS naive, past.load AS seasonal_naive
FROM (SELECT *, unnest(range(1, 25))::INT AS step FROM numbered WHERE t = n) s
LEFT JOIN numbered past ON s.zone_id = past.zone_id AND past.t = s.n - 24 + step
"""
