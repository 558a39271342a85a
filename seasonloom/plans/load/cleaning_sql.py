"""DuckDB reference query for the ``cleaning`` job."""

from seasonloom.plans.load.study_sql import READINGS_CTE

LOAD_CLEANING_RUN = f"""
WITH {READINGS_CTE},
medians AS (
    SELECT zone_id, ds + to_days(apart::INT) AS ds, median(load) AS typical
    FROM readings, range(-7, 8) AS days(apart) WHERE apart <> 0 GROUP BY ALL HAVING count(*) >= 5
)
SELECT zone_id, ds, load, typical,
    CASE WHEN load IS NULL THEN 'missing' WHEN coalesce(typical, 0) <= 0 THEN 'unchecked'
        WHEN load > 2 * typical THEN 'spike' WHEN load < typical / 4 THEN 'dropout' ELSE 'ok' END AS status,
    if(status IN ('ok', 'unchecked'), load, typical) AS clean_load
FROM (SELECT DISTINCT zone_id, ds FROM cells)
LEFT JOIN readings USING (zone_id, ds) LEFT JOIN medians USING (zone_id, ds)
"""
