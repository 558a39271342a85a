"""DuckDB reference queries for the ``weather`` jobs' inputs and for the results that can be expressed in SQL."""

from seasonloom.plans.load.study_sql import (
    STUDY_READINGS_CTE,
    READINGS_CTE,
    hour_cells_sql,
)

_TEMPERATURES_CTE = f"""
temperatures AS (
    SELECT station_id, ds, avg(value) AS temperature
    FROM ({hour_cells_sql("temperature_history", "station_id")}) WHERE value IS NOT NULL GROUP BY ALL
)"""

ZONE_STATION_CORRELATION = f"""
WITH {READINGS_CTE}, {_TEMPERATURES_CTE}
SELECT zone_id, station_id, 'Q' || quarter(ds) AS quarter_label, count(*) AS n_pairs,
    CASE WHEN count(*) >= 3 AND min(load) < max(load) AND min(temperature) < max(temperature)
        THEN corr(load, temperature) END AS r
FROM readings JOIN temperatures USING (ds) GROUP BY ALL
"""

READINGS_WITH_TEMPERATURE = f"""
WITH {STUDY_READINGS_CTE}, {_TEMPERATURES_CTE}
SELECT zone_id, ds, load AS y, t
FROM kept JOIN (SELECT ds, avg(temperature) AS t FROM temperatures GROUP BY ds) USING (ds)
"""
