"""DuckDB reference query for the rows that ``backcast_load`` must estimate, with a zone-mean baseline."""

from seasonloom.plans.load.study_sql import CELLS_CTE

BACKCAST_TARGETS = f"""
WITH {CELLS_CTE},
hours AS (
    SELECT zone_id, ds, avg(load) FILTER (isfinite(load)) AS y,
        month(ds) IN (3, 6, 9, 12) AND day(ds) BETWEEN 8 AND 14 AS hidden
    FROM cells GROUP BY zone_id, ds
),
zones AS (SELECT zone_id, avg(y) AS zone_mean FROM hours WHERE NOT hidden GROUP BY zone_id HAVING count(y) >= 672)
SELECT zone_id, ds, y, zone_mean FROM hours JOIN zones USING (zone_id) WHERE hidden OR y IS NULL
"""
