"""DuckDB reference query for the ``day_ahead`` forecast targets and their previous-day baseline."""

from seasonloom.plans.load.study_sql import STUDY_READINGS_CTE

DAY_AHEAD_TARGETS = f"""
WITH {STUDY_READINGS_CTE}
SELECT a.zone_id, a.ds, a.load AS y, b.load AS day_naive
FROM kept a JOIN kept b ON a.zone_id = b.zone_id AND a.ds = b.ds + INTERVAL 24 HOUR
WHERE a.ds >= '2008-01-01'
"""
