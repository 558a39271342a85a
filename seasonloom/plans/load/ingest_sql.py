"""DuckDB reference queries for the ``ingest`` jobs."""

from seasonloom.plans.load.study_sql import CELLS_CTE, STUDY_READINGS_CTE

LOAD_LONG_BUILD = (
    f"WITH {CELLS_CTE} SELECT zone_id, load, ds FROM cells WHERE load IS NOT NULL"
)

LOAD_TRAIN_TEST_SPLIT = f"""
WITH {STUDY_READINGS_CTE}
SELECT zone_id AS unique_id, ds, load AS y, if(ds < '2008-01-01', 'train', 'test') AS split,
    row_number() OVER (PARTITION BY zone_id, ds < '2008-01-01' ORDER BY ds) AS position
FROM kept
"""
