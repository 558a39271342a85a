"""DuckDB reference queries for the ``quality`` jobs."""

from seasonloom.plans.load.study_sql import (
    CELLS_CTE,
    HOUR_COLUMNS_SQL,
    PARSE_NUMBER_SQL,
    READINGS_CTE,
    interpolated_hours_sql,
)

_IS_MISSING = "(load IS NULL OR isnan(load))"

LOAD_DAY_COMPLETENESS = f"""
WITH {CELLS_CTE}
SELECT zone_id, date, count(*) AS n_hours, count(DISTINCT ds) FILTER (isfinite(load)) AS hours_with_value,
    count(*) <> 24 AS irregular
FROM cells GROUP BY zone_id, date
"""

LOAD_MISSING_BY_DAY = f"""
WITH {CELLS_CTE} SELECT zone_id, date, count(*) AS n_missing FROM cells WHERE {_IS_MISSING} GROUP BY ALL
"""

LOAD_MISSING_HOURS = (
    f"WITH {CELLS_CTE} SELECT zone_id, ds, load FROM cells WHERE {_IS_MISSING}"
)

LOAD_MISSING_CALENDAR = f"""
WITH {CELLS_CTE},
days AS (SELECT zone_id, date, count(*) FILTER {_IS_MISSING} AS n_missing FROM cells GROUP BY ALL),
calendar AS (
    SELECT zone_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM days GROUP BY zone_id
)
SELECT zone_id, date, year(date)::INT AS year, date_trunc('week', date)::DATE AS week_start,
    (isodow(date) - 1)::INT AS weekday, n_missing
FROM calendar LEFT JOIN days USING (zone_id, date)
"""

LOAD_DAY_SLICE = f"""
WITH {CELLS_CTE} SELECT zone_id, ds, load, {_IS_MISSING} AS missing FROM cells WHERE date = '2006-06-30'
"""

LOAD_NULL_COUNTS = f"""
WITH texts AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM load_history)
    UNPIVOT (text FOR column_name IN (zone_id, year, month, day, {HOUR_COLUMNS_SQL}))
)
SELECT column_name, (SELECT count(*) FROM load_history) - count(text) AS n_null,
    count(*) FILTER (isnan(value)) AS n_nan,
    count(text) FILTER (value IS NULL) AS n_unreadable, count(*) FILTER (NOT isnan(value)) AS n_numbers
FROM (DESCRIBE load_history) LEFT JOIN (SELECT *, {PARSE_NUMBER_SQL} AS value FROM texts) USING (column_name)
GROUP BY column_name
"""

LOAD_DESCRIBE = f"""
WITH {CELLS_CTE},
zones AS (
    SELECT zone_id, count(v) AS n_values, count(*) - count(v) AS n_missing, avg(v) AS mean,
        stddev_samp(v) AS std, list_sort(list(v) FILTER (v IS NOT NULL)) AS sorted
    FROM (SELECT zone_id, if(isfinite(load), load, NULL) AS v FROM cells) GROUP BY zone_id
)
SELECT * EXCLUDE (sorted), sorted[1] AS min_value,
    sorted[1 + floor((n_values - 1) * 0.25 + 0.5)::BIGINT] AS q25,
    sorted[1 + floor((n_values - 1) * 0.5 + 0.5)::BIGINT] AS median,
    sorted[1 + floor((n_values - 1) * 0.75 + 0.5)::BIGINT] AS q75,
    sorted[-1] AS max_value
FROM zones
"""

LOAD_GAP_RUNS = f"""
WITH {READINGS_CTE}
SELECT zone_id, ds + INTERVAL 1 HOUR AS gap_start, gap_end, date_diff('hour', ds, gap_end) - 1 AS n_hours
FROM (SELECT *, lead(ds) OVER (PARTITION BY zone_id ORDER BY ds) AS gap_end FROM readings)
WHERE gap_end > ds + INTERVAL 1 HOUR
"""

LOAD_GRID_INTERPOLATE = f"WITH {READINGS_CTE} {interpolated_hours_sql('readings')}"

LOAD_FILL_ROLLING_MEAN = f"""
WITH {CELLS_CTE},
hours AS (SELECT zone_id, ds, avg(load) FILTER (isfinite(load)) AS load FROM cells GROUP BY ALL)
SELECT *, coalesce(load, avg(load) OVER (
    PARTITION BY zone_id ORDER BY ds RANGE BETWEEN INTERVAL 12 HOUR PRECEDING AND INTERVAL 12 HOUR FOLLOWING
)) AS filled
FROM hours
"""

# Exact values for checking the accuracy of the two jobs that compute approximate results.
SORTED_YEARLY_LOADS = f"""
WITH {CELLS_CTE}
SELECT zone_id, year(date) AS year, list_sort(list(load)) AS loads FROM cells WHERE isfinite(load) GROUP BY ALL
"""

EXACT_COVERAGE = f"""
WITH {CELLS_CTE}
SELECT period, count(*) AS n_records, count(DISTINCT zone_id) AS zones,
    count(DISTINCT (zone_id, date)) AS zone_days
FROM (
    SELECT zone_id, date, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period
    FROM cells WHERE hour(ds) = 0
) GROUP BY period
"""

LOAD_HOURLY_RESENDS = f"""
WITH {CELLS_CTE}
SELECT zone_id, ds, count(*) AS n_records, count(value) AS n_values, avg(value) AS load, min(value) AS min_load,
    max(value) AS max_load
FROM (SELECT zone_id, ds, if(isfinite(load), load, NULL) AS value FROM cells) GROUP BY ALL
"""

LOAD_ZONE_DRILLDOWN = f"FROM ({LOAD_HOURLY_RESENDS}) WHERE zone_id = 1"
