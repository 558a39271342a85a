"""DuckDB reference queries for the ``employment`` jobs."""

from seasonloom.plans.series_sql import classical_decomposition_sql, points

_POINTS_CTE = points("employment_months")

EMPLOYMENT_CLASSICAL_ADDITIVE = f"""
WITH {_POINTS_CTE}
SELECT id AS unique_id, ds, y, trend, seasonal, remainder, y - seasonal AS adjusted
FROM ({classical_decomposition_sql("-")})
"""

TREND_FEATURES = f"""
WITH {_POINTS_CTE}
SELECT id AS unique_id, ds, y, t AS trend, false AS is_future FROM points
UNION ALL
SELECT id, date_trunc('month', ds) + to_months(k), NULL, n + k, true
FROM (SELECT *, unnest(range(1, 13))::INT AS k FROM points WHERE t = n)
"""

SERIES_HEAD_TAIL = """
WITH numbered AS (
    SELECT unique_id, ds, avg(y) FILTER (isfinite(y)) AS y,
        row_number() OVER (PARTITION BY unique_id ORDER BY ds) AS t, count(*) OVER (PARTITION BY unique_id) AS n
    FROM employment_months WHERE ds IS NOT NULL GROUP BY unique_id, ds
)
SELECT unique_id, 'head' AS side, t AS position, ds, y FROM numbered WHERE t <= 5
UNION ALL
SELECT unique_id, 'tail', t, ds, y FROM numbered WHERE t > n - 5
"""

INLINE_YEAR_LOOKUP = """
SELECT unique_id, year, mean_y, observation::BIGINT AS observation
FROM (
    SELECT unique_id, year(ds)::INT AS year, avg(y) FILTER (isfinite(y)) AS mean_y
    FROM employment_months WHERE ds IS NOT NULL GROUP BY ALL
)
LEFT JOIN (VALUES (2015, 123), (2016, 39), (2017, 78), (2018, 52), (2019, 110)) AS known(year, observation)
    USING (year)
"""
