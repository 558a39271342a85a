"""DuckDB reference queries for the ``prescriptions`` jobs."""

from seasonloom.plans.series_sql import classical_decomposition_sql, points

_COSTS_CTE = """
costs AS (
    SELECT atc2, date_trunc('month', month)::DATE AS ds, coalesce(sum(cost) FILTER (isfinite(cost)), 0) AS y
    FROM prescription_months WHERE atc2 IS NOT NULL AND month IS NOT NULL GROUP BY ALL
)"""

PRESCRIPTION_SEASONAL_COSTS = f"""
WITH {_COSTS_CTE}
SELECT atc2, ds AS month_start, year(ds)::INT AS year, month(ds)::INT AS month_num,
    strftime(ds, '%b') AS month_name, y AS total_cost
FROM costs
"""

PRESCRIPTION_YEAR_ENDS = f"""
WITH {_COSTS_CTE},
years AS (
    SELECT atc2, year(ds)::INT AS year, month(ds)::INT AS last_month, y AS last_cost FROM costs
    QUALIFY ds = max(ds) OVER (PARTITION BY atc2, year(ds))
)
SELECT *, min(year) OVER (PARTITION BY atc2) AS first_year, count(*) OVER (PARTITION BY atc2) AS n_years
FROM years
"""

PRESCRIPTION_CLASSICAL_MULTIPLICATIVE = f"""
WITH {_COSTS_CTE}, {points("costs", "atc2")}
SELECT id AS atc2, ds AS month_start, y AS total_cost, trend, seasonal, remainder
FROM ({classical_decomposition_sql("/", usable="min(y) OVER (PARTITION BY id) > 0")})
"""
