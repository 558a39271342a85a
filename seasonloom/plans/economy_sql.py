"""DuckDB reference queries for the ``economy`` jobs."""

DATED_YEARS_CTE = """
dated AS (
    FROM (
        SELECT * REPLACE (TRY_CAST(left(trim(ds, ' ') || '-01-01', 10) AS TIMESTAMP) AS ds) FROM economy_years
        WHERE regexp_full_match(trim(ds, ' '), '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?')
    ) WHERE ds >= '0001-01-01'
)"""


def _interpolation_sql(column: str) -> str:
    non_null_sql = (
        f"(SELECT unique_id, t, {column} AS v FROM years WHERE {column} IS NOT NULL)"
    )
    return f"""(
    SELECT y.unique_id, y.ds, if(n.t > p.t, p.v + (n.v - p.v) * (y.t - p.t) / (n.t - p.t), p.v) AS {column}
    FROM years y
    ASOF LEFT JOIN {non_null_sql} p ON y.unique_id = p.unique_id AND y.t >= p.t
    ASOF LEFT JOIN {non_null_sql} n ON y.unique_id = n.unique_id AND y.t <= n.t
)"""


EXPORTS_MOVING_AVERAGE = f"""
WITH {DATED_YEARS_CTE}
SELECT *, if(count(exports) OVER w = 5, avg(exports) OVER w, NULL) AS ma_5
FROM (SELECT unique_id, ds, avg(exports) FILTER (isfinite(exports)) AS exports FROM dated GROUP BY ALL)
WINDOW w AS (PARTITION BY unique_id ORDER BY ds ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
"""

GDP_PER_CAPITA = f"""
WITH {DATED_YEARS_CTE},
years AS (
    SELECT unique_id, ds, avg(gdp) FILTER (isfinite(gdp)) AS gdp,
        avg(population) FILTER (isfinite(population)) AS population,
        row_number() OVER (PARTITION BY unique_id ORDER BY ds) AS t
    FROM dated GROUP BY unique_id, ds
)
SELECT unique_id, ds, gdp, population, gdp / nullif(population, 0) AS y
FROM {_interpolation_sql("gdp")} JOIN {_interpolation_sql("population")} USING (unique_id, ds)
"""

GDP_TREND_FORECAST = f"""
WITH ratios AS (
    SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY ds) AS t FROM ({GDP_PER_CAPITA}) WHERE y IS NOT NULL
),
lines AS (
    SELECT unique_id, count(*) AS n, year(max(ds)) AS last_year, regr_slope(y, t) AS slope,
        regr_intercept(y, t) AS intercept, unnest([1, 2, 3]) AS step
    FROM ratios GROUP BY unique_id HAVING count(*) >= 2
)
SELECT unique_id, step, make_date(last_year + step, 1, 1)::TIMESTAMP AS ds, slope, intercept,
    intercept + slope * (n + step) AS forecast
FROM lines
"""

# ``economy_pearson`` without its p-value, for which DuckDB has no function.
OUTPUT_EXPORT_CORRELATIONS = """
WITH pairs AS (
    SELECT unique_id, count(*) AS n,
        if(count(*) >= 3 AND min(gdp) < max(gdp) AND min(exports) < max(exports), corr(gdp, exports), NULL) AS r
    FROM economy_years WHERE isfinite(gdp) AND isfinite(exports) GROUP BY unique_id
)
SELECT unique_id, coalesce(n, 0) AS n, r
FROM (SELECT DISTINCT unique_id FROM economy_years) LEFT JOIN pairs USING (unique_id)
"""
