"""DuckDB SQL equivalents of the ``summaries`` jobs."""

from seasonloom.plans.series_sql import points

POINTS_CTE = points("tourism_quarters")


def _baseline_forecasts_sql(holdout: int) -> str:
    """Build a query for eight-step forecasts from the four baselines, fitted without the last ``holdout`` observations."""
    return f"""
    SELECT id, last_ds, y, size, k, unnest([1, 2, 3, 4]) AS preference,
        unnest(['naive', 'seasonal_naive', 'mean', 'drift']) AS method,
        unnest([
            y[size], y[size - 3 + (k - 1) % 4], list_avg(y[:size]), y[size] + k * (y[size] - y[1]) / (size - 1)
        ]) AS forecast
    FROM (
        SELECT id, max(ds) AS last_ds, list(y ORDER BY t) AS y, count(*) - {holdout} AS size,
            unnest(range(1, 9))::INT AS k
        FROM points WHERE n >= 13 GROUP BY id
    )"""


TOURISM_SERIES_MEANS = """
SELECT unique_id, count(*) FILTER (isfinite(y)) AS n_values, avg(y) FILTER (isfinite(y)) AS mean_y,
    (SELECT avg(y) FROM tourism_quarters WHERE isfinite(y)) AS overall_mean
FROM tourism_quarters GROUP BY unique_id
"""

TOURISM_LOWEST_SERIES = f"""
SELECT (row_number() OVER (ORDER BY round(mean_y, 9) NULLS LAST, unique_id))::INT AS rank, unique_id, mean_y
FROM ({TOURISM_SERIES_MEANS}) ORDER BY rank LIMIT 10
"""

TOURISM_STANDARDIZE = f"""
WITH {POINTS_CTE}
SELECT id AS unique_id, ds, y,
    if(min(y) OVER w < max(y) OVER w, (y - avg(y) OVER w) / stddev_samp(y) OVER w, NULL) AS z
FROM points WINDOW w AS (PARTITION BY id)
"""

TOURISM_HIERARCHY_TOTALS = f"""
WITH {POINTS_CTE},
levels AS (
    SELECT 'total' AS level, '' AS state, '' AS purpose, ds, y FROM points
    UNION ALL SELECT 'state', split_part(id, '-', 2), '', ds, y FROM points
    UNION ALL SELECT 'purpose', '', split_part(id, '-', 3), ds, y FROM points
    UNION ALL SELECT 'state_purpose', split_part(id, '-', 2), split_part(id, '-', 3), ds, y FROM points
)
SELECT level, state, purpose, ds, sum(y) AS y, count(*) AS n_series FROM levels GROUP BY ALL
"""

TOURISM_MASE = f"""
WITH {POINTS_CTE},
errors AS (SELECT id, method, avg(abs(y[size + k] - forecast)) AS mae FROM ({_baseline_forecasts_sql(8)}) GROUP BY ALL),
scales AS (
    SELECT a.id, avg(abs(a.y - b.y)) AS scale
    FROM points a JOIN points b ON a.id = b.id AND a.t = b.t + 4 WHERE a.t <= a.n - 8 GROUP BY a.id
)
SELECT id AS unique_id, method, mae, scale, mae / nullif(scale, 0) AS mase FROM errors JOIN scales USING (id)
"""

BEST_BASELINE_FORECAST = f"""
WITH {POINTS_CTE},
errors AS (
    SELECT id, preference, sqrt(avg((y[size + k] - forecast) ** 2)) AS rmse FROM ({_baseline_forecasts_sql(8)}) GROUP BY ALL
),
best AS (
    FROM (FROM errors QUALIFY rmse <= min(rmse) OVER (PARTITION BY id) + 1e-9)
    QUALIFY preference = min(preference) OVER (PARTITION BY id)
)
SELECT id AS unique_id, k AS step, date_trunc('quarter', last_ds) + to_months(3 * k) AS ds, method,
    rmse AS holdout_rmse, forecast
FROM ({_baseline_forecasts_sql(0)}) JOIN best USING (id, preference)
"""
