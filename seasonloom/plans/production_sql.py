"""DuckDB reference queries for the ``production`` jobs."""

from seasonloom.plans.series_sql import autocorrelation_sql, points

_POINTS_CTE = points("production_quarters", "producer_id", "beer")
_RECENT_POINTS_CTE = points(
    "(FROM production_quarters WHERE ds >= '2000-01-01')", "producer_id", "beer"
)

BEER_AUTOCORRELATION = f"""
WITH {_RECENT_POINTS_CTE}
SELECT id AS producer_id, lag, r AS acf, -1.959964 / sqrt(n) AS band_low, 1.959964 / sqrt(n) AS band_high,
    abs(r) > 1.959964 / sqrt(n) AS significant
FROM ({autocorrelation_sql("points", 48)}) WHERE lag < n
"""

_LAG_COLUMNS_SQL = ", ".join(
    f"max(earlier.y) FILTER (earlier.t = now.t - {lag}) AS lag_{lag}"
    for lag in range(1, 10)
)

BEER_LAG_TABLE = f"""
WITH {_RECENT_POINTS_CTE}
SELECT id AS producer_id, now.ds, now.y AS beer, 'Q' || quarter(now.ds) AS season, {_LAG_COLUMNS_SQL}
FROM points now JOIN points earlier USING (id) GROUP BY ALL
"""

MEAN_AND_DRIFT_FORECASTS = f"""
WITH {_POINTS_CTE},
fits AS (
    SELECT id, n, max(ds) AS last_ds, avg(y) AS mean, arg_min(y, t) AS first_y, arg_max(y, t) AS last_y,
        unnest(range(1, 9))::INT AS step
    FROM points GROUP BY id, n
)
SELECT id AS producer_id, step, date_trunc('quarter', last_ds) + to_months(3 * step) AS ds,
    mean AS mean_forecast, last_y + step * (last_y - first_y) / nullif(n - 1, 0) AS drift_forecast
FROM fits
"""

# Matches ``residual_ljung_box`` but omits the p-value, for which DuckDB has no built-in function.
LJUNG_BOX_STATISTICS = f"""
WITH {_POINTS_CTE},
residuals AS (SELECT id, t, y - lag(y, 4) OVER (PARTITION BY id ORDER BY t) AS y FROM points)
SELECT id AS producer_id, lag, n,
    n * (n + 2) * sum(r * r / (n - lag)) OVER (PARTITION BY id ORDER BY lag) AS lb_stat
FROM ({autocorrelation_sql("residuals", 8)}) WHERE lag < n
"""
