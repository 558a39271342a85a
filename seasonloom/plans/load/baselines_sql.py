"""DuckDB reference queries for the ``baselines`` jobs."""

from seasonloom.plans.load.study_sql import (
    STUDY_READINGS_CTE,
    READINGS_CTE,
    interpolated_hours_sql,
)
from seasonloom.plans.scoring_sql import POINT_METRICS_SQL

HOLDOUT_FORECASTS_CTE = f"""{STUDY_READINGS_CTE},
train AS (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY ds) AS t FROM kept WHERE ds < '2008-01-01'),
steps AS (
    SELECT zone_id, max(t) AS n, max(ds) AS last_ds, unnest(range(1, 2281)) AS k FROM train GROUP BY zone_id
),
plans AS (
    SELECT *, last_ds + to_hours(k) AS ds,
        unnest(['naive', '24hour_naive', 'week_naive', 'year_naive']) AS method, unnest([1, 24, 168, 8070]) AS m
    FROM steps
),
forecasts AS (
    SELECT p.zone_id, p.ds, method, train.load AS forecast, kept.load AS y
    FROM plans p
    LEFT JOIN train ON train.zone_id = p.zone_id AND t = n - m + 1 + (k - 1) % m
    LEFT JOIN kept ON kept.zone_id = p.zone_id AND kept.ds = p.ds
)"""

_NUMBERED_READINGS_CTE = f"""{READINGS_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY ds) AS t, count(*) OVER (PARTITION BY zone_id) AS n
    FROM readings
)"""

BASELINE_FORECASTS = f"""
WITH {HOLDOUT_FORECASTS_CTE}
SELECT zone_id AS unique_id, ds,
    max(forecast) FILTER (method = 'naive') AS naive,
    max(forecast) FILTER (method = '24hour_naive') AS naive_24hour,
    max(forecast) FILTER (method = 'week_naive') AS week_naive,
    max(forecast) FILTER (method = 'year_naive') AS year_naive,
    max(y) AS y
FROM forecasts GROUP BY zone_id, ds
"""

BASELINE_BACKTEST = f"""
WITH {HOLDOUT_FORECASTS_CTE}
SELECT zone_id AS unique_id, method, count(forecast) AS scored_hours, {POINT_METRICS_SQL}
FROM forecasts WHERE y IS NOT NULL GROUP BY zone_id, method
"""

BASELINE_RANKING = f"""
SELECT method, count(*) AS n_series, count(*) FILTER (place = 1) AS wins, avg(place) AS mean_rank
FROM (
    SELECT method, rank() OVER (PARTITION BY unique_id ORDER BY round(mae, 9)) AS place FROM ({BASELINE_BACKTEST})
    WHERE mae IS NOT NULL
)
GROUP BY method
"""

GAP_FILLED_BACKTEST = f"""
WITH {STUDY_READINGS_CTE},
train AS (FROM kept WHERE ds < '2008-01-01'),
filled AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY ds) AS t, count(*) OVER (PARTITION BY zone_id) AS n
    FROM ({interpolated_hours_sql("train", "TIMESTAMP '2008-01-01'")})
),
targets AS (
    SELECT zone_id, load AS y, date_diff('hour', TIMESTAMP '2008-01-01', ds) + 1 AS k, unnest([24, 168, 8760]) AS m
    FROM kept WHERE ds >= '2008-01-01'
),
pairs AS (
    SELECT targets.*, load AS forecast
    FROM targets JOIN filled ON targets.zone_id = filled.zone_id AND t - n = 1 - m + (k - 1) % m
    WHERE n >= m
)
SELECT zone_id, m AS season_length, count(*) AS scored_hours, {POINT_METRICS_SQL} FROM pairs GROUP BY zone_id, m
"""

ROLLING_ORIGIN_BACKTEST = f"""
WITH {_NUMBERED_READINGS_CTE},
targets AS (
    SELECT zone_id, load AS y, (t - 1) // 168 * 168 AS origin, (t - 1) % 168 + 1 AS k,
        unnest(['naive', '24hour_naive', 'week_naive']) AS method, unnest([1, 24, 168]) AS m
    FROM numbered WHERE (t - 1) // 168 * 168 BETWEEN 168 AND n - 168
)
SELECT targets.zone_id, method, ceil(k / 24)::INT AS lead_day, count(DISTINCT origin) AS n_origins,
    avg(abs(y - load)) AS mae, sqrt(avg((y - load) ** 2)) AS rmse
FROM targets JOIN numbered ON targets.zone_id = numbered.zone_id AND t = origin - m + 1 + (k - 1) % m
GROUP BY ALL
"""

NAIVE_PREDICTION_INTERVALS = f"""
WITH {_NUMBERED_READINGS_CTE},
changes AS (SELECT *, load - lag(load, 24) OVER (PARTITION BY zone_id ORDER BY ds) AS change FROM numbered),
steps AS (
    SELECT zone_id, max(ds) AS last_ds, sqrt(avg(change ** 2)) AS rms, unnest(range(1, 169)) AS k
    FROM changes WHERE n > 24 GROUP BY zone_id
)
SELECT steps.zone_id, last_ds + to_hours(k) AS ds, load AS forecast, rms * sqrt(ceil(k / 24)) AS sigma,
    load - 1.281552 * sigma AS lo_80, load + 1.281552 * sigma AS hi_80,
    load - 1.959964 * sigma AS lo_95, load + 1.959964 * sigma AS hi_95
FROM steps JOIN numbered ON steps.zone_id = numbered.zone_id AND t - n = (k - 1) % 24 - 23
"""
