"""DuckDB SQL equivalents of the ``scoring`` jobs."""

POINT_METRICS_SQL = """
    avg(abs(y - forecast)) AS mae, avg(abs((y - forecast) / nullif(y, 0))) AS mape,
    sqrt(avg((y - forecast) ** 2)) AS rmse"""

MODEL_PAIRS_CTE = """
pairs AS (
    SELECT unique_id, ds, method, y, if(isfinite(y) AND isfinite(value), value, NULL) AS forecast
    FROM model_forecasts UNPIVOT INCLUDE NULLS (value FOR method IN (model_a, model_b, model_c))
)"""

FORECAST_ERROR_METRICS = f"""
WITH {MODEL_PAIRS_CTE},
scores AS (SELECT unique_id, method, {POINT_METRICS_SQL} FROM pairs GROUP BY ALL)
SELECT unique_id, metric,
    max(score) FILTER (method = 'model_a') AS model_a,
    max(score) FILTER (method = 'model_b') AS model_b,
    max(score) FILTER (method = 'model_c') AS model_c
FROM scores UNPIVOT INCLUDE NULLS (score FOR metric IN (mae, mape, rmse)) GROUP BY ALL
"""

FORECAST_MAPE_PERCENT = f"""
SELECT unique_id, 100 * model_a AS model_a, 100 * model_b AS model_b, 100 * model_c AS model_c
FROM ({FORECAST_ERROR_METRICS}) WHERE metric = 'mape'
"""

FORECAST_CUSTOM_METRICS = f"""
WITH {MODEL_PAIRS_CTE}
SELECT unique_id, method, avg(y - forecast) AS bias, max(abs(y - forecast)) AS max_error,
    avg(abs(y - forecast) / nullif(abs(y) + abs(forecast), 0)) AS smape
FROM pairs GROUP BY ALL
"""

FORECAST_QUANTILE_SCORE = """
WITH errors AS (
    SELECT unique_id, model, model[2:]::DOUBLE / 100 AS q,
        if(isfinite(y) AND isfinite(value), y - value, NULL) AS e
    FROM model_forecasts UNPIVOT INCLUDE NULLS (value FOR model IN (q10, q50, q90))
)
SELECT unique_id, model, count(e) AS n_pairs, 2 * avg(greatest(q * e, (q - 1) * e)) AS score
FROM errors GROUP BY ALL
"""

FORECAST_MULTI_QUANTILE_LOSS = """
WITH scored AS (
    SELECT *, isfinite(y) AND isfinite(q10) AND isfinite(q50) AND isfinite(q90) AS counts,
        greatest(0.1 * (y - q10), 0.9 * (q10 - y)) + 0.5 * abs(y - q50)
            + greatest(0.9 * (y - q90), 0.1 * (q90 - y)) AS pinball
    FROM model_forecasts
)
SELECT unique_id, count(*) FILTER (counts) AS n_rows, avg(pinball / 3) FILTER (counts) AS loss,
    avg((q10 <= y AND y <= q90)::INT) FILTER (counts) AS coverage
FROM scored GROUP BY unique_id
"""
