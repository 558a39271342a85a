"""DuckDB SQL batch equivalents of the final tables produced by ``score_streams``."""

from seasonloom.plans.scoring_sql import MODEL_PAIRS_CTE, POINT_METRICS_SQL

STREAM_FORECAST_ERRORS = f"""
WITH {MODEL_PAIRS_CTE}
SELECT unique_id, ds::DATE AS date, method, count(forecast) AS n_pairs, {POINT_METRICS_SQL} FROM pairs GROUP BY ALL
"""
