"""DuckDB reference query for ``load_quantile_backtest``."""

from seasonloom.plans.load.study_sql import STUDY_READINGS_CTE

LOAD_QUANTILE_BACKTEST = f"""
WITH {STUDY_READINGS_CTE},
errors AS (
    SELECT kept.zone_id, kept.ds < '2008-01-01' AS training, kept.load - earlier.load AS error
    FROM kept JOIN kept AS earlier ON kept.zone_id = earlier.zone_id AND kept.ds = earlier.ds + INTERVAL 168 HOUR
),
shifts AS (
    SELECT zone_id, count(*) AS n_train, unnest([10, 50, 90]) AS "percent",
        unnest(quantile_cont(error, [0.1, 0.5, 0.9])) AS shift
    FROM errors WHERE training GROUP BY zone_id
)
SELECT zone_id, "percent", n_train, count(error) AS scored_hours, shift,
    2 * avg((error - shift) * ("percent" / 100 - (error < shift)::INT)) AS score,
    avg((error - shift <= 1e-6)::INT) AS coverage
FROM shifts LEFT JOIN (FROM errors WHERE NOT training) USING (zone_id)
GROUP BY zone_id, "percent", n_train, shift
"""
