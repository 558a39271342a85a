"""DuckDB SQL equivalents of the ``features`` jobs."""

from seasonloom.plans.series_sql import autocorrelation_sql
from seasonloom.plans.tourism.summaries_sql import POINTS_CTE


def _acf_summary_sql(table: str) -> str:
    return f"""(
    SELECT id, max(r) FILTER (lag = 1) AS r1, max(r) FILTER (lag = 4) AS r4, sum(r * r) AS squares
    FROM ({autocorrelation_sql(table, 10)}) GROUP BY id
)"""


TOURISM_ACF_FEATURES = f"""
WITH {POINTS_CTE},
diff1 AS (SELECT id, t, y - lag(y) OVER (PARTITION BY id ORDER BY t) AS y FROM points),
diff2 AS (SELECT id, t, y - lag(y) OVER (PARTITION BY id ORDER BY t) AS y FROM diff1)
SELECT id AS unique_id, x.r1 AS x_acf1, if(n >= 11, x.squares, NULL) AS x_acf10,
    if(n >= 11, d1.r1, NULL) AS diff1_acf1, if(n >= 11, d1.squares, NULL) AS diff1_acf10,
    if(n >= 12, d2.r1, NULL) AS diff2_acf1, if(n >= 12, d2.squares, NULL) AS diff2_acf10,
    if(n >= 5, x.r4, NULL) AS seas_acf1
FROM (SELECT DISTINCT id, n FROM points)
LEFT JOIN {_acf_summary_sql("points")} x USING (id)
LEFT JOIN {_acf_summary_sql("diff1")} d1 USING (id)
LEFT JOIN {_acf_summary_sql("diff2")} d2 USING (id)
"""

FEATURE_SCALING = f"""
SELECT unique_id, feature, value,
    coalesce((value - avg(value) OVER w) / nullif(stddev_pop(value) OVER w, 0), 0) AS z
FROM (FROM ({TOURISM_ACF_FEATURES}) WHERE diff2_acf1 IS NOT NULL)
UNPIVOT (value FOR feature IN (x_acf1, x_acf10, diff1_acf1, diff1_acf10, diff2_acf1, diff2_acf10, seas_acf1))
WINDOW w AS (PARTITION BY feature)
"""

CUSTOM_SERIES_FEATURES = f"""
WITH {POINTS_CTE},
sizes AS (SELECT id, count(*) AS n_points, avg((y = 0)::INT) AS zero_share FROM points GROUP BY id),
blocks AS (
    SELECT id, avg(y) AS mean, var_samp(y) AS variance FROM points GROUP BY id, (t - 1) // 4 HAVING count(*) = 4
),
spreads AS (SELECT id, var_samp(mean) AS stability, var_samp(variance) AS lumpiness FROM blocks GROUP BY id)
SELECT id AS unique_id, n_points, zero_share, stability, lumpiness FROM sizes LEFT JOIN spreads USING (id)
"""
