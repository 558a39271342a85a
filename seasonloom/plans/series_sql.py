"""Shared DuckDB SQL fragments for jobs on long-format panel data."""


def points(table: str, key_col: str = "unique_id", value_col: str = "y") -> str:
    """Build the CTE ``points(id, ds, y, t, n)`` of finite values, averaging duplicates; t is the position out of n."""
    return f"""
points AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ds) AS t, count(*) OVER (PARTITION BY id) AS n
    FROM (
        SELECT {key_col} AS id, ds, avg({value_col}) AS y FROM {table}
        WHERE ds IS NOT NULL AND isfinite({value_col}) GROUP BY ALL
    )
)"""


def autocorrelation_sql(table: str, max_lag: int) -> str:
    """Build a query for the autocorrelations ``(id, lag, n, r)`` of the non-null values in ``table(id, t, y)``."""
    return f"""
    WITH centred AS (SELECT *, y - avg(y) OVER (PARTITION BY id) AS d FROM {table} WHERE y IS NOT NULL)
    SELECT a.id, lag, count(*) AS n,
        if(min(a.y) < max(a.y), coalesce(sum(a.d * b.d), 0) / sum(a.d * a.d), NULL) AS r
    FROM (SELECT *, unnest(range(1, {max_lag + 1}))::INT AS lag FROM centred) a
    LEFT JOIN centred b ON a.id = b.id AND b.t = a.t + lag
    GROUP BY a.id, lag"""


def classical_decomposition_sql(operator: str, usable: str = "true") -> str:
    """Build a query that decomposes monthly ``points``; ``operator`` is ``-`` (additive) or ``/`` (multiplicative)."""
    return f"""
    WITH smoothed AS (
        SELECT *, CASE WHEN n >= 24 AND {usable} THEN
            (sum(y) OVER (w ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
                + (lag(y, 6) OVER w + lead(y, 6) OVER w) / 2) / 12
        END AS trend
        FROM points WINDOW w AS (PARTITION BY id ORDER BY t)
    ),
    effects AS (SELECT id, t % 12 AS phase, avg(y {operator} trend) AS effect FROM smoothed GROUP BY ALL),
    seasons AS (SELECT id, phase, effect {operator} avg(effect) OVER (PARTITION BY id) AS seasonal FROM effects)
    SELECT smoothed.id, ds, y, trend, seasonal, y {operator} trend {operator} seasonal AS remainder
    FROM smoothed JOIN seasons ON smoothed.id = seasons.id AND t % 12 = phase"""
