"""DuckDB SQL equivalents of the ``routes`` jobs."""

ROUTE_ECONOMY_PASSENGERS = """
SELECT airports AS unique_id, ds, y / 1000 AS y FROM route_weeks WHERE fare_class = 'Economy'
"""

ROUTE_WEEKLY_GRID = f"""
WITH weeks AS (
    SELECT unique_id, date_trunc('week', ds)::TIMESTAMP AS ds, avg(y) FILTER (isfinite(y)) AS y
    FROM ({ROUTE_ECONOMY_PASSENGERS}) WHERE ds IS NOT NULL GROUP BY 1, 2
),
known AS (FROM weeks WHERE y IS NOT NULL),
grid AS (SELECT unique_id, unnest(generate_series(min(ds), max(ds), INTERVAL 7 DAY)) AS ds FROM weeks GROUP BY 1)
SELECT g.unique_id, g.ds, if(p.ds = g.ds, p.y, NULL) AS y,
    if(n.ds > p.ds, p.y + (n.y - p.y) * date_diff('day', p.ds, g.ds) / date_diff('day', p.ds, n.ds), p.y) AS filled
FROM grid g
ASOF LEFT JOIN known p ON g.unique_id = p.unique_id AND g.ds >= p.ds
ASOF LEFT JOIN known n ON g.unique_id = n.unique_id AND g.ds <= n.ds
"""
