"""Shared DuckDB SQL fragments for the load jobs: parsed hourly values, readings and the study period filter."""

HOUR_COLUMNS_SQL = ", ".join(f"h{hour}" for hour in range(1, 25))

PARSE_NUMBER_SQL = """
    CASE WHEN regexp_full_match(
        lower(trim(replace(text, ',', ''), ' ')),
        '[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|inf|infinity)|nan'
    ) THEN TRY_CAST(trim(replace(text, ',', ''), ' ') AS DOUBLE) END"""


def hour_cells_sql(table: str, key_col: str) -> str:
    """Build a query that unpivots daily records with a valid date into hourly ``(key_col, date, ds, value)`` rows."""
    return f"""
    SELECT {key_col}, date, date + to_hours(hour) AS ds, {PARSE_NUMBER_SQL} AS value
    FROM (
        SELECT {key_col}, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date,
            unnest(range(24)) AS hour, unnest([{HOUR_COLUMNS_SQL}]::VARCHAR[]) AS text
        FROM {table} WHERE year BETWEEN 1 AND 9999
    ) WHERE date IS NOT NULL"""


CELLS_CTE = f"cells AS (SELECT zone_id, date, ds, value AS load FROM ({hour_cells_sql('load_history', 'zone_id')}))"

READINGS_CTE = f"""{CELLS_CTE},
readings AS (
    SELECT zone_id, ds, if(min(load) = max(load), min(load), avg(load)) AS load
    FROM cells WHERE isfinite(load) GROUP BY ALL
)"""

STUDY_READINGS_CTE = f"""{READINGS_CTE},
kept AS (FROM readings WHERE ds >= '2004-04-04' AND ds < '2008-04-05')"""

LATEST_DELIVERIES_CTE = """
delivered AS (
    SELECT zone_id, ds, load, received_at FROM load_feed WHERE isfinite(load)
    QUALIFY row_number() OVER (PARTITION BY zone_id, ds ORDER BY received_at DESC, load DESC) = 1
)"""


def complete_month_peaks_sql(table: str) -> str:
    """Build a query for each zone's monthly peak, counting midnight on a month boundary in both months."""
    return f"""
    SELECT zone_id, month_start, load AS peak_load, ds AS peak_ds
    FROM (
        SELECT *, unnest([date_trunc('month', ds), date_trunc('month', ds - INTERVAL 1 MICROSECOND)])::DATE
            AS month_start
        FROM (SELECT *, min(ds) OVER (PARTITION BY zone_id) AS first_ds FROM {table})
    )
    WHERE month_start >= date_trunc('month', first_ds)
    QUALIFY row_number() OVER (PARTITION BY zone_id, month_start ORDER BY load DESC, ds) = 1"""


def interpolated_hours_sql(
    table: str, end_expr: str = "known + INTERVAL 1 HOUR"
) -> str:
    """Build a query for each zone's hourly grid, with gaps interpolated linearly.

    The last reading is forward-filled up to ``end_expr`` (exclusive).
    """
    return f"""
    SELECT zone_id, hour AS ds,
        load + coalesce((next_load - load) * date_diff('hour', known, hour) / date_diff('hour', known, next_ds), 0)
            AS load,
        hour <> known AS interpolated
    FROM (
        SELECT *, unnest(range(known, coalesce(next_ds, {end_expr}), INTERVAL 1 HOUR)) AS hour
        FROM (
            SELECT zone_id, ds AS known, load, lead(ds) OVER w AS next_ds, lead(load) OVER w AS next_load
            FROM {table} WINDOW w AS (PARTITION BY zone_id ORDER BY ds)
        )
    )"""
