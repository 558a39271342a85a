"""DuckDB reference queries for the ``patterns`` jobs."""

from seasonloom.plans.load.study_sql import (
    STUDY_READINGS_CTE,
    READINGS_CTE,
    complete_month_peaks_sql,
)

_PEAKS_CTE = f"{STUDY_READINGS_CTE}, peaks AS ({complete_month_peaks_sql('kept')})"

_TREND_CTE = f"""{STUDY_READINGS_CTE},
running AS (
    SELECT *, sum(load) OVER w AS total, count(*) OVER w AS n, ds - INTERVAL 1 MONTH AS month_ago
    FROM kept WINDOW w AS (PARTITION BY zone_id ORDER BY ds)
),
trend AS (
    SELECT r.zone_id, r.ds, r.load, (r.total - coalesce(p.total, 0)) / (r.n - coalesce(p.n, 0)) AS rolling_mean
    FROM running r ASOF LEFT JOIN running p ON r.zone_id = p.zone_id AND r.month_ago >= p.ds
    WHERE r.n - coalesce(p.n, 0) >= 28
)"""

LOAD_ROLLING_MONTH_MEAN = f"""
WITH {_TREND_CTE} SELECT *, avg(rolling_mean) OVER (PARTITION BY zone_id) AS zone_level FROM trend
"""

LOAD_MONTHLY_PEAKS = (
    f"WITH {_PEAKS_CTE} SELECT zone_id, month_start, peak_load FROM peaks"
)

LOAD_PEAKS_BY_YEAR = f"""
WITH {_PEAKS_CTE}
SELECT zone_id, month(month_start)::INT AS month_num,
    {", ".join(f"max(peak_load) FILTER (year(month_start) = {y}) AS peak_{y}" for y in range(2004, 2009))}
FROM peaks GROUP BY ALL
"""

LOAD_PEAK_BOX_STATS = f"""
WITH {_PEAKS_CTE},
boxes AS (
    SELECT zone_id, year(month_start)::INT AS year, count(*) AS n_months, min(peak_load) AS min_peak,
        quantile_cont(peak_load, 0.25) AS q1, quantile_cont(peak_load, 0.5) AS median,
        quantile_cont(peak_load, 0.75) AS q3, max(peak_load) AS max_peak, list(peak_load) AS loads
    FROM peaks GROUP BY ALL
),
fenced AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM boxes)
SELECT * EXCLUDE (loads), len([p FOR p IN loads IF p < lower_fence OR p > upper_fence]) AS n_outliers
FROM fenced
"""

SYSTEM_MONTHLY_PEAKS = f"""
WITH {READINGS_CTE},
system_peaks AS (
    SELECT date_trunc('month', ds)::DATE AS month_start, ds AS peak_ds, system_load
    FROM (SELECT ds, sum(load) AS system_load FROM readings GROUP BY ds)
    QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY system_load DESC, ds) = 1
)
SELECT month_start, zone_id, peak_ds, system_load, max(load) FILTER (ds = peak_ds) AS zone_load,
    zone_load / nullif(system_load, 0) AS share, max(load) AS own_peak
FROM readings JOIN system_peaks ON date_trunc('month', ds) = month_start
GROUP BY month_start, zone_id, peak_ds, system_load
"""

LOAD_PERIOD_RESAMPLE = f"""
WITH {READINGS_CTE},
periods AS (
    SELECT *, '8h' AS grain, time_bucket(INTERVAL 8 HOUR, ds) AS period_start, INTERVAL 8 HOUR AS length
    FROM readings
    UNION ALL SELECT *, 'day', date_trunc('day', ds), INTERVAL 1 DAY FROM readings
    UNION ALL SELECT *, 'week', date_trunc('week', ds), INTERVAL 7 DAY FROM readings
    UNION ALL SELECT *, 'month', date_trunc('month', ds), INTERVAL 1 MONTH FROM readings
)
SELECT zone_id, grain, period_start, period_start + length AS period_end, count(*) AS n_readings,
    sum(load) AS total_load, avg(load) AS mean_load, max(load) AS max_load
FROM periods GROUP BY ALL
"""

LOAD_WEEKLY_PROFILE = f"""
WITH {READINGS_CTE}
SELECT zone_id, (isodow(ds) - 1)::INT AS weekday, hour(ds)::INT AS hour_of_day, count(*) AS n_readings,
    avg(load) AS mean_load, stddev_samp(load) AS std_load, avg(load) / nullif(max(zone_mean), 0) AS load_index
FROM (SELECT *, avg(load) OVER (PARTITION BY zone_id) AS zone_mean FROM readings) GROUP BY ALL
"""

LOAD_HOURLY_ACF = f"""
WITH {READINGS_CTE},
centred AS (SELECT *, load - avg(load) OVER (PARTITION BY zone_id) AS deviation FROM readings),
probes AS (SELECT *, unnest(list_append(range(1, 169), 8760))::INT AS lag FROM centred)
SELECT a.zone_id, lag, count(b.ds) AS n_pairs,
    if(min(a.load) < max(a.load), sum(a.deviation * b.deviation) / sum(a.deviation ** 2), NULL) AS acf
FROM probes a LEFT JOIN centred b ON a.zone_id = b.zone_id AND b.ds = a.ds + to_hours(lag)
GROUP BY a.zone_id, lag
"""

CALENDAR_LABELS = """
WITH counts AS (SELECT date_trunc('hour', ds) AS ds, count(*) AS n_rows FROM load_feed GROUP BY 1)
SELECT ds, ds::DATE AS date, year(ds)::INT AS year, month(ds)::INT AS month_num,
    'Q' || quarter(ds) AS quarter_label, strftime(ds, '%b') AS month_name,
    strftime(ds, '%m/%d/%Y') AS short_date, strftime(ds, '%Y %b ~ %H:%M') AS month_time,
    strftime(ds, '%A, %B %-d') AS long_date, coalesce(n_rows, 0) AS n_rows
FROM (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 HOUR)) AS ds FROM counts)
LEFT JOIN counts USING (ds)
"""

LOAD_STUDY_RUN = f"""
WITH {_TREND_CTE},
days AS (
    SELECT zone_id, date, count(*) AS n_hours, count(*) FILTER (load IS NULL OR isnan(load)) AS n_missing
    FROM cells GROUP BY ALL
),
audits AS (
    SELECT zone_id, count(*) FILTER (n_hours > 24) AS irregular_days, sum(n_missing)::BIGINT AS missing_cells
    FROM days GROUP BY zone_id
),
levels AS (SELECT zone_id, avg(rolling_mean) AS trend_level FROM trend GROUP BY zone_id),
tops AS (
    SELECT zone_id, count(*) AS n, max(load) AS peak_load, first(ds ORDER BY load DESC, ds) AS peak_ds
    FROM kept GROUP BY zone_id
)
SELECT audits.*, coalesce(n, 0) AS readings, trend_level, peak_load, peak_ds
FROM audits LEFT JOIN levels USING (zone_id) LEFT JOIN tops USING (zone_id)
"""
