"""Test operators against hand-computed results on small inputs, including ties, duplicates and constant series."""

import datetime as dt
import math

import pytest
from pyspark.sql.functions import spark_partition_id

from seasonloom import Panel, runtime
from seasonloom.functions.calendar import DAILY, HOURLY, WEEKLY, Frequency
from seasonloom.operators import (
    audits,
    evaluation,
    forecasting,
    gaps,
    peaks,
    resample,
    summary,
)
from seasonloom.operators.grid import time_grid
from seasonloom.operators.profiles import day_profiles, merge_profiles
from seasonloom.operators.revisions import previous_day_as_of
from tests.helpers import PANEL_SCHEMA, collect_column, make_df, make_panel

PANEL = Panel()
HOUR = dt.timedelta(hours=1)


def at(day: int, hour: int = 0) -> dt.datetime:
    """Return a timestamp in January 2024. The month starts on a Monday."""
    return dt.datetime(2024, 1, day, hour)


def make_profiles(spark, *days: tuple[int, dict[int, float]]):
    rows = [
        (
            "a",
            at(day).date(),
            [float(hours[h]) if h in hours else None for h in range(24)],
        )
        for day, hours in days
    ]
    return make_df(spark, rows, "unique_id STRING, date DATE, hours ARRAY<DOUBLE>")


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def test_missing_calendar(spark):
    full_day = dict.fromkeys(range(24), 1)
    profiles_df = merge_profiles(
        make_profiles(spark, (6, {0: 1, 1: math.nan}), (6, {}), (8, full_day)), PANEL
    )
    assert collect_sorted_rows(
        audits.missing_calendar(profiles_df, PANEL),
        "week_start",
        "weekday",
        "n_missing",
    ) == [
        (at(1).date(), 5, 47),
        (at(1).date(), 6, None),
        (at(8).date(), 0, 0),
    ]


def test_peaks_by_year_and_box_plot_stats(spark):
    monthly_peaks = [
        (2004, 1, 7),
        *(
            (2005, month, peak)
            for month, peak in enumerate([-1, 2, 3, 4, 7.5], start=1)
        ),
    ]
    rows = [
        ("a", dt.date(year, month, 1), float(peak))
        for year, month, peak in monthly_peaks
    ]
    monthly_df = make_df(spark, rows, "unique_id STRING, month_start DATE, peak DOUBLE")
    by_year_df = peaks.peaks_by_year(monthly_df, PANEL, [2004, 2005])
    assert collect_sorted_rows(by_year_df, "month_num", "peak_2004", "peak_2005")[
        :2
    ] == [(1, 7, -1), (2, None, 2)]
    stats_df = peaks.peak_box_stats(monthly_df, PANEL)
    assert collect_sorted_rows(stats_df, *stats_df.columns[1:]) == [
        (2004, 1, *[7] * 7, 0),
        (2005, 5, -1, 2, 3, 4, 7.5, -1, 7, 1),
    ]


def test_coincident_peaks_break_ties_by_earliest_time(spark):
    profiles_df = day_profiles(
        make_panel(spark, {"a": [1, 3, 4], "b": [2, 1, 0]}, at(1), HOUR), PANEL
    )
    actual = collect_sorted_rows(
        peaks.coincident_peaks(profiles_df, PANEL),
        "unique_id",
        "peak_time",
        "total",
        "share",
        "own_peak",
    )
    assert actual == [("a", at(1, 1), 4, 0.75, 4), ("b", at(1, 1), 4, 0.25, 2)]


def test_gaps_across_midnight_are_detected_and_filled(spark):
    profiles_df = make_profiles(spark, (1, {21: 1, 22: 2}), (2, {1: 8}))
    assert collect_sorted_rows(
        gaps.find_gap_runs(profiles_df, PANEL), "gap_start", "gap_end", "n_hours"
    ) == [(at(1, 23), at(2, 1), 2)]
    assert collect_column(gaps.interpolate_hours(profiles_df, PANEL), "y") == [
        1,
        2,
        4,
        6,
        8,
    ]
    filled = collect_column(
        gaps.fill_with_local_mean(profiles_df, PANEL, radius=2), "filled"
    )
    assert filled[18:29] == pytest.approx(
        [None, 1, 1.5, 1, 2, 11 / 3, 5, 8, 8, 8, None]
    )


def test_resample_and_weekly_profile(spark):
    profiles_df = make_profiles(spark, (1, {7: 1, 8: 2}), (7, {23: 6}), (8, {7: 3}))
    columns = "period_start", "period_end", "n_readings", "total", "mean", "peak"
    assert collect_sorted_rows(
        resample.resample(profiles_df, PANEL, WEEKLY), *columns
    ) == [
        (at(1), at(8), 3, 9, 3, 6),
        (at(8), at(15), 1, 3, 3, 3),
    ]
    eight_hourly_df = resample.resample(profiles_df, PANEL, Frequency("hour", 8))
    assert collect_column(eight_hourly_df, "period_start", "period_start") == [
        at(1),
        at(1, 8),
        at(7, 16),
        at(8),
    ]
    assert collect_sorted_rows(
        resample.weekly_profile(profiles_df, PANEL),
        "weekday",
        "hour_of_day",
        "mean",
        "std",
        "index",
    ) == [
        (0, 7, 2, math.sqrt(2), 2 / 3),
        (0, 8, 2, None, 2 / 3),
        (6, 23, 6, None, 2),
    ]


def test_monthly_totals_and_year_end_values(spark):
    costs = [(at(1), 5.0), (at(1), 5.0), (at(31), -1.0)]
    costs += [(dt.datetime(2022, 3, 1), 4.0), (dt.datetime(2022, 11, 1), None)]
    totals_df = resample.monthly_totals(
        make_df(spark, [("a", *cost) for cost in costs], PANEL_SCHEMA), PANEL
    )
    assert collect_column(totals_df, "total", "month_start") == [4, 0, 9]
    year_end_df = resample.year_end_values(
        totals_df, Panel(time="month_start", value="total")
    )
    assert collect_sorted_rows(year_end_df, *year_end_df.columns[1:]) == [
        (2022, 11, 0, 2022, 2),
        (2024, 1, 9, 2022, 2),
    ]


def test_hierarchy_totals(spark):
    rows = [
        ("n", "work", at(1), 1.0),
        ("n", "fun", at(1), 2.0),
        ("s", "fun", at(1), 4.0),
    ]
    trips_df = make_df(
        spark, rows, "state STRING, aim STRING, ds TIMESTAMP_NTZ, y DOUBLE"
    )
    totals_df = resample.hierarchy_totals(trips_df, PANEL, ["state", "aim"]).filter(
        "level != 'state_aim'"
    )
    assert collect_sorted_rows(totals_df, "level", "state", "aim", "y", "n_series") == [
        ("aim", "", "fun", 6, 2),
        ("aim", "", "work", 1, 1),
        ("state", "n", "", 3, 2),
        ("state", "s", "", 4, 1),
        ("total", "", "", 7, 3),
    ]


def test_overall_mean_is_weighted_by_row_count(spark):
    means_df = summary.compute_group_means(
        make_panel(spark, {"a": [1, 2, 3], "b": [10], "c": [math.inf]}), PANEL.keys, "y"
    )
    assert collect_sorted_rows(means_df, "n_values", "mean", "overall_mean") == [
        (0, None, 4),
        (1, 10, 4),
        (3, 2, 4),
    ]


def test_multi_quantile_loss_coverage_includes_interval_bounds(spark):
    rows = [(10.0, 10.0, 20.0), (30.0, 10.0, 20.0), (5.0, None, 1.0)]
    forecast_df = make_df(spark, rows, "y DOUBLE, low DOUBLE, high DOUBLE")
    actual = evaluation.multi_quantile_loss(
        forecast_df, [], {"high": 0.9, "low": 0.1}
    ).first()
    assert actual == pytest.approx((2, (0 + 1 + 2 + 9) / 4, 0.5))


def test_trend_index_and_linear_trend(spark):
    series_df = make_panel(
        spark, {"a": [1, 2, 6], "flat": [5, 5], "single": [9]}, at(1)
    )
    indexed_df = forecasting.trend_index(
        series_df.filter("unique_id = 'single'"), PANEL, 1, DAILY
    )
    assert collect_sorted_rows(indexed_df, "ds", "y", "trend", "is_future") == [
        (at(1), 9, 1, False),
        (at(2), None, 2, True),
    ]
    forecast_df = forecasting.linear_trend_forecast(series_df, PANEL, 1, DAILY)
    assert sum(
        collect_sorted_rows(forecast_df, "slope", "intercept", "forecast"), ()
    ) == pytest.approx((0, 5, 5, 2.5, -2, 8))


def test_prediction_intervals_scale_with_sqrt_of_seasons_ahead(spark):
    series_df = make_panel(
        spark, {"a": [1, 5, 4, 2], "flat": [7, 7, 7], "short": [1, 2]}
    )
    state_df = forecasting.fit(
        series_df, PANEL, [forecasting.seasonal_naive(2)], residual_lag=2
    )
    intervals_df = forecasting.seasonal_naive_intervals(state_df, PANEL, 2, 3, DAILY)
    half_width = 3 * 1.959964
    assert collect_column(intervals_df, "hi_95") == pytest.approx(
        [4 + half_width, 2 + half_width, 4 + half_width * math.sqrt(2), 7, 7, 7]
    )


def test_best_model_forecast_refits_first_model_on_tie(spark):
    series_df = make_panel(spark, {"flat": [3] * 5, "line": [2, 4, 6, 8, 10]})
    forecast_df = evaluation.best_model_forecast(
        series_df, PANEL, [forecasting.naive(), forecasting.drift()], 2, DAILY
    )
    assert collect_sorted_rows(forecast_df, "method", "forecast") == [
        ("drift", 12),
        ("drift", 14),
        ("naive", 3),
        ("naive", 3),
    ]


def test_rolling_origins_step_by_observation_and_skip_incomplete_fold(spark):
    profiles_df = make_profiles(
        spark, (1, {0: 1, 5: 2, 23: 3}), (4, {0: 4, 1: 5, 2: 6, 3: 7})
    )
    models = [forecasting.naive(), forecasting.seasonal_naive(2)]
    actual = collect_sorted_rows(
        evaluation.rolling_origin_forecasts(profiles_df, PANEL, models, 2),
        "y",
        "naive",
        "seasonal_naive",
    )
    assert actual == [(3, 2, 1), (4, 2, 2), (5, 4, 3), (6, 4, 4)]


def test_spike_and_dropout_thresholds_are_exclusive(spark):
    baseline_hours = dict.fromkeys(range(5), 8) | {5: 0}
    days = [
        (8, {0: 16, 1: 16.5, 2: 2, 3: 1.5, 5: 9}),
        *((day, baseline_hours) for day in (1, 2, 3, 4, 15)),
        (16, {0: 99}),
    ]
    validated_df = audits.validate_hours(
        make_profiles(spark, *days), PANEL, 2, 0.25
    ).filter("day(ds) = 8 AND hour(ds) < 6")
    assert collect_column(validated_df, "status") == [
        "ok",
        "spike",
        "ok",
        "dropout",
        "missing",
        "unchecked",
    ]


def test_as_of_lookup_uses_only_records_received_by_midnight(spark):
    revisions = [
        (at(1, 5), 1.0, at(2)),
        (at(1, 5), 2.0, at(2, 1)),
        (at(2, 5), 3.0, at(9)),
        (at(3, 5), 4.0, at(3, 6)),
    ]
    feed_df = make_df(
        spark,
        [("a", *row) for row in revisions],
        f"{PANEL_SCHEMA}, received_at TIMESTAMP_NTZ",
    )
    assert collect_sorted_rows(
        previous_day_as_of(feed_df, PANEL), "y", "live", "live_time", "hindsight"
    ) == [
        (2, None, None, None),
        (3, 1, at(1, 5), 2),
        (4, 2, at(1, 5), 3),
    ]


def test_describe_columns_supports_string_only_schema(spark):
    summary_df = summary.describe_columns(
        make_df(spark, [("é",), ("",), ("Z",), (None,)], "`odd.name` STRING")
    )
    assert summary_df.collect() == [("odd.name", "text", 3, 1, *[None] * 7, "", "é")]


def test_long_time_grid_is_distributed_across_partitions(spark):
    start = dt.datetime(2000, 1, 1)
    end = dt.datetime(2200, 1, 1)
    grid_df = time_grid(
        make_df(spark, [(start,), (end,)], "ds TIMESTAMP_NTZ"), Panel(keys=()), HOURLY
    )
    partition_sizes = collect_column(
        grid_df.select(spark_partition_id().alias("task")).groupBy("task").count(),
        "count",
        "task",
    )
    assert (
        sum(partition_sizes) == (end - start) // HOUR + 1
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_matches_regular_join(spark, how):
    left_df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 50, 7)) AS key"
    )
    right_df = make_df(
        spark,
        [(0, "a", 1000), (0, "b", 1000), (1, "c", 40)],
        "key BIGINT, label STRING, weight BIGINT",
    )
    actual = runtime.join_skewed(left_df, right_df, ["key"], "weight", how)
    expected = left_df.join(right_df, "key", how)
    assert collect_sorted_rows(actual, *actual.columns) == collect_sorted_rows(
        expected, "key", "id", "label"
    )
