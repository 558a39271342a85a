"""Test series reshaping, gap filling and smoothing on inputs small enough to verify by hand."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from seasonloom import Panel
from seasonloom.functions.calendar import MONTHLY, Frequency
from seasonloom.operators import series
from seasonloom.operators.audits import null_counts
from seasonloom.operators.gaps import interpolate
from seasonloom.operators.grid import regularize, time_grid
from seasonloom.operators.peaks import monthly_peaks
from seasonloom.operators.profiles import day_profiles, to_panel
from seasonloom.operators.rolling import centered_moving_average, rolling_month_mean
from seasonloom.plans.load.study import LOAD_PANEL
from seasonloom.sources.tables import SCHEMAS
from tests.helpers import PANEL_SCHEMA, collect_column, make_df, make_panel


def test_daily_record_unpivots_to_wall_clock_hours(spark):
    wide_df = make_df(
        spark,
        [(1, 2004, 4, 4, "1,000", "1", "2", None, *map(str, range(4, 24)))],
        SCHEMAS["load_history"],
    )
    profiles_df = day_profiles(wide_df, LOAD_PANEL)
    expected = [
        (1, dt.datetime(2004, 4, 4, hour), load)
        for hour, load in enumerate([1000, 1, 2, None, *range(4, 24)])
    ]
    assert (
        to_panel(profiles_df, LOAD_PANEL, keep_nulls=True).orderBy("ds").collect()
        == expected
    )
    assert (
        to_panel(profiles_df, LOAD_PANEL).orderBy("ds").collect()
        == expected[:3] + expected[4:]
    )


def test_distinguishes_null_from_nan(spark):
    df = make_panel(spark, {"a": [1, math.nan, None, math.inf]})
    assert [time.day for time in collect_column(series.drop_nulls(df), "ds")] == [
        1,
        2,
        4,
    ]
    assert [
        time.day for time in collect_column(series.missing_rows(df, Panel()), "ds")
    ] == [2, 3]
    assert null_counts(df).where("column_name = 'y'").collect() == [("y", 1, 1, 0, 2)]
    with pytest.raises(SparkRuntimeException, match="Null in one of the columns"):
        series.require_no_nulls(df).collect()


def test_averaging_identical_duplicates_preserves_exact_value(spark):
    duplicates_df = make_panel(
        spark, {"a": [0.1, 0.1, 0.1, math.nan]}, step=dt.timedelta(0)
    )
    assert collect_column(series.average_repeats(duplicates_df, Panel()), "y") == [0.1]


def test_cutoff_is_included_in_test_set(spark):
    df = make_panel(spark, {"a": [1, 2, 3, 4]}, start=dt.datetime(2019, 12, 30))
    assert [
        collect_column(split_df, "y")
        for split_df in series.train_test_split(df, Panel(), "2020")
    ] == [[1, 2], [3, 4]]


def test_head_and_tail_can_skip_rows(spark):
    result_df = series.head_and_tail(
        make_panel(spark, {"a": range(1, 8)}), Panel(), count=2, skip=1
    )
    assert sorted(result_df.select("side", "y").collect()) == [
        ("head", 2),
        ("head", 3),
        ("tail", 5),
        ("tail", 6),
    ]


@pytest.mark.parametrize(
    ("width", "expected"),
    [(5, [None, None, 80.4, None, None]), (4, [None, None, 73, 69.75, None])],
)
def test_centered_moving_average(spark, width, expected):
    smoothed_df = centered_moving_average(
        make_panel(spark, {"a": [123, 39, 78, 52, 110]}), Panel(), width
    )
    assert collect_column(smoothed_df, "moving_average") == expected


def test_interpolation_stays_within_each_series(spark):
    df = make_panel(
        spark, {"a": [None, 1, None, None, 7, None], "b": [None, 80, 100], "c": [None]}
    )
    assert collect_column(interpolate(df, Panel()), "y") == [
        None,
        1,
        3,
        5,
        7,
        7,
        None,
        80,
        100,
        None,
    ]


def test_time_grid_includes_both_endpoints(spark):
    grid_df = time_grid(make_panel(spark, {"a": [1, 2]}), Panel(), Frequency("hour", 8))
    assert collect_column(grid_df, "ds") == list(
        pd.date_range("2020-01-01", "2020-01-02", freq="8h")
    )


def test_regularize_pads_gap_before_outlier_date_with_nulls(spark):
    times = [dt.datetime(2020, 1, 5), dt.datetime(2020, 1, 9), dt.datetime(3020, 1, 1)]
    rows = [("a", time, y) for time, y in zip(times, [1.0, 2.0, 7.0])]
    assert collect_column(
        regularize(make_df(spark, rows, PANEL_SCHEMA), Panel(), MONTHLY), "y"
    ) == [1.5, *[None] * 11_999, 7]


@pytest.mark.parametrize("spike", [0, 1e20])
def test_rolling_month_mean_clamps_window_start_to_month_end(spark, spike):
    times = pd.date_range("2004-01-15", periods=2400, freq="h").delete(range(900, 1068))
    values = pd.Series(37.0 * np.arange(len(times)) % 101, times)
    values["2004-01-20 12:00"] += spike
    df = make_df(
        spark,
        [("a", time.to_pydatetime(), y) for time, y in values.items()],
        PANEL_SCHEMA,
    )
    expected = [
        values[(times > time - pd.DateOffset(months=1)) & (times <= time)].mean()
        for time in times
    ]
    assert collect_column(
        rolling_month_mean(day_profiles(df, Panel()), Panel()), "rolling_mean"
    ) == pytest.approx(expected)


@pytest.mark.parametrize(("closed", "expected"), [("both", [9, 9]), ("left", [5, 9])])
def test_monthly_peaks_respect_closed_interval_boundaries(spark, closed, expected):
    df = make_panel(
        spark, {"a": [5, 9, 7]}, dt.datetime(2004, 4, 30, 23), dt.timedelta(hours=1)
    )
    assert (
        collect_column(monthly_peaks(df, Panel(), closed), "peak", "month_start")
        == expected
    )
