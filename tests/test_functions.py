"""Test column expressions for numbers, dates, labels and keys. The session time zone observes DST."""

import datetime as dt
import math

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import struct

from seasonloom.functions import calendar
from seasonloom.functions.arrays import (
    array_count,
    array_sum,
    array_tail,
    has_no_missing_values,
)
from seasonloom.functions.calendar import Frequency
from seasonloom.functions.keys import split_key
from seasonloom.functions.numbers import parse_number, parse_numbers
from tests.helpers import make_df

# This local time does not exist in New York because of the spring DST transition.
DST_GAP_TIME = dt.datetime(2004, 4, 4, 2, 30)


def evaluate_expression(
    spark, expression, values: list, data_type: str = "STRING"
) -> list:
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    "parse", [parse_number, lambda name: parse_numbers(name)[0]], ids=["cell", "row"]
)
def test_number_parsing_is_strict(spark, parse):
    valid_cases = {
        "16,853": 16853,
        " 7 ": 7,
        "-1.5e3": -1500,
        ".5": 0.5,
        "007": 7,
        "9" * 25: 1e25,
        "-INF": -math.inf,
    }
    invalid_inputs = [
        None,
        "",
        ",",
        "x",
        "12d",
        "1f",
        "0x1p3",
        "1 2",
        "1.2.3",
        "\t7",
        "1_000",
        "٣",
    ]
    nan, *actual = evaluate_expression(
        spark, parse("x"), ["nAn", *valid_cases, *invalid_inputs]
    )
    assert math.isnan(nan)
    assert actual == [*valid_cases.values(), *[None] * len(invalid_inputs)]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("0123456789,", max_size=24) | st.text("019,.+-e ", max_size=6),
        min_size=60,
        max_size=60,
    )
)
def test_number_parsing_matches_python_float(spark, texts):
    def parse_float(text: str) -> float | None:
        try:
            return float(text.replace(",", ""))
        except ValueError:
            return None

    assert evaluate_expression(spark, parse_numbers("x")[0], texts) == [
        parse_float(text) for text in texts
    ]


def test_array_reductions_skip_nulls(spark):
    expression = struct(
        has_no_missing_values("x"), array_count("x"), array_sum("x"), array_tail("x", 2)
    )
    assert evaluate_expression(
        spark, expression, [[1.0, 2.0, 4.0], [None, 2.0], []], "ARRAY<DOUBLE>"
    ) == [
        (True, 3, 7, [2, 4]),
        (False, 1, 2, [None, 2]),
        (True, 0, 0, []),
    ]


def test_partial_dates_parse_to_period_start(spark):
    inputs = [
        "1990",
        " 2020-02 ",
        "2020-02-29",
        "2021-02-29",
        "2020-1",
        "0000",
        "2004-04-04 02:30",
    ]
    expected = [
        dt.datetime(1990, 1, 1),
        dt.datetime(2020, 2, 1),
        dt.datetime(2020, 2, 29),
        None,
        None,
        None,
    ]
    assert evaluate_expression(spark, calendar.parse_date("x"), inputs) == [
        *expected,
        None,
    ]
    assert evaluate_expression(spark, calendar.parse_time("x"), inputs) == [
        *expected,
        DST_GAP_TIME,
    ]


def test_parse_hour_label(spark):
    assert evaluate_expression(
        spark, calendar.parse_hour_label("x"), ["h1", "h10", "h24"]
    ) == [0, 9, 23]
    with pytest.raises(SparkRuntimeException, match="Not an hour label: h25"):
        evaluate_expression(spark, calendar.parse_hour_label("x"), ["h25"])


@pytest.mark.parametrize(
    "pattern", ["%m/%d/%Y", "%Y %b ~ %H:%M", "%A, %B %-d", "%a %S%%"]
)
def test_format_time_matches_strftime(spark, pattern):
    times = [
        DST_GAP_TIME + dt.timedelta(days=30 * index, seconds=3671 * index)
        for index in range(14)
    ]
    actual = evaluate_expression(
        spark, calendar.format_time("x", pattern), times, "TIMESTAMP_NTZ"
    )
    assert actual == [time.strftime(pattern) for time in times]


@pytest.mark.parametrize(
    ("unit", "alias"),
    [
        ("hour", "h"),
        ("day", "D"),
        ("week", "W"),
        ("month", "M"),
        ("quarter", "Q"),
        ("year", "Y"),
    ],
)
def test_periods_match_pandas(spark, unit, alias):
    frequency = Frequency(unit)
    times = [DST_GAP_TIME, dt.datetime(2020, 1, 1), dt.datetime(1967, 12, 31, 23, 59)]
    shifted = frequency.shift(frequency.floor("x"), 3)
    expression = struct(
        frequency.floor("x"), shifted, frequency.steps_between("x", shifted)
    )
    periods = [pd.Period(time, alias) for time in times]
    assert evaluate_expression(spark, expression, times, "TIMESTAMP_NTZ") == [
        (p.start_time, (p + 3).start_time, 3) for p in periods
    ]


def test_rejects_invalid_calendar_arguments():
    for invalid_call in (
        lambda: Frequency("decade"),
        lambda: Frequency("hour", 7),
        lambda: calendar.format_time("x", "%j"),
    ):
        with pytest.raises(ValueError):
            invalid_call()


def test_keys_are_split_by_position(spark):
    key_parts = struct(*split_key("x", ["first", "second", "third"], separator="."))
    assert evaluate_expression(spark, key_parts, ["a.b", "a..c.d", ""]) == [
        ("a", "b", None),
        ("a", "", "c"),
        ("", None, None),
    ]
