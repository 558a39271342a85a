"""Wall-clock calendar arithmetic.

Timestamps are ``TIMESTAMP_NTZ`` and every day has 24 hours. ``date_trunc`` and ``date_format`` are
deliberately avoided: they convert through the session time zone, which shifts timestamps that
fall in a daylight saving time gap.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    date_diff,
    dayname,
    element_at,
    expr,
    extract,
    format_string,
    get,
    hour,
    lit,
    lpad,
    minute,
    monthname,
    quarter,
    raise_error,
    second,
    substring,
    trim,
    trunc,
    try_make_timestamp_ntz,
    unix_date,
    weekday,
    when,
)

from seasonloom.functions.columns import as_column

MONTH_NAMES = "January February March April May June July August September October November December".split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}(-[0-9]{2}){0,2}\z"
_TIME_PATTERN = r"\A(?!0000)[0-9]{4}((-[0-9]{2}){0,2}|(-[0-9]{2}){2}[ T][0-9:.]+)\z"


def start_of_day(date: Column | str) -> Column:
    return as_column(date).cast("date").cast("timestamp_ntz")


def add_hours(time: Column | str, hours: Column | str) -> Column:
    return as_column(time) + as_column(hours) * expr("INTERVAL 1 HOUR")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of wall-clock hours from ``start`` to ``end``. Both must be aligned to the hour."""
    days = date_diff(as_column(end).cast("date"), as_column(start).cast("date"))
    return days.cast("long") * 24 + hour(end) - hour(start)


def clock_seconds(time: Column | str) -> Column:
    """Return wall-clock seconds since 1970-01-01 00:00, including fractional seconds."""
    time = as_column(time).cast("timestamp_ntz")
    minutes = (
        unix_date(time.cast("date")).cast("long") * 24 + hour(time)
    ) * 60 + minute(time)
    return minutes * 60 + extract(lit("SECOND"), time).cast("double")


def month_start(time: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(as_column(time).cast("date"), "month")


def is_weekend(time: Column | str) -> Column:
    return weekday(time) >= 5


def calendar_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Build a date from its parts. Return null if it is invalid or outside years 1 to 9999."""
    parts = [as_column(part).try_cast("int") for part in (year, month, day)]
    zero = lit(0)
    return when(
        parts[0].between(1, 9999),
        try_make_timestamp_ntz(*parts, zero, zero, zero).cast("date"),
    )


def _parse_timestamp_if_matches(text: Column | str, pattern: str) -> Column:
    trimmed = trim(text)
    return when(trimmed.rlike(pattern), trimmed.try_cast("timestamp_ntz"))


def parse_date(text: Column | str) -> Column:
    """Parse ``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD`` to the period's start timestamp; invalid input yields null."""
    return _parse_timestamp_if_matches(text, _DATE_PATTERN)


def parse_time(text: Column | str) -> Column:
    """Like ``parse_date``, but a full date may be followed by a time of day."""
    return _parse_timestamp_if_matches(text, _TIME_PATTERN)


def parse_hour_label(label: Column | str) -> Column:
    """Map labels ``h1`` to ``h24`` to hours 0 to 23. Any other label raises an error."""
    label = as_column(label)
    return when(
        label.rlike(r"\Ah([1-9]|1[0-9]|2[0-4])\z"),
        substring(label, 2, 2).cast("int") - 1,
    ).otherwise(raise_error(format_string("Not an hour label: %s", label)))


def quarter_label(time: Column | str) -> Column:
    """Format the quarter as ``Q1`` to ``Q4``."""
    return concat(lit("Q"), quarter(time).cast("string"))


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")


_STRFTIME_DIRECTIVES = {
    "%Y": lambda time: _zero_pad(F.year(time), 4),
    "%m": lambda time: _zero_pad(F.month(time), 2),
    "%d": lambda time: _zero_pad(F.day(time), 2),
    "%-d": lambda time: F.day(time).cast("string"),
    "%H": lambda time: _zero_pad(hour(time), 2),
    "%M": lambda time: _zero_pad(minute(time), 2),
    "%S": lambda time: _zero_pad(second(time), 2),
    "%b": monthname,
    "%B": lambda time: element_at(lit(MONTH_NAMES), F.month(time)),
    "%a": dayname,
    "%A": lambda time: get(lit(DAY_NAMES), weekday(time)),
    "%%": lambda time: lit("%"),
}


def format_time(time: Column | str, pattern: str) -> Column:
    """Format a timestamp in English using a ``strftime`` pattern, independent of time zone and locale."""
    tokens = re.findall(r"%-?.?|[^%]+", pattern)
    unsupported = [
        token
        for token in tokens
        if token.startswith("%") and token not in _STRFTIME_DIRECTIVES
    ]
    if unsupported:
        raise ValueError(
            f"Unsupported directives {unsupported}; choose from {list(_STRFTIME_DIRECTIVES)}"
        )
    return concat(
        *(
            (
                _STRFTIME_DIRECTIVES[token](time)
                if token in _STRFTIME_DIRECTIVES
                else lit(token)
            )
            for token in tokens
        )
    )


_HOURS_PER_UNIT = {"hour": 1, "day": 24, "week": 168}
_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}


@dataclass(frozen=True)
class Frequency:
    """The sampling interval of a time series, such as ``Frequency("hour", 8)``.

    Weeks start on Monday, and multi-hour periods are aligned to midnight.
    """

    unit: str
    count: int = 1

    def __post_init__(self) -> None:
        if self.unit not in _HOURS_PER_UNIT | _MONTHS_PER_UNIT:
            raise ValueError(f"Unknown unit {self.unit!r}")
        if self.count != 1 and not (
            self.unit == "hour" and self.count > 0 and 24 % self.count == 0
        ):
            raise ValueError(
                "Only hours can be multiplied, and the result must divide a day"
            )

    @property
    def name(self) -> str:
        return self.unit if self.count == 1 else f"{self.count}h"

    def floor(self, time: Column | str) -> Column:
        """Truncate ``time`` to the start of its period."""
        if self.unit == "hour":
            return add_hours(start_of_day(time), hour(time) - hour(time) % self.count)
        if self.unit == "day":
            return start_of_day(time)
        return start_of_day(trunc(as_column(time).cast("date"), self.unit))

    def shift(self, time: Column | str, steps: Column | int) -> Column:
        """Shift ``time`` forward by ``steps`` periods. Months, quarters and years truncate to the period start."""
        steps = lit(steps)
        if self.unit in _HOURS_PER_UNIT:
            return add_hours(time, steps * (self.count * _HOURS_PER_UNIT[self.unit]))
        months = (steps * _MONTHS_PER_UNIT[self.unit]).cast("int")
        return start_of_day(add_months(self.floor(time).cast("date"), months))

    def steps_between(self, start: Column | str, end: Column | str) -> Column:
        """Return the number of periods from ``start`` to ``end``, after truncating both to their period start."""
        start, end = self.floor(start), self.floor(end)
        if self.unit in _HOURS_PER_UNIT:
            return F.floor(
                hours_between(start, end) / (self.count * _HOURS_PER_UNIT[self.unit])
            )
        months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
        return F.floor(months / _MONTHS_PER_UNIT[self.unit])


HOURLY = Frequency("hour")
DAILY = Frequency("day")
WEEKLY = Frequency("week")
MONTHLY = Frequency("month")
QUARTERLY = Frequency("quarter")
YEARLY = Frequency("year")
