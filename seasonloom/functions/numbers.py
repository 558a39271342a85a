"""Numeric parsing and handling of missing and non-finite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    expr,
    greatest,
    isnan,
    isnull,
    least,
    lit,
    replace,
    transform,
    when,
)

from seasonloom.functions.columns import as_column, quoted

# Spark's own cast is more lenient: it also parses "12d", "1f" and "0x1p3" as numbers.
NUMBER_PATTERN = (
    r"(?i)\A *([+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)|nan) *\z"
)

# Relative tolerance for floating-point error introduced by averaging and differencing.
ROUNDING_ERROR = 8 * math.ulp(1.0)

# Matches semicolon-separated values of only digits and commas. Up to 18 digits always fit in a BIGINT.
_INTEGER_ROW_PATTERN = r"\A(?:[,0-9]{1,18}+(?:;|\z))*+\z"


def parse_number(text: Column | str) -> Column:
    """Parse a decimal, NaN or infinity, ignoring commas and surrounding spaces; invalid input yields null."""
    cleaned = replace(text, lit(","), lit(""))
    return when(cleaned.rlike(NUMBER_PATTERN), cleaned.try_cast("double"))


def parse_numbers(*column_names: str) -> Column:
    """Apply ``parse_number`` to several string columns and return the results as an array.

    Almost every row contains only digits and commas. A single regex check per row lets those rows
    skip per-column matching and use the integer cast, which is several times faster.
    """
    quoted_names = [quoted(name) for name in column_names]
    columns_sql = ", ".join(quoted_names)
    integer_casts_sql = ", ".join(
        f"double(try_cast(replace({name}, ',', '') AS BIGINT))" for name in quoted_names
    )
    is_integer_row = expr(f"concat_ws(';', {columns_sql})").rlike(_INTEGER_ROW_PATTERN)
    fallback = transform(expr(f"array({columns_sql})"), parse_number)
    return when(is_integer_row, expr(f"array({integer_casts_sql})")).otherwise(fallback)


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def is_missing(value: Column | str) -> Column:
    """Return true for null and NaN. Infinities count as invalid rather than missing."""
    return isnull(value) | isnan(value)


def exact_mean(value: Column | str) -> Column:
    """Compute the group mean, without rounding error if all values are equal, so a constant series stays constant."""
    return when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return when(value.isNotNull(), greatest(lit(low), least(lit(high), value)))
