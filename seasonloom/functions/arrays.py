"""Null-skipping reductions over short arrays of doubles, such as a day's 24 hourly values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    coalesce,
    collect_list,
    lit,
    named_struct,
    reverse,
    size,
    sort_array,
    when,
)

from seasonloom.functions.columns import as_column


def has_no_missing_values(values: Column | str) -> Column:
    """Check that the array has no NaNs or nulls.

    ``array_contains`` returns null if there is no match and the array contains a null. It supports
    codegen while higher-order functions are interpreted, so checking it first gives complete arrays
    (the common case) a fast path.
    """
    return array_contains(values, math.nan).eqNullSafe(False)


def array_drop_nulls(values: Column | str) -> Column:
    return when(has_no_missing_values(values), as_column(values)).otherwise(
        array_compact(values)
    )


def array_count(values: Column | str) -> Column:
    return size(array_drop_nulls(values))


def array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: coalesce(acc + x, acc))


def array_tail(values: Column | str, count: int) -> Column:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return reverse(F.slice(reverse(values), 1, count))


def collect_in_order(
    value: Column | str, order_by: Column | str, where: Column | None = None
) -> Column:
    """Aggregate a group's values into an array sorted by ``order_by``, optionally filtered by ``where``.

    The array is held in memory, so the caller must ensure its length is bounded.
    """
    pair = named_struct(lit("order"), order_by, lit("value"), value)
    return sort_array(
        collect_list(pair if where is None else when(where, pair))
    ).getField("value")
