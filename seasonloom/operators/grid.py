"""Regular time grids that make missing periods explicit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from seasonloom.functions.calendar import Frequency
from seasonloom.operators.series import average_repeats
from seasonloom.panel import Panel
from seasonloom.runtime import repartition_by_key

_RANGE_CHUNK_SIZE = 4096


def explode_range(
    df: DataFrame, count: Column, index_col: str, spread: bool = False
) -> DataFrame:
    """Repeat each row ``count`` times, adding a 0-based index in ``index_col``.

    Indices are generated in chunks, so an outlier date centuries away does not allocate a huge array. With
    ``spread``, the chunks are repartitioned first, which avoids skew when a few rows produce most of the output.
    """
    last_index = col("range_last")
    chunk_start = col("range_chunk")
    chunks = (
        df.withColumn("range_last", count.cast("long") - 1)
        .filter(last_index >= 0)
        .withColumn(
            "range_chunk", explode(sequence(lit(0), last_index, lit(_RANGE_CHUNK_SIZE)))
        )
    )
    if spread:
        chunks = repartition_by_key(chunks, *chunks.columns)
    exploded = chunks.withColumn(
        index_col,
        explode(
            sequence(
                chunk_start, least(chunk_start + _RANGE_CHUNK_SIZE - 1, last_index)
            )
        ),
    )
    return exploded.drop("range_last", "range_chunk")


def time_grid(df: DataFrame, panel: Panel, frequency: Frequency) -> DataFrame:
    """Return the start of every period from each series' first row to its last, inclusive."""
    time_ranges = df.groupBy(*panel.keys).agg(
        frequency.floor(F.min(panel.time)).alias("first"),
        F.max(panel.time).alias("last"),
    )
    steps = explode_range(
        time_ranges, frequency.steps_between("first", "last") + 1, "step", spread=True
    )
    return steps.select(
        *panel.keys, frequency.shift("first", col("step")).alias(panel.time)
    )


def regularize(df: DataFrame, panel: Panel, frequency: Frequency) -> DataFrame:
    """Resample each series to one row per period from its first to its last: the mean of the finite values, or null.

    In the result, a lag in rows equals a lag in time, and missing periods can be filled like any other null.
    """
    points = average_repeats(
        df.withColumn(panel.time, frequency.floor(panel.time)), panel
    )
    steps_to_next = coalesce(frequency.steps_between(panel.time, "next_time"), lit(1))
    steps = explode_range(
        points.withColumn("next_time", lead(panel.time).over(panel.ordered)),
        steps_to_next,
        "step",
    )
    return steps.select(
        *panel.keys,
        frequency.shift(panel.time, col("step")).alias(panel.time),
        when(col("step") == 0, col(panel.value)).alias(panel.value),
    )
