"""Deduplication and point-in-time lookup of revised readings.

The latest revision is the maximum under a total order, so the result does not depend on how
revisions are batched, the order in which batches arrive or how often they are replayed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    expr,
    greatest,
    posexplode,
    struct,
    when,
)

from seasonloom.functions.calendar import start_of_day
from seasonloom.functions.numbers import is_finite
from seasonloom.panel import Panel


def latest_revisions(
    df: DataFrame, panel: Panel, arrival_col: str = "received_at"
) -> DataFrame:
    """Return the most recently received finite value per series and timestamp, taking the largest on ties.

    Rows with a null arrival time have the lowest priority.
    """
    latest_df = (
        df.filter(is_finite(panel.value))
        .groupBy(*panel.keys, panel.time)
        .agg(F.max(struct(arrival_col, panel.value)).alias("winner"))
    )
    return latest_df.select(
        *panel.keys, panel.time, f"winner.{panel.value}", f"winner.{arrival_col}"
    )


def previous_day_as_of(
    df: DataFrame, panel: Panel, arrival_col: str = "received_at"
) -> DataFrame:
    """Pair each ``latest_revisions`` reading with the latest value for the same time of day on an earlier date.

    ``hindsight`` considers all revisions. ``live``, with timestamp ``live_time``, is the point-in-time value: it
    considers only revisions received by midnight at the start of the row's date.

    Each revision emits two events: one on its reading date, and one on the first later date by whose start it
    had arrived. A running maximum over dates then avoids joining every reading to all earlier revisions.
    """
    time = col(panel.time)
    date = col(panel.time).cast("date")
    available_after = greatest(
        date, (col(arrival_col) - expr("INTERVAL 1 MICROSECOND")).cast("date")
    )
    events = df.filter(is_finite(panel.value)).select(
        *panel.keys,
        (time - start_of_day(time)).alias("clock"),
        struct(panel.time, arrival_col, panel.value).alias("delivery"),
        posexplode(array(date, date_add(available_after, 1))).alias("event", "date"),
    )
    latest_for_date, latest_available = (
        F.max(when(col("event") == event_type, col("delivery")))
        for event_type in (0, 1)
    )
    daily_revisions = events.groupBy(*panel.keys, "clock", "date").agg(
        latest_for_date.alias("own"), latest_available.alias("known")
    )
    date_window = Window.partitionBy(*panel.keys, "clock").orderBy("date")
    running_max_cols = {
        "known": F.max("known").over(
            date_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "earlier": F.max("own").over(
            date_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    return (
        daily_revisions.withColumns(running_max_cols)
        .filter("own IS NOT NULL")
        .select(
            *panel.keys,
            *(col("own")[name].alias(name) for name in (panel.time, panel.value)),
            col("known")[panel.value].alias("live"),
            col("known")[panel.time].alias("live_time"),
            col("earlier")[panel.value].alias("hindsight"),
        )
    )
