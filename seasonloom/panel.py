"""Column roles for panel data: a table that holds many time series."""

from dataclasses import dataclass

from pyspark.sql import Window, WindowSpec


@dataclass(frozen=True)
class Panel:
    """The names of a panel's series key, wall-clock time and value columns.

    Keys may have any orderable type, are compared exactly and must not be null. Operators that process
    a series in time order expect one row per key and time, which ``operators.series.average_repeats``
    provides. That deduplication also limits skew: however often a source resends its rows, a series
    has at most one row per timestamp.
    """

    keys: tuple[str, ...] = ("unique_id",)
    time: str = "ds"
    value: str = "y"

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.keys, self.time, self.value)

    @property
    def whole(self) -> WindowSpec:
        """An unordered window partitioned by the series keys."""
        return Window.partitionBy(*self.keys)

    @property
    def ordered(self) -> WindowSpec:
        """A window partitioned by the series keys and ordered by ascending time."""
        return self.whole.orderBy(self.time)
