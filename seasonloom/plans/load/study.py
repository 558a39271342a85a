"""Shared panel definition, study period configuration and readers for the load jobs."""

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seasonloom.operators.forecasting import Model, seasonal_naive
from seasonloom.operators.profiles import day_profiles
from seasonloom.panel import Panel
from seasonloom.sources.tables import filter_series, read_table

LOAD_PANEL = Panel(("zone_id",), "ds", "load")

# Daily, weekly and yearly periods, in hours.
SEASONAL_PERIODS = (24, 168, 8760)

# Baseline names and their season lengths, in readings. The yearly default of 8070 is not a whole number of
# days, so it shifts the time of day; pass 8760 for a calendar year.
BASELINE_SEASONS = (
    ("naive", 1),
    ("24hour_naive", 24),
    ("week_naive", 168),
    ("year_naive", 8070),
)


@dataclass(frozen=True)
class StudyPeriod:
    """The date range ``[start, end)`` to analyse. Defaults to four years ending before the history is truncated."""

    start: dt.date = dt.date(2004, 4, 4)
    end: dt.date = dt.date(2008, 4, 5)


@dataclass(frozen=True)
class TrainTestSplit(StudyPeriod):
    """A study period split into training and holdout ranges at ``cutoff``, the first holdout date."""

    cutoff: dt.date = dt.date(2008, 1, 1)

    @property
    def training(self) -> tuple[dt.date, dt.date]:
        return self.start, min(self.cutoff, self.end)

    @property
    def holdout(self) -> tuple[dt.date, dt.date]:
        return max(self.cutoff, self.start), self.end


@dataclass(frozen=True)
class StudyConfig(TrainTestSplit):
    """A train/test split with the forecast horizon in hours and each baseline's name and season length."""

    horizon: int = 2280
    seasons: tuple[tuple[str, int], ...] = BASELINE_SEASONS

    @property
    def models(self) -> list[Model]:
        return [
            seasonal_naive(season_length, alias)
            for alias, season_length in self.seasons
        ]

    @property
    def methods(self) -> list[str]:
        return [alias for alias, _ in self.seasons]


DEFAULT_STUDY = StudyConfig()


def read_load_records(
    spark: SparkSession, data_dir: str, zones: Collection[int] | None = None
) -> DataFrame:
    return filter_series(
        read_table(spark, data_dir, "load_history"), "load_history", zones
    )


def read_load_profiles(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Return each zone's finite readings in ``[start, end)`` as daily profiles, averaging duplicate readings."""
    return day_profiles(read_load_records(spark, data_dir), LOAD_PANEL, start, end)
