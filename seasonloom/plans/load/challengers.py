"""Challenger load forecasts (MSTL and quantile), scored on the same holdout as the naive baselines."""

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from seasonloom.functions.metrics import mae
from seasonloom.operators import calibration
from seasonloom.operators.decomposition import fit_mstl
from seasonloom.operators.evaluation import predict_with_actuals
from seasonloom.operators.forecasting import seasonal_naive
from seasonloom.operators.gaps import pack_filled_hours
from seasonloom.operators.profiles import day_profiles
from seasonloom.operators.stl import Stl
from seasonloom.panel import Panel
from seasonloom.plans.load.study import (
    SEASONAL_PERIODS,
    LOAD_PANEL,
    DEFAULT_STUDY,
    TrainTestSplit,
    read_load_records,
)
from seasonloom.runtime import materialize, repartition_by_key
from seasonloom.sources.store import TableStore
from seasonloom.sources.tables import read_table

WEEK = 168


@dataclass(frozen=True)
class MstlConfig:
    """MSTL periods in hours and their smoothing spans. Trend and low-pass spans are derived unless specified."""

    periods: tuple[int, ...] = SEASONAL_PERIODS
    seasonal_spans: tuple[int, ...] = (11, 15, 19)
    trend_spans: tuple[int, ...] = ()
    low_pass_spans: tuple[int, ...] = ()

    @property
    def settings(self) -> list[Stl]:
        if len(self.seasonal_spans) < len(self.periods):
            raise ValueError("Each period needs a seasonal span")
        spans = itertools.zip_longest(
            self.seasonal_spans, self.trend_spans, self.low_pass_spans
        )
        return [
            Stl(period, *period_spans)
            for period, period_spans in zip(self.periods, spans)
        ]


LOAD_SEASONS = MstlConfig()


def load_mstl_backtest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    split: TrainTestSplit = DEFAULT_STUDY,
    horizon: int = DEFAULT_STUDY.horizon,
    seasons: MstlConfig = LOAD_SEASONS,
    zones: tuple[int, ...] | None = None,
) -> DataFrame:
    """Compare an MSTL forecast with a weekly seasonal naive baseline on each zone's holdout.

    Only the training readings are interpolated and decomposed. The forecast carries the last trend value forward
    and repeats the last cycle of each seasonal component. It is written to ``mstl_forecasts``, one row per hour
    with ``baseline`` and the actual ``load``. Returns ``mae`` and ``baseline_mae`` for zones with more than two
    weeks of training hours and at least one actual to score.
    """
    records = read_load_records(spark, data_dir, zones)
    train_df, test_df = (
        day_profiles(records, LOAD_PANEL, *date_range)
        for date_range in (split.training, split.holdout)
    )
    history = pack_filled_hours(
        repartition_by_key(train_df, "zone_id"), LOAD_PANEL
    ).filter(col("n") > 2 * WEEK)
    state, model = fit_mstl(history, LOAD_PANEL, seasons.settings, "forecast")
    forecasts = predict_with_actuals(
        state, test_df, LOAD_PANEL, [model, seasonal_naive(WEEK, "baseline")], horizon
    )
    with_actuals = (
        TableStore(spark, store_dir)
        .replace("mstl_forecasts", forecasts)
        .filter("load IS NOT NULL")
    )
    return with_actuals.groupBy("zone_id").agg(
        count("*").alias("scored_hours"),
        mae(col("load"), col("forecast")).alias("mae"),
        mae(col("load"), col("baseline")).alias("baseline_mae"),
    )


def load_quantile_backtest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    split: TrainTestSplit = DEFAULT_STUDY,
    season: int = WEEK,
    percents: tuple[int, ...] = (10, 50, 90),
    table: str = "load_history",
    id_column: str = "zone_id",
    target_column: str = "load",
) -> DataFrame:
    """Backtest quantile forecasts built from the training errors of each zone's previous-week baseline.

    Per zone and ``percent``, ``shift`` is that quantile of the training errors. The forecast, the reading ``season``
    hours earlier plus the shift, is written to ``quantile_forecasts`` with the actual. ``score`` is twice the pinball
    loss on the holdout, and a calibrated forecast's ``coverage`` is close to its quantile; both are null without scored
    hours. ``table`` may also name a long table with a time column ``ds`` and the given ID and target columns.
    """
    store = TableStore(spark, store_dir)
    panel = Panel((id_column,), "ds", target_column)
    profiles = day_profiles(
        read_table(spark, data_dir, table), panel, split.start, split.end
    )
    days = materialize(calibration.with_lagged_hours(profiles, panel, season))
    is_training = col("date") < split.cutoff
    shifts = store.replace(
        "quantile_shifts",
        calibration.error_quantiles(days.filter(is_training), panel, percents),
    )
    forecasts = store.replace(
        "quantile_forecasts",
        calibration.shifted_forecasts(days.filter(~is_training), shifts, panel),
    )
    scores = shifts.join(
        calibration.calibration_scores(forecasts, panel), [id_column, "percent"], "left"
    )
    output_cols = (
        id_column,
        "percent",
        "n_train",
        "scored_hours",
        "shift",
        "score",
        "coverage",
    )
    return scores.fillna(0, ["scored_hours"]).select(*output_cols)
