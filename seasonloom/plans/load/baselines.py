"""Naive load forecasts and their error metrics, used as benchmarks for other models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, size

from seasonloom.functions.calendar import HOURLY
from seasonloom.functions.metrics import POINT_METRICS, mae, pair_count, rmse
from seasonloom.operators.evaluation import (
    join_actuals,
    predict_with_actuals,
    rank_methods,
    rolling_origin_forecasts,
    scores_by_method,
)
from seasonloom.operators.forecasting import (
    fit_profiles,
    fit_tails,
    predict,
    seasonal_naive,
    seasonal_naive_intervals,
)
from seasonloom.operators.gaps import interpolate_hours
from seasonloom.operators.profiles import (
    day_profiles,
    invalid_date_records,
    latest_days,
    to_panel,
)
from seasonloom.plans.load.ingest import ensure_raw_table, unpivot_load
from seasonloom.plans.load.study import (
    SEASONAL_PERIODS,
    LOAD_PANEL,
    DEFAULT_STUDY,
    TrainTestSplit,
    StudyConfig,
    read_load_profiles,
    read_load_records,
)
from seasonloom.runtime import small_tasks
from seasonloom.sources.store import TableStore

SCORES = {"scored_hours": pair_count, **POINT_METRICS}


def compute_holdout_forecasts(
    load: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Compute each zone's baseline forecasts from its training data, with the held-out actual ``y``.

    ``load`` is either the wide daily records or the long hourly table.
    """
    train_df = day_profiles(load, LOAD_PANEL, *study.training)
    test_df = day_profiles(load, LOAD_PANEL, *study.holdout)
    forecasts = predict_with_actuals(
        fit_tails(train_df, LOAD_PANEL, study.models),
        test_df,
        LOAD_PANEL,
        study.models,
        study.horizon,
    )
    return forecasts.drop("step").withColumnRenamed("load", "y")


def backtest_baselines(
    load: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Compute MAE, MAPE and RMSE per zone and baseline from wide daily records or the long hourly table."""
    return scores_by_method(
        compute_holdout_forecasts(load, study).filter("y IS NOT NULL"),
        ["zone_id"],
        study.methods,
        SCORES,
    )


def baseline_forecasts(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Return each zone's baseline forecasts over the horizon, with the held-out actuals where available.

    One row per zone (``unique_id``) and hour after its last training reading, with a column per
    baseline and the actual ``y``. Season lengths are measured in readings, so gaps shift the alignment;
    a season longer than the history yields nulls.
    """
    column_renames = {"zone_id": "unique_id", "24hour_naive": "naive_24hour"}
    return compute_holdout_forecasts(
        read_load_records(spark, data_dir), study
    ).withColumnsRenamed(column_renames)


def baseline_backtest(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Score each naive baseline on each zone's holdout.

    One row per zone (``unique_id``) and ``method``, with ``mae``, ``mape`` (a fraction) and ``rmse``
    over the ``scored_hours`` that have both a forecast and an actual. ``stored_baseline_backtest`` does
    the same from the stored long table.
    """
    return backtest_baselines(
        read_load_records(spark, data_dir), study
    ).withColumnRenamed("zone_id", "unique_id")


def baseline_ranking(
    spark: SparkSession,
    data_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    metric: str = "mae",
) -> DataFrame:
    """Return each baseline's win count and mean rank across zones, to help select a benchmark.

    ``metric`` is ``mae``, ``mape`` or ``rmse``. A baseline is excluded from zones whose history is shorter
    than its season; ``n_series`` counts the zones in which it was ranked.
    """
    return rank_methods(
        backtest_baselines(read_load_records(spark, data_dir), study),
        LOAD_PANEL.keys,
        metric,
    )


def stored_baseline_backtest(
    spark: SparkSession, store_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Compute ``baseline_backtest`` from the stored ``load_long`` table, reading only the study's year partitions."""
    years = [str(year) for year in range(study.start.year, study.end.year + 1)]
    hourly_df = TableStore(spark, store_dir).read("load_long", years)
    return backtest_baselines(hourly_df, study).withColumnRenamed(
        "zone_id", "unique_id"
    )


def csv_to_scores(
    spark: SparkSession,
    csv_dir: str,
    store_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
    multiline: bool | None = None,
) -> DataFrame:
    """Run a resumable pipeline from CSV files to baseline scores pooled over all zones.

    The stages are persisted as the tables ``load``, ``load_rejects``, ``load_long``, ``forecasts`` and
    ``zone_scores``. The first is reused if it exists, so new files need a new store. Later stages are
    reused only if they completed with the same input and settings.
    """
    store = TableStore(spark, store_dir)

    def get_version_stamp(table: str) -> str:
        return f"{table} version {store.version(table)}"

    records = ensure_raw_table(store, "load_history", csv_dir, multiline)
    store.ensure(
        "load_rejects",
        lambda: invalid_date_records(records),
        stamp=get_version_stamp("load"),
    )
    hourly_df = store.ensure(
        "load_long",
        lambda: unpivot_load(records),
        F.year("ds"),
        stamp=get_version_stamp("load"),
    )
    stamp = f"{get_version_stamp('load_long')}, {study}"
    # Keep tasks small: the scan stage aggregates hours into days and holds running sums for every day it reads.
    with small_tasks(records):
        forecasts = store.ensure(
            "forecasts",
            lambda: compute_holdout_forecasts(hourly_df, study),
            stamp=stamp,
        )
    with_actuals = forecasts.filter("y IS NOT NULL")
    zone_scores = store.ensure(
        "zone_scores",
        lambda: scores_by_method(with_actuals, LOAD_PANEL.keys, study.methods, SCORES),
        stamp=get_version_stamp("forecasts"),
    )
    zone_counts = (
        zone_scores.filter("scored_hours > 0")
        .groupBy("method")
        .agg(count("*").alias("zones"))
    )
    pooled_scores = scores_by_method(with_actuals, [], study.methods, SCORES).join(
        zone_counts, "method", "left"
    )
    return pooled_scores.fillna(0, ["zones"]).select("method", "zones", *SCORES)


def gap_filled_backtest(
    spark: SparkSession,
    data_dir: str,
    split: TrainTestSplit = DEFAULT_STUDY,
    season_lengths: tuple[int, ...] = SEASONAL_PERIODS,
) -> DataFrame:
    """Score seasonal baselines after filling training gaps, so seasons stay aligned with wall-clock time.

    Gaps are interpolated and the last reading is forward-filled to the cutoff. Returns one row per zone and
    ``season_length`` with enough history; the actuals are never filled.
    """
    cutoff, end = split.holdout
    recent_days = latest_days(
        read_load_profiles(spark, data_dir, *split.training),
        LOAD_PANEL,
        max(season_lengths),
    )
    filled_days = day_profiles(
        interpolate_hours(recent_days, LOAD_PANEL, until=cutoff), LOAD_PANEL
    )
    models = [seasonal_naive(season, alias=str(season)) for season in season_lengths]
    state = fit_tails(filled_days, LOAD_PANEL, models).withColumn("n", size("tail"))
    forecasts = predict(
        state, LOAD_PANEL, models, 24 * (end - cutoff).days, HOURLY, keep=["n"]
    )
    with_actuals = join_actuals(
        forecasts,
        to_panel(read_load_profiles(spark, data_dir, cutoff, end), LOAD_PANEL),
        LOAD_PANEL,
    )
    return (
        scores_by_method(
            with_actuals,
            ["zone_id", "n"],
            [model.alias for model in models],
            SCORES,
            "load",
        )
        .withColumn("season_length", col("method").cast("int"))
        .filter("n >= season_length")
        .select("zone_id", "season_length", *SCORES)
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baselines' week-ahead errors by lead day, using weekly rolling origins in each zone.

    A single holdout can be unrepresentative, so each block of 168 readings is forecast from the previous
    block and the errors are pooled over all ``n_origins``.
    """
    hours_per_week = 168
    models = [model for model in DEFAULT_STUDY.models if model.memory <= hours_per_week]
    forecasts = rolling_origin_forecasts(
        read_load_profiles(spark, data_dir), LOAD_PANEL, models, hours_per_week
    )
    with_lead_day = forecasts.withColumn("lead_day", ceil(col("step") / 24).cast("int"))
    metrics = {"hours": pair_count, "mae": mae, "rmse": rmse}
    scores = scores_by_method(
        with_lead_day,
        ["zone_id", "lead_day"],
        [model.alias for model in models],
        metrics,
        "load",
    )
    return scores.selectExpr(
        "zone_id", "method", "lead_day", "hours DIV 24 AS n_origins", "mae", "rmse"
    )


def naive_prediction_intervals(
    spark: SparkSession, data_dir: str, season: int = 24, horizon: int = 168
) -> DataFrame:
    """Forecast each zone's next week by repeating its last day, with 80 and 95 percent prediction intervals.

    ``sigma`` starts at the root mean square of the zone's day-over-day differences and grows with the
    square root of the number of days ahead.
    """
    state = fit_profiles(
        read_load_profiles(spark, data_dir),
        LOAD_PANEL,
        [seasonal_naive(season)],
        residual_lag=season,
    )
    return seasonal_naive_intervals(state, LOAD_PANEL, season, horizon, HOURLY)
