"""Test baseline forecasts and error metrics against hand-computed values."""

import datetime as dt

import pytest

from seasonloom import Panel
from seasonloom.functions import metrics
from seasonloom.functions.calendar import DAILY
from seasonloom.operators.evaluation import (
    join_actuals,
    holdout_mase,
    rank_methods,
    scores_by_method,
)
from seasonloom.operators.forecasting import (
    drift,
    fit,
    fit_profiles,
    forecast,
    historic_mean,
    naive,
    seasonal_naive,
)
from seasonloom.operators.profiles import to_panel
from seasonloom.operators.series import train_test_split
from seasonloom.plans.load import baselines, baselines_sql
from seasonloom.plans.load.ingest import load_long_build
from seasonloom.plans.load.study import LOAD_PANEL, StudyConfig, read_load_profiles
from tests.helpers import assert_same_rows, collect_column, make_df, make_panel, run_sql

TRAINING = [10, 20, 30, 40, 12, 22, 32, 42]
HELD_OUT = [14, 24, 0, 44, 16]
MODELS = [naive(), seasonal_naive(4), historic_mean(), drift()]

# Model name -> (forecasts, (MAE, MAPE, RMSE, pinball loss at the 0.9 quantile)).
EXPECTED_RESULTS = {
    "naive": ([42] * 5, (23.2, 1.105114, 26.653330, 2.64)),
    "seasonal_naive": ([12, 22, 32, 42, 12], (8.4, 0.130411, 14.505171, 2.44)),
    "mean": ([26] * 5, (13.6, 0.493642, 15.798734, 4.24)),
    "drift": (
        [42 + 32 * step / 7 for step in range(1, 6)],
        (36.114286, 1.720296, 38.868906, 3.611429),
    ),
}


def test_forecasts_and_scores_with_custom_column_names(spark):
    sales_panel = Panel(("shop", "item"), "day", "sold")
    sales_df = make_panel(spark, {"a": TRAINING + HELD_OUT}).selectExpr(
        "unique_id shop", "7 item", "ds day", "y sold"
    )
    train_df, test_df = train_test_split(sales_df, sales_panel, "2020-01-09")
    joined_df = join_actuals(
        forecast(train_df, sales_panel, MODELS, 5, DAILY), test_df, sales_panel
    )
    error_metrics = {
        **metrics.POINT_METRICS,
        "pinball": metrics.quantile_loss(0.9),
        "median": metrics.quantile_score(),
    }
    scores = {
        row.method: row
        for row in scores_by_method(
            joined_df, sales_panel.keys, list(EXPECTED_RESULTS), error_metrics, "sold"
        ).collect()
    }
    steps = joined_df.orderBy("step").collect()
    for method, (expected_forecasts, expected_errors) in EXPECTED_RESULTS.items():
        row = scores[method]
        assert [step[method] for step in steps] == pytest.approx(expected_forecasts)
        assert (row.mae, row.mape, row.rmse, row.pinball) == pytest.approx(
            expected_errors, abs=1e-6
        )
        assert row.median == pytest.approx(row.mae)


def test_mase_is_scale_invariant(spark):
    values = TRAINING + HELD_OUT
    scores_df = holdout_mase(
        make_panel(spark, {"a": values, "b": [-1000 * y for y in values]}),
        Panel(),
        MODELS,
        4,
        5,
    )
    assert collect_column(scores_df, "mase", "unique_id", "method") == pytest.approx(
        [18.057143, 6.8, 11.6, 4.2] * 2
    )


def test_short_series_returns_full_forecast_horizon(spark):
    forecast_df = forecast(
        make_panel(spark, {"a": [1, 2]}), Panel(), [seasonal_naive(3)], 5, DAILY
    )
    assert collect_column(forecast_df, "seasonal_naive") == [None, 1, 2, None, 1]


def test_rejects_zero_horizon_and_season_length(spark):
    with pytest.raises(ValueError, match="horizon"):
        forecast(make_panel(spark, {"a": [1]}), Panel(), MODELS, 0, DAILY)
    with pytest.raises(ValueError, match="season"):
        seasonal_naive(0)


def test_fit_profiles_matches_fit_on_long_format(spark, data_sets):
    profiles_df = read_load_profiles(spark, data_sets["odd"])
    models = [seasonal_naive(1100)]
    long_state_df = fit(
        to_panel(profiles_df, LOAD_PANEL), LOAD_PANEL, models, residual_lag=30
    ).drop("held_out")
    states = (
        fit_profiles(profiles_df, LOAD_PANEL, models, residual_lag=30),
        long_state_df,
    )
    assert_same_rows(
        *(state.selectExpr("*", "posexplode(tail)").drop("tail") for state in states)
    )


def test_ranking_gives_ties_equal_rank_and_excludes_null_scores(spark):
    rows = [
        (1, "a", 1.0),
        (1, "b", 2.0),
        (2, "a", 5.0),
        (2, "b", 5.0 + 1e-12),
        (3, "a", None),
        (3, "b", 0.0),
    ]
    ranking_df = rank_methods(
        make_df(spark, rows, "id INT, method STRING, mae DOUBLE"), ["id"], "mae"
    )
    assert sorted(ranking_df.collect()) == [("a", 2, 2, 1.0), ("b", 3, 2, 4 / 3)]


def test_backtest_on_stored_long_table_matches_reference_sql(
    spark, data_sets, tmp_path
):
    load_long_build(spark, data_sets["odd"], str(tmp_path))
    expected = run_sql(data_sets["odd"], baselines_sql.BASELINE_BACKTEST)
    assert_same_rows(baselines.stored_baseline_backtest(spark, str(tmp_path)), expected)


def test_backtest_with_custom_window_horizon_and_seasons(spark):
    linear_df = make_panel(spark, {"a": range(96)}, step=dt.timedelta(hours=1)).toDF(
        *LOAD_PANEL.columns
    )
    dates = [dt.date(2020, 1, day) for day in (2, 4, 3)]
    config = StudyConfig(*dates, horizon=6, seasons=(("three", 3), ("two days", 48)))
    scores_df = baselines.backtest_baselines(linear_df, config).select(
        "method", "scored_hours", "mae"
    )
    assert sorted(scores_df.collect()) == [("three", 6, 4.5), ("two days", 0, None)]
