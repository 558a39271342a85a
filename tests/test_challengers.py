"""Test exponential smoothing, MSTL and quantile forecasts against reference implementations."""

import dataclasses
import itertools

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from seasonloom.plans.employment import employment_smoothing_forecast
from seasonloom.plans.load.challengers import load_mstl_backtest, load_quantile_backtest
from seasonloom.plans.load.challengers_sql import LOAD_QUANTILE_BACKTEST
from seasonloom.plans.load.cleaning import load_cleaning_run
from seasonloom.plans.load.study import DEFAULT_STUDY
from seasonloom.plans.load.study_sql import READINGS_CTE
from seasonloom.sources.store import TableStore
from tests import brute_force
from tests.helpers import assert_same_rows, run_sql, read_series_values, to_pandas
from tests.test_decomposition import LOAD_SPANS


def test_smoothing_grid_search_minimizes_rmse(spark, data_dir):
    result = to_pandas(
        employment_smoothing_forecast(spark, data_dir), "unique_id", "step"
    )
    series = read_series_values(data_dir, "employment_months")
    assert set(result.unique_id) == {
        series_id for series_id, (times, _) in series.items() if len(times) >= 24
    }
    assert (
        (result.beta <= result.alpha)
        & (result.alpha <= 1 - result.gamma)
        & (result.gamma >= 0)
    ).all()
    grid = [
        (a / 10, b / 10, g / 10)
        for a, b, g in itertools.product(range(11), repeat=3)
        if b <= a <= 10 - g
    ]
    for i, (series_id, rows) in enumerate(result.groupby("unique_id")):
        (times, values), first_row = series[series_id], rows.iloc[0]
        rmse, forecasts = brute_force.holt_winters(
            values, first_row.alpha, first_row.beta, first_row.gamma
        )
        np.testing.assert_allclose(
            [first_row.rmse, *rows.forecast], [rmse, *forecasts], atol=1e-6
        )
        assert rows.ds.tolist() == [
            pd.Timestamp(times[-1]) + pd.offsets.MonthBegin(step)
            for step in range(1, 25)
        ]
        if i < 3:
            assert rmse == pytest.approx(
                min(brute_force.holt_winters(values, *params)[0] for params in grid),
                abs=1e-6,
            )


def test_mstl_backtest_matches_brute_force(spark, data_dir):
    study = dataclasses.replace(
        DEFAULT_STUDY, start=DEFAULT_STUDY.cutoff - pd.Timedelta(days=16)
    )
    expected_rows = []
    readings = run_sql(
        data_dir, f"WITH {READINGS_CTE} FROM readings WHERE zone_id < 6 ORDER BY ds"
    ).to_pandas()
    for zone_id, zone_readings in readings.groupby("zone_id"):
        load = zone_readings.set_index("ds").load
        train = (
            load[(load.index >= str(study.start)) & (load.index < str(study.cutoff))]
            .asfreq("h")
            .interpolate()
        )
        if len(train) > 336:
            trend, seasonals = brute_force.mstl(train.to_numpy(), LOAD_SPANS)
            forecast = trend[-1] + sum(
                np.resize(seasonal[-period:], 2280)
                for period, seasonal in seasonals.items()
            )
            actual = load.reindex(
                pd.date_range(train.index[-1], periods=2281, freq="h", unit="us")[1:]
            )
            maes = [
                (actual - y_pred).abs().mean()
                for y_pred in (forecast, np.resize(train.to_numpy()[-168:], 2280))
            ]
            expected_rows += (
                [(zone_id, actual.count(), *maes)] if actual.count() else []
            )
    assert expected_rows or readings.empty
    result_df = load_mstl_backtest(
        spark, data_dir, split=study, zones=tuple(readings.zone_id.unique().tolist())
    )
    assert_same_rows(
        result_df, pd.DataFrame(expected_rows, columns=result_df.columns), atol=1e-6
    )


def test_quantile_backtest_supports_long_format_and_custom_season_length(
    spark, data_sets, tmp_path
):
    hourly = run_sql(
        data_sets["odd"],
        f"WITH {READINGS_CTE} SELECT zone_id AS meter, ds, load AS kw FROM readings",
    )
    pq.write_table(hourly, tmp_path / "meters.parquet")
    source_options = {"table": "meters", "id_column": "meter", "target_column": "kw"}
    result_df = load_quantile_backtest(
        spark, str(tmp_path), season=31, **source_options
    )
    expected = run_sql(
        data_sets["odd"], LOAD_QUANTILE_BACKTEST.replace("168 HOUR", "31 HOUR")
    )
    assert_same_rows(result_df.withColumnRenamed("meter", "zone_id"), expected)


def test_cleaning_rerun_overwrites_output_tables(spark, data_sets, tmp_path):
    load_cleaning_run(spark, data_sets["odd"], str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    assert store.read("load_rejects").count() == 14
    clean_df = load_cleaning_run(
        spark, data_sets["odd"], str(tmp_path), spike_above=1.01, zones=(1, 1, 999)
    )
    flagged_df = clean_df.where(
        "typical > 0 AND load NOT BETWEEN typical / 4 AND 1.01D * typical"
    ).drop("clean_load")
    assert {row.zone_id for row in flagged_df.collect()} == {1}
    assert_same_rows(store.read("load_quarantine"), flagged_df)
