"""Test STL and MSTL decomposition against a brute-force implementation and known synthetic components."""

import functools

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from seasonloom.plans import employment
from tests import brute_force
from tests.helpers import assert_same_rows, read_series_values, to_pandas

LOAD_SPANS = {24: (11, 43, 25), 168: (15, 281, 169), 8760: (19, 14267, 8761)}


def make_noisy_series(length: int, period: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    time = np.arange(length)
    return (
        1000
        + 30 * np.sin(time / 50)
        + rng.normal(0, 5, period)[time % period]
        + rng.normal(0, 1, length)
    )


@functools.cache
def employment_components(data_dir: str) -> pd.DataFrame:
    frames = []
    for uid, (times, y) in read_series_values(
        data_dir, "employment_months", "1990-01-01", keep_missing=True
    ).items():
        is_valid = len(y) >= 24 and np.isfinite(y).all()
        trend, seasonal = (
            brute_force.stl(y, 12, (13, 21, 13), robust=True)
            if is_valid
            else (np.nan, np.nan)
        )
        frames.append(
            pd.DataFrame(
                {
                    "unique_id": uid,
                    "ds": times,
                    "data": y,
                    "trend": trend,
                    "seasonal": seasonal,
                }
            )
        )
    return pd.concat(frames, ignore_index=True).eval(
        "remainder = data - trend - seasonal"
    )


def test_employment_stl(spark, filled_dir):
    assert_same_rows(
        employment.employment_stl(spark, filled_dir),
        employment_components(filled_dir),
        atol=1e-5,
    )


def test_employment_anomalies(spark, filled_dir):
    pdf = employment_components(filled_dir).dropna().rename(columns={"data": "y"})
    q1, q3 = (
        pdf.groupby("unique_id").remainder.transform("quantile", q)
        for q in (0.25, 0.75)
    )
    iqr = q3 - q1
    is_outlier = ~pdf.remainder.between(q1 - 3 * iqr, q3 + 3 * iqr)
    pdf = pdf.assign(
        expected=pdf.trend + pdf.seasonal,
        direction=np.where(pdf.remainder < q1, "low", "high"),
    )
    pdf = pdf[
        is_outlier & (iqr > 1e-9 * pdf.y.abs().groupby(pdf.unique_id).transform("max"))
    ]
    assert len(pdf) > 0
    expected = pdf[["unique_id", "ds", "y", "expected", "direction"]]
    assert_same_rows(
        employment.employment_stl_anomalies(spark, filled_dir), expected, atol=1e-5
    )


def test_employment_forecast(spark, filled_dir):
    rows = []
    for uid, series in employment_components(filled_dir).dropna().groupby("unique_id"):
        last_row = series.iloc[-1]
        level = last_row.data - last_row.seasonal
        for step in range(1, 25):
            seasonal = series.seasonal.iloc[(step - 1) % 12 - 12]
            rows.append(
                (
                    uid,
                    step,
                    last_row.ds + pd.offsets.MonthBegin(step),
                    level,
                    level + seasonal,
                )
            )
    expected = pd.DataFrame(
        rows, columns=["unique_id", "step", "ds", "level", "forecast"]
    )
    assert_same_rows(
        employment.employment_stl_forecast(spark, filled_dir), expected, atol=1e-5
    )
