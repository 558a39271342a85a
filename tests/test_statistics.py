"""Test significance tests, exact quantiles and the bounds used by the estimation jobs."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from seasonloom import Panel
from seasonloom.functions.probability import (
    chi_square_p_value,
    correlation_p_value,
    normal_critical_value,
)
from seasonloom.operators.autocorrelation import (
    acf,
    acf_features,
    hourly_acf,
    ljung_box,
)
from seasonloom.operators.summary import describe
from seasonloom.plans.economy import economy_pearson
from seasonloom.plans.economy_sql import OUTPUT_EXPORT_CORRELATIONS
from seasonloom.plans.load.study import LOAD_PANEL, read_load_profiles
from seasonloom.plans.production import residual_ljung_box
from seasonloom.plans.production_sql import LJUNG_BOX_STATISTICS
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    collect_column,
    make_df,
    make_panel,
    run_sql,
    to_pandas,
)

FIVE_YEARS = [123, 39, 78, 52, 110]
NODES, WEIGHTS = np.polynomial.legendre.leggauss(400)


def integrate(integrand, low: float, high: float) -> float:
    return (high - low) / 2 * WEIGHTS @ integrand(low + (NODES + 1) * (high - low) / 2)


def chi_square_tail(statistic: float, dof: int) -> float:
    log_normalizer = (dof / 2 - 1) * math.log(2) + math.lgamma(dof / 2)
    if not statistic:
        return 1
    return 1 - integrate(
        lambda u: np.exp((dof - 1) * np.log(u) - u * u / 2 - log_normalizer),
        0,
        math.sqrt(statistic),
    )


def correlation_tail(r: float, n: int) -> float:
    if math.isnan(r):
        return r
    scale = math.exp(math.lgamma((n - 1) / 2) - math.lgamma((n - 2) / 2)) / math.sqrt(
        math.pi
    )
    return 1 - 2 * scale * integrate(
        lambda angle: np.cos(angle) ** (n - 3), 0, math.asin(min(abs(r), 1))
    )


def test_normal_critical_values():
    assert (normal_critical_value(80), normal_critical_value(95)) == (
        1.281552,
        1.959964,
    )


def test_chi_square_p_value_matches_numerical_integration(spark):
    cases = [
        (x, dof)
        for x in (0.0, 0.01, 1.0, 7.5, 60.0, 400.0)
        for dof in (1, 2, 3, 8, 51, 400)
    ]
    df = make_df(spark, [*cases, (None, 3)], "x DOUBLE, dof INT")
    actual = [
        row[0] for row in df.select(chi_square_p_value(col("x"), col("dof"))).collect()
    ]
    assert actual == pytest.approx(
        [*(chi_square_tail(*case) for case in cases), None], abs=1e-10
    )


def test_correlation_p_value_matches_numerical_integration(spark):
    cases = [
        (r, n)
        for r in (0.0, 0.004, 0.0055, -0.03, 0.5, -0.99, 1.0)
        for n in (3, 4, 11, 500, 100_000)
    ]
    df = make_df(spark, [*cases, (None, 9), (0.5, 2)], "r DOUBLE, n INT")
    actual = [
        row[0] for row in df.select(correlation_p_value(col("r"), col("n"))).collect()
    ]
    assert actual == pytest.approx(
        [*(correlation_tail(*case) for case in cases), None, None], abs=1e-9
    )


def test_correlation_p_value_is_accurate_for_large_samples(spark):
    def compute_p_value(r: float, n: int) -> float:
        def density(value):
            return np.exp((n - 4) / 2 * np.log1p(-value * value))

        return 1 - integrate(density, 0, r) / integrate(density, 0, 12 / math.sqrt(n))

    cases = [
        (z / math.sqrt(n), n)
        for z in (0.1, 1, 1.8, 3, 5)
        for n in (1001, 1002, 10**4, 10**6, 10**7, 10**9)
    ]
    df = make_df(spark, cases, "r DOUBLE, n BIGINT")
    actual = [
        row[0] for row in df.select(correlation_p_value(col("r"), col("n"))).collect()
    ]
    assert actual == pytest.approx(
        [compute_p_value(*case) for case in cases], abs=1e-11
    )


def test_acf_is_invariant_to_large_offset(spark):
    values = np.random.default_rng(0).integers(2, size=40)
    series_df = make_panel(spark, {"a": values, "b": values + 1e15})
    actual = collect_column(
        acf(series_df, Panel(), 1).where("lag = 1"), "acf", "unique_id"
    )
    assert actual == pytest.approx([brute_force.acf(values, 1)] * 2)


def test_economy_pearson(spark, data_dir):
    result = economy_pearson(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns("p_value"), run_sql(data_dir, OUTPUT_EXPORT_CORRELATIONS)
    )
    result_pdf = result.to_pandas()
    np.testing.assert_allclose(
        result_pdf.p_value,
        list(map(correlation_tail, result_pdf.r, result_pdf.n)),
        atol=1e-9,
    )


def test_residual_ljung_box(spark, data_dir):
    expected = run_sql(data_dir, LJUNG_BOX_STATISTICS).to_pandas()
    expected["p_value"] = list(map(chi_square_tail, expected.lb_stat, expected.lag))
    assert_same_rows(residual_ljung_box(spark, data_dir), expected, atol=1e-9)


def test_acf_and_ljung_box_match_known_values(spark):
    panel = make_panel(spark, {"a": FIVE_YEARS})
    expected_acf = [1, -0.467063, 0.192149, -0.466779, 0.241693]
    assert collect_column(acf(panel, Panel(), 9), "acf", "lag") == pytest.approx(
        expected_acf, abs=1e-6
    )
    result = ljung_box(panel, Panel(), 2).where("lag = 2").first()
    assert (result.lb_stat, result.p_value) == pytest.approx(
        (2.339540, 0.310438), abs=1e-6
    )


def test_acf_features_ignore_rounding_error_in_differences(spark):
    features = acf_features(
        make_panel(spark, {"a": [round(0.1 * t, 1) for t in range(30)]}), Panel(), 4
    ).first()
    assert (
        features.x_acf1 == pytest.approx(0.9)
        and features.diff1_acf1 is None
        and features.diff2_acf10 is None
    )


def test_hourly_acf_is_independent_of_block_size(spark, data_sets):
    profiles_df = read_load_profiles(spark, data_sets["odd"])
    lags = [1, 23, 24, 25, 168, 500]
    assert_same_rows(
        hourly_acf(profiles_df, LOAD_PANEL, lags, block_days=9),
        hourly_acf(profiles_df, LOAD_PANEL, lags),
    )


def test_exact_quantiles_across_signs_and_magnitudes(spark):
    rng = np.random.default_rng(3)
    groups = {
        "wide": rng.normal(size=999) * 10.0 ** rng.integers(-100, 100, 999),
        "narrow": 1e9 + rng.random(1000),
        "tied": rng.integers(-1, 2, 500).astype(float),
        "tiny": np.array([5e-324, -5e-324, 0.0, -0.0, 1e-310]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None, math.inf]
    ]
    for row in describe(
        make_df(spark, rows, "id STRING, x DOUBLE"), ["id"], "x"
    ).collect():
        values = np.sort(groups[row.id])
        quantiles = [
            values[math.floor((len(values) - 1) * q + 0.5)]
            for q in (0, 0.25, 0.5, 0.75, 1)
        ]
        assert [row.min_value, row.q25, row.median, row.q75, row.max_value] == quantiles
        assert (row.n_values, row.n_missing) == (len(values), 2)
        assert (row.mean, row.std) == pytest.approx((values.mean(), values.std(ddof=1)))
