"""Autocorrelation at row-based and clock-hour lags, with related statistical tests and features.

Throughout, r(k) is the sum of products of deviations from the mean at lag k, divided by the sum of
all squared deviations. It is null for a constant sequence.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    lit,
    sequence,
    sqrt,
    transform,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from seasonloom.functions.arrays import array_count, array_sum
from seasonloom.functions.numbers import ROUNDING_ERROR
from seasonloom.functions.probability import chi_square_p_value, normal_critical_value
from seasonloom.operators.series import subtract_series_min
from seasonloom.panel import Panel
from seasonloom.runtime import split_by, repartition_by_key

ACF_FEATURES = (
    "x_acf1",
    "x_acf10",
    "diff1_acf1",
    "diff1_acf10",
    "diff2_acf1",
    "diff2_acf10",
    "seas_acf1",
)


def autocorrelations(
    df: DataFrame,
    panel: Panel,
    columns: Sequence[str],
    max_lag: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``<column>_n``, the array ``<column>_acf`` of r(0..max_lag), and any ``extra_aggs`` per series.

    A column may have leading nulls, as differenced columns do, but no others. All lags come from
    one window frame of ``max_lag + 1`` values, so the frame size is independent of series length.

    The panel's value column is non-constant if any two values differ. Other columns are assumed to be
    differences of it, and are non-constant only if their range exceeds the subtraction's rounding error.
    """
    df = df.withColumn("noise", ROUNDING_ERROR * F.abs(panel.value))
    if panel.value in columns:
        df = df.withColumn("rise", subtract_series_min(panel))
    lead_window = panel.ordered.rowsBetween(0, max_lag)
    window_cols, aggs = {}, []
    for name in columns:
        source, tolerance = (
            ("rise", 0) if name == panel.value else (name, F.max("noise"))
        )
        window_cols[f"{name}_ahead"] = collect_list(source).over(lead_window)
        window_cols[f"{name}_mean"] = avg(source).over(panel.whole)
        products = ", ".join(
            f"coalesce(sum((`{source}` - `{name}_mean`) * (get(`{name}_ahead`, {lag}) - `{name}_mean`)), 0)"
            for lag in range(max_lag + 1)
        )
        has_variance = F.max(source) - F.min(source) > tolerance
        aggs += [
            count(name).alias(f"{name}_n"),
            when(has_variance, expr(f"array({products})")).alias(f"{name}_acf"),
        ]
    sums = df.withColumns(window_cols).groupBy(*panel.keys).agg(*aggs, *extra_aggs)
    return sums.withColumns(
        {
            f"{name}_acf": expr(
                f"transform(`{name}_acf`, s -> try_divide(s, `{name}_acf`[0]))"
            )
            for name in columns
        }
    )


def _acf_by_lag(df: DataFrame, panel: Panel, column: str, max_lag: int) -> DataFrame:
    lags = explode(sequence(lit(0), lit(max_lag))).alias("lag")
    return (
        autocorrelations(df, panel, [column], max_lag)
        .select("*", lags)
        .select(
            *panel.keys,
            "lag",
            col(f"{column}_n").alias("n"),
            get(f"{column}_acf", "lag").alias("acf"),
        )
        .filter("lag < n")
    )


def acf(df: DataFrame, panel: Panel, max_lag: int) -> DataFrame:
    """Return ``acf`` and the series length ``n`` for each series and ``lag`` from 0 to ``min(max_lag, n - 1)``."""
    return _acf_by_lag(df, panel, panel.value, max_lag)


def correlogram(
    df: DataFrame, panel: Panel, max_lag: int, level: float = 95
) -> DataFrame:
    """Return ``acf`` from lag 1, with the ``level`` percent confidence band for white noise."""
    band = normal_critical_value(level) / sqrt("n")
    return (
        acf(df, panel, max_lag)
        .filter("lag > 0")
        .select(
            *panel.keys,
            "lag",
            "acf",
            (-band).alias("band_low"),
            band.alias("band_high"),
            (F.abs("acf") > band).alias("significant"),
        )
    )


def difference(panel: Panel, column: str, lag: int = 1) -> Column:
    """Return ``column`` minus its value ``lag`` rows earlier in the series."""
    return col(column) - F.lag(column, lag).over(panel.ordered)


def with_lags(df: DataFrame, panel: Panel, max_lag: int) -> DataFrame:
    """Add ``lag_1`` to ``lag_<max_lag>``: the value that many rows earlier in the series, or null if there is none."""
    lags = range(1, max_lag + 1)
    return df.withColumns(
        {f"lag_{lag}": F.lag(panel.value, lag).over(panel.ordered) for lag in lags}
    )


def ljung_box(
    df: DataFrame, panel: Panel, max_lag: int, column: str | None = None
) -> DataFrame:
    """Test each series, or a ``column`` of its residuals, for white noise at lags 1 to ``max_lag``."""
    n, lag = col("n"), col("lag")
    statistic = (
        n
        * (n + 2.0)
        * F.sum(col("acf") ** 2 / (n - lag)).over(panel.whole.orderBy("lag"))
    )
    return (
        _acf_by_lag(df, panel, column or panel.value, max_lag)
        .filter(lag > 0)
        .select(*panel.keys, "lag", "n", statistic.alias("lb_stat"))
        .withColumn("p_value", chi_square_p_value(col("lb_stat"), lag))
    )


def acf1_and_acf10(column: str) -> tuple[Column, Column]:
    """Return a column's r(1) and the sum of squares of its r(1..10), from ``autocorrelations`` output."""
    return get(f"{column}_acf", 1), array_sum(
        transform(F.slice(f"{column}_acf", 2, 10), lambda r: r * r)
    )


def acf_features(df: DataFrame, panel: Panel, period: int) -> DataFrame:
    """Compute the seven ``ACF_FEATURES`` per series. A feature is null if the series is too short for it."""
    df = df.withColumn("x", col(panel.value))
    panel = Panel(panel.keys, panel.time, "x")
    differenced = df.withColumn("diff1", difference(panel, "x")).withColumn(
        "diff2", difference(panel, "diff1")
    )
    input_cols = ["x", "diff1", "diff2"]
    features = [
        *(feature for name in input_cols for feature in acf1_and_acf10(name)),
        get("x_acf", period),
    ]
    min_lengths = (2, 11, 11, 11, 12, 12, period + 1)
    return autocorrelations(differenced, panel, input_cols, max(10, period)).select(
        *panel.keys,
        *(
            when(col("x_n") >= min_length, feature).alias(name)
            for name, feature, min_length in zip(ACF_FEATURES, features, min_lengths)
        ),
    )


def _lagged_products(
    table: pa.Table, lags: Sequence[int], block_days: int
) -> dict[str, np.ndarray]:
    """Return pair counts and product sums per lag, for the pairs whose earlier reading is in this block."""
    day = table["day"].to_numpy()
    first_day = day.min()
    block_hours = 24 * max(
        min(day.max() + 1, (table["block"][0].as_py() + 1) * block_days) - first_day, 0
    )
    grid = np.full((day.max() - first_day + max(lags) // 24 + 2, 24), np.nan)
    grid[day - first_day] = (
        table["hours"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, 24)
    )
    observed = np.isfinite(grid).ravel().astype(float)
    deviation = np.nan_to_num(grid.ravel() - table["mean"][0].as_py())
    return {
        "lag": np.array(lags, np.int32),
        "n_pairs": np.array(
            [
                observed[:block_hours] @ observed[lag : lag + block_hours]
                for lag in lags
            ],
            np.int64,
        ),
        "product": np.array(
            [
                deviation[:block_hours] @ deviation[lag : lag + block_hours]
                for lag in lags
            ]
        ),
    }


def hourly_acf(
    profiles: DataFrame, panel: Panel, lags: Sequence[int], block_days: int = 8192
) -> DataFrame:
    """Compute ``n_pairs`` and ``acf`` per series at positive ``lags`` measured in clock hours, including gaps.

    Lagged products are computed as NumPy dot products to avoid generating hundreds of rows per reading. Each
    task processes ``block_days`` of one series plus an overlap of the longest lag, and the partial sums are
    then aggregated.
    """
    all_lags = [0, *sorted(set(lags))]
    if all_lags[1] < 1:
        raise ValueError("lags must be positive")
    series_window = panel.whole
    day = unix_date("date")
    overlap_days = all_lags[-1] // 24 + 1
    daily_df = repartition_by_key(profiles, *panel.keys).select(
        *panel.keys,
        day.alias("day"),
        "hours",
        try_divide(
            F.sum(array_sum("hours")).over(series_window),
            F.sum(array_count("hours")).over(series_window),
        ).alias("mean"),
        (
            F.min(array_min("hours")).over(series_window)
            < F.max(array_max("hours")).over(series_window)
        ).alias("moves"),
        sequence(
            floor((day - overlap_days) / block_days), floor(day / block_days)
        ).alias("block"),
    )
    group_cols = [*panel.keys, "moves"]

    def compute_block_sums(block: pa.Table) -> pa.Table:
        group_values = block.select(group_cols).take([0] * len(all_lags))
        return pa.table(
            dict(zip(group_cols, group_values.columns))
            | _lagged_products(block, all_lags, block_days)
        )

    schema = StructType(
        [
            *daily_df.select(group_cols).schema,
            *StructType.fromDDL("lag INT, n_pairs BIGINT, product DOUBLE"),
        ]
    )
    sums = (
        daily_df.filter("mean IS NOT NULL")
        .withColumn("block", explode_outer("block"))
        .groupBy(*panel.keys, "block")
        .applyInArrow(compute_block_sums, schema.toNullable())
        .transform(split_by, *panel.keys)
        .groupBy(*group_cols, "lag")
        .agg(F.sum("n_pairs").alias("n_pairs"), F.sum("product").alias("product"))
    )
    sum_of_squares = F.max(when(col("lag") == 0, col("product"))).over(series_window)
    r = when(expr("moves AND n_pairs > 0"), try_divide("product", sum_of_squares))
    return sums.select(*panel.keys, "lag", "n_pairs", r.alias("acf")).filter("lag > 0")
