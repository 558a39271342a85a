"""Feature extraction, producing one row of descriptive features per series."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    pandas_udf,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from seasonloom.functions.numbers import clip
from seasonloom.operators.autocorrelation import autocorrelations, acf1_and_acf10
from seasonloom.operators.decomposition import stl
from seasonloom.operators.series import pack_series, standardize, with_position
from seasonloom.operators.stl import Stl
from seasonloom.panel import Panel
from seasonloom.runtime import repartition_by_key

STRENGTH_FEATURES = ("trend", "seasonal_strength")
SHAPE_FEATURES = (
    "spike",
    "linearity",
    "curvature",
    "e_acf1",
    "e_acf10",
    "peak",
    "trough",
)

# For standardised values, a variance below this threshold is floating-point noise.
NEGLIGIBLE_VARIANCE = 1e-10


def component_strength(component: str) -> Column:
    """Return an aggregate expression for the fraction of ``var(component + remainder)`` the component explains."""
    total_variance = var_samp(col(component) + col("remainder"))
    explained_ratio = 1 - try_divide(var_samp("remainder"), total_variance)
    return when(total_variance < NEGLIGIBLE_VARIANCE, 0.0).otherwise(
        clip(explained_ratio, 0.0, 1.0)
    )


def _trend_projection(basis: Column) -> Column:
    return try_divide(F.sum(col("trend") * basis), sqrt(F.sum(basis * basis)))


def stl_features(
    df: DataFrame, panel: Panel, period: int, seasonal: int = 13, scale: bool = True
) -> DataFrame:
    """Compute features from each series' non-robust STL decomposition, standardising first if ``scale`` is true.

    ``trend`` and ``seasonal_strength`` are the fractions of variance those components explain relative
    to the remainder. ``spike`` is the variance of the remainder's leave-one-out variances.
    ``linearity`` and ``curvature`` are the trend's coefficients on orthonormal polynomials.
    ``e_acf1`` and ``e_acf10`` describe the remainder's autocorrelation, and ``peak`` and ``trough``
    are the 1-based phases of the seasonal maximum and minimum. All are null for a series that cannot be
    standardised or decomposed. Spark computes only the features that are selected.
    """
    df = repartition_by_key(df, *panel.keys)
    components = stl(
        standardize(df, panel, panel.value) if scale else df,
        panel,
        Stl(period, seasonal),
    )
    position, n = col("position"), col("n")
    indexed_df = with_position(components, panel).withColumns(
        {
            "n": count("*").over(panel.whole),
            "mean_remainder": avg("remainder").over(panel.whole),
        }
    )
    centred = position - (n + 1) / 2

    def argmin_phase(value: Column) -> Column:
        min_point = F.min(when(value.isNotNull(), struct(value, position)))
        return ((min_point["position"] - 1) % period + 1).cast("int")

    # Leave-one-out variances differ only in the squared deviation that each one excludes.
    leave_one_out_term = try_divide(
        (col("remainder") - col("mean_remainder")) ** 2, n - 2
    )
    features = autocorrelations(
        indexed_df,
        panel,
        ["remainder"],
        10,
        component_strength("trend").alias("trend"),
        component_strength("seasonal").alias("seasonal_strength"),
        var_samp(leave_one_out_term).alias("spike"),
        _trend_projection(centred).alias("linearity"),
        _trend_projection(centred * centred - (n * n - 1) / 12).alias("curvature"),
        argmin_phase(-col("seasonal")).alias("peak"),
        argmin_phase(col("seasonal")).alias("trough"),
        var_samp("remainder").alias("remainder_variance"),
        count("*").alias("n_points"),
    )
    return features.withColumns(
        dict(zip(("e_acf1", "e_acf10"), acf1_and_acf10("remainder")))
    ).select(
        *panel.keys,
        "n_points",
        lit(1).alias("nperiods"),
        lit(period).alias("seasonal_period"),
        *STRENGTH_FEATURES,
        *SHAPE_FEATURES,
        "remainder_variance",
    )


@dataclass(frozen=True)
class Feature:
    """A user-defined feature: ``compute(values, period)`` returns a value for each of ``outputs``.

    ``outputs`` maps column names to Spark SQL types, and ``values`` is one series in time order.
    """

    compute: Callable[[np.ndarray, int], Mapping[str, object]]
    outputs: Mapping[str, str]


def series_features(
    df: DataFrame,
    panel: Panel,
    period: int,
    features: Sequence[Feature],
    scale: bool = False,
) -> DataFrame:
    """Return one row per series with the outputs of all ``features``; missing or NaN outputs become null."""
    names = [name for feature in features for name in feature.outputs]
    if len({*names, *panel.keys}) != len(names) + len(panel.keys):
        raise ValueError(
            f"Feature outputs must differ from each other and from the keys: {names}"
        )

    def compute_features(values: np.ndarray) -> list:
        row = []
        for feature in features:
            # Pass a copy so that a feature that mutates its input (e.g. sorts in place) cannot affect the next.
            results = feature.compute(values.copy(), period)
            row += [results.get(name) for name in feature.outputs]
        return row

    @pandas_udf(
        ", ".join(
            f"`{name}` {dtype}"
            for feature in features
            for name, dtype in feature.outputs.items()
        )
    )
    def compute_features_udf(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [compute_features(values) for values in batch], columns=names, dtype=object
        )

    df = repartition_by_key(df, *panel.keys)
    packed = pack_series(standardize(df, panel, panel.value) if scale else df, panel)
    return packed.withColumn("features", compute_features_udf(panel.value)).select(
        *panel.keys, "features.*"
    )
