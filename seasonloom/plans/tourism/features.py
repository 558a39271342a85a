"""Jobs that extract features from each tourism series and compare the series in feature space."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from seasonloom.functions.keys import split_key
from seasonloom.operators.autocorrelation import ACF_FEATURES, acf_features
from seasonloom.operators.embedding import FeatureSpace
from seasonloom.operators.features import (
    NEGLIGIBLE_VARIANCE,
    SHAPE_FEATURES,
    STRENGTH_FEATURES,
    Feature,
    series_features,
    stl_features,
)
from seasonloom.operators.neighbours import local_outlier_factor, nearest_neighbours
from seasonloom.plans.tourism.trips import (
    ID_PARTS,
    SEASONAL_PERIOD,
    TRIPS_PANEL,
    read_tourism_points,
)
from seasonloom.runtime import materialize
from seasonloom.sources.store import TableStore


def size_and_zeros(values: np.ndarray, period: int) -> dict[str, float]:
    return {
        "n_points": len(values),
        "zero_share": np.count_nonzero(values == 0) / len(values),
    }


def block_variances(values: np.ndarray, period: int) -> dict[str, float]:
    """Compute the variance of the means (``stability``) and of the variances (``lumpiness``) of complete periods."""
    blocks = values[: len(values) // period * period].reshape(-1, period)
    if len(blocks) < 2:
        return {}
    return {
        "stability": blocks.mean(axis=1).var(ddof=1),
        "lumpiness": blocks.var(axis=1, ddof=1).var(ddof=1),
    }


CUSTOM_FEATURES = (
    Feature(size_and_zeros, {"n_points": "bigint", "zero_share": "double"}),
    Feature(block_variances, {"stability": "double", "lumpiness": "double"}),
)


def custom_series_features(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[Feature] = CUSTOM_FEATURES,
    period: int = SEASONAL_PERIOD,
) -> DataFrame:
    """Apply user-defined feature functions and return one row per series.

    Each function receives the full series in time order and the seasonal period. The default features
    are length, fraction of zeros, stability and lumpiness.
    """
    return series_features(
        read_tourism_points(spark, data_dir), TRIPS_PANEL, period, features
    )


def tourism_acf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven autocorrelation features from each series and its differences.

    ``_acf1`` is the lag-1 autocorrelation and ``_acf10`` the sum of squares of the first ten, for the series
    (``x``) and its first and second differences. ``seas_acf1`` is the autocorrelation at a one-year lag.
    """
    return acf_features(
        read_tourism_points(spark, data_dir), TRIPS_PANEL, SEASONAL_PERIOD
    )


def tourism_strength_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend and seasonal strength of each series, labelled by region, state and purpose.

    Both strengths range from 0 to 1. They are null for a series that is constant or shorter than two
    years.
    """
    features_df = stl_features(
        read_tourism_points(spark, data_dir), TRIPS_PANEL, SEASONAL_PERIOD
    )
    return features_df.select(
        "unique_id", *split_key("unique_id", ID_PARTS), *STRENGTH_FEATURES
    )


def tourism_stl_shape_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spikiness, trend shape, remainder autocorrelation and peak quarters per series.

    Only series with at least three years of observations and non-negligible remainder variance are included.
    """
    features_df = stl_features(
        read_tourism_points(spark, data_dir), TRIPS_PANEL, SEASONAL_PERIOD
    )
    has_shape_features = (col("n_points") >= 3 * SEASONAL_PERIOD) & (
        col("remainder_variance") > NEGLIGIBLE_VARIANCE
    )
    return features_df.filter(has_shape_features).select("unique_id", *SHAPE_FEATURES)


def _build_feature_space(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeatureSpace]:
    """Materialize the autocorrelation features, drop rows with nulls, and return the rest with a fitted feature space."""
    features_df = materialize(tourism_acf_features(spark, data_dir)).dropna()
    return features_df, FeatureSpace.fit(features_df, ACF_FEATURES)


def _to_feature_vectors(
    features: DataFrame, feature_cols: Sequence[Column | str]
) -> DataFrame:
    return features.select(
        col("unique_id").alias("id"), array(*feature_cols).alias("vector")
    )


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' autocorrelation features with their z-scores across all series.

    The output has one row per series and ``feature``. Only series with all seven features are included.
    """
    features_df, feature_space = _build_feature_space(spark, data_dir)
    feature_structs = [
        struct(lit(name).alias("feature"), col(name).alias("value"), z_score.alias("z"))
        for name, z_score in zip(feature_space.features, feature_space.z_scores())
    ]
    return features_df.select("unique_id", inline(array(*feature_structs)))


def feature_pca(spark: SparkSession, data_dir: str, components: int = 2) -> DataFrame:
    """Project each series' standardized autocorrelation features onto the leading principal components.

    Similar series are close together in the projection. ``share1``, ``share2``, etc. hold the explained
    variance ratio of each component.
    """
    features_df, feature_space = _build_feature_space(spark, data_dir)
    return features_df.select(
        "unique_id", *feature_space.principal_components(components)
    )


def series_outlier_factor(
    spark: SparkSession, data_dir: str, neighbours: int = 20
) -> DataFrame:
    """Compute the exact local outlier factor (LOF) of each series from its autocorrelation features.

    ``lof`` is near 1 when a series' local density is similar to that of its neighbours, and well above 1
    for an outlier.
    """
    features_df, feature_space = _build_feature_space(spark, data_dir)
    lof_df = local_outlier_factor(
        _to_feature_vectors(features_df, feature_space.z_scores()), neighbours
    )
    return lof_df.withColumnRenamed("id", "unique_id")


def similar_series_approx(
    spark: SparkSession, data_dir: str, neighbours: int = 10, reach: float = 0.7
) -> DataFrame:
    """Find each series' approximate nearest neighbours by autocorrelation features, with high recall.

    ``distance`` is always exact. A ``reach`` of 1 makes the search exact too, at the cost of a
    larger shuffle.
    """
    features_df, feature_space = _build_feature_space(spark, data_dir)
    neighbours_df = nearest_neighbours(
        _to_feature_vectors(features_df, feature_space.z_scores()), neighbours, reach
    )
    return neighbours_df.withColumnRenamed("id", "unique_id")


def tourism_feature_study(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    unusual_above: float = 1.5,
) -> DataFrame:
    """Run the end-to-end feature extraction and outlier detection pipeline on the raw quarterly data.

    Overwrites the tables ``series_features`` (all autocorrelation and decomposition features),
    ``scaled_features``, ``principal_components`` and ``outlier_factors``, and returns one row per
    series with its labels, features, principal components, LOF and an ``unusual`` outlier flag.
    A series with a missing feature is kept, with nulls for the steps that require all features.
    """
    store = TableStore(spark, store_dir)
    points_df = read_tourism_points(spark, data_dir)
    stl_df = stl_features(points_df, TRIPS_PANEL, SEASONAL_PERIOD).select(
        "unique_id", "n_points", *STRENGTH_FEATURES, *SHAPE_FEATURES
    )
    acf_df = acf_features(points_df, TRIPS_PANEL, SEASONAL_PERIOD)
    features_df = store.replace(
        "series_features", stl_df.join(acf_df.hint("merge"), "unique_id")
    )

    # Peak and trough are cyclical positions rather than magnitudes, so exclude them from distance calculations.
    feature_names = [
        name
        for name in (*ACF_FEATURES, *STRENGTH_FEATURES, *SHAPE_FEATURES)
        if name not in ("peak", "trough")
    ]
    complete_df = features_df.dropna(subset=feature_names)
    feature_space = FeatureSpace.fit(complete_df, feature_names)
    # Round away floating-point differences between the decompositions of identical series.
    z_scores = [
        F.round(z_score, 9).alias(name)
        for name, z_score in zip(feature_names, feature_space.z_scores())
    ]
    scaled_df = store.replace(
        "scaled_features", complete_df.select("unique_id", *z_scores)
    )
    pca_df = store.replace(
        "principal_components",
        complete_df.select("unique_id", *feature_space.principal_components()),
    )
    lof_df = local_outlier_factor(
        _to_feature_vectors(scaled_df, feature_names)
    ).withColumnRenamed("id", "unique_id")
    return (
        features_df.select(
            "unique_id", *split_key("unique_id", ID_PARTS), *features_df.columns[1:]
        )
        .join(pca_df.select("unique_id", "pc1", "pc2"), "unique_id", "left")
        .join(store.replace("outlier_factors", lof_df), "unique_id", "left")
        .withColumn("unusual", col("lof") > unusual_above)
    )
