"""Test series features and feature-space operators against NumPy reference implementations."""

import re
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from seasonloom import Panel
from seasonloom.operators import neighbours
from seasonloom.operators.boxes import BoxIndex
from seasonloom.operators.embedding import FeatureSpace
from seasonloom.operators.features import Feature, series_features
from seasonloom.operators.neighbours import local_outlier_factor, nearest_neighbours
from seasonloom.plans.tourism import features as tourism_features
from seasonloom.plans.tourism.features_sql import FEATURE_SCALING
from seasonloom.runtime import session_setting
from seasonloom.sources.store import TableStore
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    make_df,
    make_panel,
    run_sql,
    read_series_values,
    to_pandas,
)


def iter_decomposed_series(data_dir):
    for name, (_, y) in read_series_values(data_dir, "tourism_quarters").items():
        if len(y) < 8 or np.ptp(y) == 0:
            yield name, None, None, None
        else:
            z = (y - y.mean()) / y.std(ddof=1)
            trend, season = brute_force.stl(z, 4, (13, 7, 5))
            yield name, trend, season, z - trend - season


def test_trend_and_seasonal_strength(spark, filled_dir):
    def compute_strength(component, remainder):
        if remainder is None:
            return None
        combined_variance = np.var(component + remainder, ddof=1)
        return (
            0.0
            if combined_variance < 1e-10
            else np.clip(1 - remainder.var(ddof=1) / combined_variance, 0, 1)
        )

    rows = [
        (
            name,
            *(name.split("-") + [None] * 3)[:3],
            compute_strength(trend, remainder),
            compute_strength(season, remainder),
        )
        for name, trend, season, remainder in iter_decomposed_series(filled_dir)
    ]
    expected = pd.DataFrame(
        rows,
        columns=[
            "unique_id",
            "region",
            "state",
            "purpose",
            "trend",
            "seasonal_strength",
        ],
    )
    assert_same_rows(
        tourism_features.tourism_strength_by_state(spark, filled_dir), expected
    )


def test_shape_features(spark, filled_dir):
    rows = []
    for name, trend, season, remainder in iter_decomposed_series(filled_dir):
        if (
            remainder is None
            or (n := len(remainder)) < 12
            or remainder.var(ddof=1) <= 1e-10
        ):
            continue
        basis, r_factor = np.linalg.qr(np.vander(np.arange(n), 3, increasing=True))
        _, linearity, curvature = trend @ basis * np.sign(np.diag(r_factor))
        spike = np.var(
            ((n - 1) * remainder.var(ddof=1) - (remainder - remainder.mean()) ** 2)
            / (n - 2),
            ddof=1,
        )
        r = np.array([brute_force.acf(remainder, lag) for lag in range(1, 11)])
        rows.append(
            (
                name,
                spike,
                linearity,
                curvature,
                r[0],
                r @ r,
                season.argmax() % 4 + 1,
                season.argmin() % 4 + 1,
            )
        )
    columns = [
        "unique_id",
        "spike",
        "linearity",
        "curvature",
        "e_acf1",
        "e_acf10",
        "peak",
        "trough",
    ]
    actual = tourism_features.tourism_stl_shape_features(spark, filled_dir)
    assert_same_rows(actual, pd.DataFrame(rows, columns=columns), rtol=1e-7, atol=1e-13)


def test_custom_features_receive_isolated_copies_of_full_ordered_series(spark):
    def compute_min(values, period):
        values.sort()
        return {"smallest": values[0]}

    def summarize_series(values, period):
        count = len(values)
        return {
            "first": values[0],
            "label": f"{count}/{period}",
            "count": count if count > 1 else None,
        }

    features = [
        Feature(compute_min, {"smallest": "double"}),
        Feature(
            summarize_series, {"first": "double", "label": "string", "count": "bigint"}
        ),
    ]
    panel = make_panel(spark, {"a": [3, 1, 2], "b": [5]})
    assert sorted(series_features(panel, Panel(), 4, features).collect()) == [
        ("a", 1.0, 3.0, "3/4", 3),
        ("b", 5.0, 5.0, "1/4", None),
    ]
    assert sorted(
        series_features(panel, Panel(), 4, features[:1], scale=True).collect()
    ) == [("a", -1.0), ("b", None)]
    with pytest.raises(ValueError):
        series_features(panel, Panel(), 4, features * 2)


def scaled_features(data_dir) -> pd.DataFrame:
    return (
        run_sql(data_dir, FEATURE_SCALING)
        .to_pandas()
        .pivot(index="unique_id", columns="feature", values="z")
    )


def test_principal_components(spark, filled_dir):
    scaled = scaled_features(filled_dir)
    _, singular_values, axes = np.linalg.svd(scaled.values, full_matrices=False)
    pc1_axis, pc2_axis = (
        axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    expected = pd.DataFrame(
        {
            "pc1": scaled @ pc1_axis,
            "pc2": scaled @ pc2_axis,
            "share1": variance_ratios[0],
            "share2": variance_ratios[1],
        }
    )
    assert_same_rows(
        tourism_features.feature_pca(spark, filled_dir), expected.reset_index()
    )


def test_constant_feature_scales_to_zero(spark):
    df = make_df(
        spark,
        [(0.1, 1.0), (0.1, 3.0), (0.1, 1.0), (0.1, 3.0)],
        "flat DOUBLE, moving DOUBLE",
    )
    space = FeatureSpace.fit(df, df.columns)
    assert set(map(tuple, df.select(space.z_scores()).collect())) == {
        (0.0, -1.0),
        (0.0, 1.0),
    }
    assert space.principal_axes()[1].tolist() == [1.0, 0.0]


def test_series_outlier_factor_matches_brute_force(spark, filled_dir):
    scaled = scaled_features(filled_dir).round(12)
    k_distance, lof = brute_force.local_outlier_factor(scaled.values, 20)
    expected = pd.DataFrame(
        {"unique_id": scaled.index, "k_distance": k_distance, "lof": lof}
    )
    assert_same_rows(
        tourism_features.series_outlier_factor(spark, filled_dir), expected
    )


def test_similar_series_approx_has_high_recall(spark, filled_dir):
    scaled = scaled_features(filled_dir)
    k_distance = pd.Series(
        brute_force.neighbours(scaled.values, 10)[1][:, -1], scaled.index
    )
    actual = to_pandas(
        tourism_features.similar_series_approx(spark, filled_dir), "unique_id", "rank"
    )
    assert actual["rank"].tolist() == list(range(1, 11)) * len(scaled)
    assert (actual.unique_id != actual.neighbour_id).all() and not actual.duplicated(
        ["unique_id", "neighbour_id"]
    ).any()
    assert actual.groupby("unique_id").distance.is_monotonic_increasing.all()
    expected_distances = np.linalg.norm(
        scaled.loc[actual.unique_id].values - scaled.loc[actual.neighbour_id].values,
        axis=1,
    )
    np.testing.assert_allclose(actual.distance, expected_distances, atol=1e-9)
    assert (
        np.mean(actual.distance.values <= k_distance[actual.unique_id].values + 1e-9)
        >= 0.9
    )


def make_point_clouds() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(1500, 5))
    return {
        "scattered": scattered,
        "a third are copies": np.vstack(
            [scattered[:1000], np.tile(scattered[0], (500, 1))]
        ),
        "a third are near copies": np.vstack(
            [scattered[:1000], scattered[0] + 1e-9 * scattered[1000:]]
        ),
        "lattice full of ties": rng.integers(0, 6, size=(900, 3)).astype(float),
        "fewer than k": scattered[:4],
    }


def make_points_df(spark, points: np.ndarray):
    return make_df(
        spark, list(enumerate(points.tolist())), "id BIGINT, vector ARRAY<DOUBLE>"
    )


@pytest.mark.parametrize("cloud", make_point_clouds())
@pytest.mark.parametrize("region_points", [8, 100_000])
def test_neighbours_are_exact_regardless_of_spatial_partitioning(
    spark, cloud, region_points
):
    points = make_point_clouds()[cloud]
    expected_ids, expected_distances = brute_force.neighbours(points, 7)
    actual = to_pandas(
        nearest_neighbours(
            make_points_df(spark, points), 7, region_points=region_points
        ),
        "id",
        "rank",
    )
    assert actual.neighbour_id.tolist() == expected_ids.ravel().tolist()
    np.testing.assert_allclose(actual.distance, expected_distances.ravel())


@pytest.mark.parametrize("cloud", make_point_clouds())
def test_outlier_factors_are_exact(spark, cloud):
    points = make_point_clouds()[cloud]
    actual = to_pandas(
        local_outlier_factor(make_points_df(spark, points), 7, region_points=100), "id"
    )
    np.testing.assert_allclose(
        actual[["k_distance", "lof"]].T, brute_force.local_outlier_factor(points, 7)
    )


def test_reduced_search_radius_keeps_high_recall(spark):
    points = make_point_clouds()["scattered"]
    actual = to_pandas(
        nearest_neighbours(
            make_points_df(spark, points), 10, reach=0.7, region_points=50
        ),
        "id",
        "rank",
    )
    k_distance = brute_force.neighbours(points, 10)[1][:, -1:]
    assert np.mean(actual.distance.values.reshape(-1, 10) <= k_distance) >= 0.95


def test_approximate_search_is_independent_of_parallelism_and_partitioning(
    spark, monkeypatch
):
    points_df = make_points_df(spark, make_point_clouds()["scattered"])
    expected = nearest_neighbours(points_df, 10, reach=0.3)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    assert_same_rows(
        nearest_neighbours(points_df.repartition(5), 10, reach=0.3),
        expected,
        rtol=0,
        atol=0,
    )


def test_skewed_vector_uses_broadcast_join_instead_of_shuffle(spark):
    scattered = make_point_clouds()["scattered"]
    points = np.vstack([scattered, np.tile(scattered[0], (750, 1))])
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        lof_df = local_outlier_factor(make_points_df(spark, points), 7)
        plan = get_final_plan(lof_df)
        assert (
            re.search("BroadcastHashJoin.*vector", plan)
            and "Exchange hashpartitioning" not in plan
        )
        np.testing.assert_allclose(
            to_pandas(lof_df, "id").lof, brute_force.local_outlier_factor(points, 7)[1]
        )


def test_skewed_region_is_split_into_balanced_buckets(spark):
    points_df = spark.range(10).selectExpr("id", "array(0D) AS vector", "1L AS home")
    queries_df = spark.range(5000).selectExpr(
        "id", "array(0D) AS vector", "1L AS region", "1D AS radius"
    )
    bucket_sizes = [
        row["count"]
        for row in neighbours._split_skewed_regions(points_df, queries_df, 100)
        .groupBy("lane")
        .count()
        .collect()
    ]
    assert sum(bucket_sizes) == 5000 + 50 * 10 and max(bucket_sizes) < 160


def test_single_point_has_null_outlier_factor(spark):
    assert local_outlier_factor(make_points_df(spark, np.ones((1, 3)))).collect() == [
        (0, None, None)
    ]


def test_feature_study_writes_intermediate_tables_and_keeps_all_series(
    spark, filled_dir, tmp_path
):
    result = to_pandas(
        tourism_features.tourism_feature_study(spark, filled_dir, str(tmp_path)),
        "unique_id",
    )
    store = TableStore(spark, str(tmp_path))
    assert store.tables() == [
        "outlier_factors",
        "principal_components",
        "scaled_features",
        "series_features",
    ]
    assert result.unique_id.tolist() == sorted(
        read_series_values(filled_dir, "tourism_quarters")
    )
    scaled = to_pandas(store.read("scaled_features"), "unique_id").set_index(
        "unique_id"
    )
    np.testing.assert_allclose(scaled.mean(), 0, atol=1e-9)
    np.testing.assert_allclose(scaled.std(ddof=0), 1)
    scored = result.dropna(subset="lof")
    np.testing.assert_allclose(
        scored.lof, brute_force.local_outlier_factor(scaled.values, 20)[1], rtol=1e-6
    )
    assert scored.pc1.corr(scored.pc2) == pytest.approx(0, abs=1e-9)
    assert scored.unusual.tolist() == (scored.lof > 1.5).tolist()


def test_box_index_search_has_bounded_peak_memory():
    points = np.random.default_rng(0).normal(size=(25_000, 14))
    index = BoxIndex(points, 21)
    tracemalloc.start()
    try:
        query_indices, neighbour_indices, _ = index.nearest(
            points[:1500], np.full(1500, np.inf)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40 * 2**20
    for i in (0, 700, 1499):
        assert (
            neighbour_indices[query_indices == i].tolist()
            == np.linalg.norm(points - points[i], axis=1).argsort()[:21].tolist()
        )
