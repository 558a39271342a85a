"""Nearest neighbours and local outlier factors in feature space, without an all-pairs comparison.

The space is partitioned into regions with roughly equal point counts. Each point first searches its own
region, which gives an upper bound on the distance to its k-th neighbour, and then queries only the regions
within that distance. Within each task, the same two steps are repeated over small bounding boxes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from seasonloom.operators.boxes import POINTS_PER_BOX, BoxIndex, Regions
from seasonloom.runtime import join_skewed, materialize, repartition_by_key

# Target number of points indexed per task, and the approximate maximum number of queries per task.
REGION_POINTS = 50_000
# Split even small tables into this many regions, so that several cores can work in parallel.
_MIN_REGIONS = 8
_SAMPLE_PER_REGION = 32
# Caps the sample at 2 million vectors and the region count at 65,536. Beyond that, regions grow in size instead.
_MAX_DEPTH = 16
_PLANNED_AT_ONCE = 4096


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _get_vector_matrix(table: pa.Table) -> np.ndarray:
    return _to_matrix(table["vector"].combine_chunks())


def _assign_regions(
    points: DataFrame, count: int, region_points: int
) -> tuple[DataFrame, Regions]:
    """Assign each point a ``home`` region, with boundaries estimated from a sample as in range partitioning.

    The region count and the sample depend only on the data, not on the number of cores or the file layout.
    """
    target_regions = max(
        math.ceil(count / region_points), min(_MIN_REGIONS, count // POINTS_PER_BOX), 1
    )
    depth = min((target_regions - 1).bit_length(), _MAX_DEPTH)
    is_sampled = pmod(xxhash64("id"), lit(count)) < _SAMPLE_PER_REGION * max(
        2**depth, _MIN_REGIONS
    )
    regions = Regions(
        _get_vector_matrix(
            points.filter(is_sampled).select("id", "vector").toArrow().sort_by("id")
        ),
        depth,
    )

    @arrow_udf("home BIGINT, turned ARRAY<DOUBLE>")
    def find_region(vectors: pa.Array) -> pa.Array:
        rotated = regions.turn(_to_matrix(vectors))
        rows = pa.ListArray.from_arrays(
            np.arange(len(rotated) + 1) * rotated.shape[1], rotated.ravel()
        )
        return pa.StructArray.from_arrays(
            [pa.array(regions.tree.home(rotated)), rows], ["home", "turned"]
        )

    assigned_df = materialize(
        points.select("id", "vector", find_region("vector").alias("at")).select(
            "id", "vector", "at.*"
        )
    )
    bounds = [
        array(*(agg_fn(get("turned", axis)) for axis in range(len(regions.axes))))
        for agg_fn in (F.min, F.max)
    ]
    region_ids, mins, maxs = (
        column.combine_chunks()
        for column in assigned_df.groupBy("home").agg(*bounds).toArrow().columns
    )
    return assigned_df.drop("turned"), regions.enclosing(
        region_ids.to_numpy(), _to_matrix(mins), _to_matrix(maxs)
    )


def _rank_duplicates(points: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k + 1`` ids per distinct vector. Later duplicates cannot be among any point's k nearest.

    Spark applies the limit within each task first, so even a huge group of duplicates is never shuffled in full.
    """
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    return materialize(
        points.withColumn("copy", duplicate_rank).filter(col("copy") <= k + 1)
    )


def _propagate_to_duplicates(
    results: DataFrame, points: DataFrame, ranked: DataFrame, k: int
) -> DataFrame:
    """Copy the results of the last duplicate kept by ``_rank_duplicates`` to the duplicates it dropped."""
    last_kept = ranked.filter(col("copy") == k + 1).select("id", "vector")
    if last_kept.isEmpty():
        return results
    duplicate_counts = points.groupBy("vector").agg(F.count("*").alias("copies"))
    shared_results = materialize(
        last_kept.join(results, "id").join(duplicate_counts, "vector")
    )
    duplicates = join_skewed(
        points.withColumnRenamed("id", "later_id"), shared_results, ["vector"], "copies"
    )
    return results.unionByName(
        duplicates.filter("later_id > id")
        .withColumn("id", col("later_id"))
        .select(results.columns)
    )


def _plan_region_queries(
    assigned_df: DataFrame, regions: Regions, k: int, reach: float
) -> DataFrame:
    """Return one row per point and region to query, with the search ``radius`` computed in its home region."""

    def plan_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = pa.Table.from_batches(batches).select(["id", "vector"])
        vectors = _get_vector_matrix(points)
        radius = np.full(len(points), np.inf)
        if len(points) > k:
            # Search for k + 1 neighbours because each point also matches itself.
            _, _, distance = BoxIndex(vectors, k + 1).nearest(vectors, radius)
            radius = distance[k :: k + 1]
        for start in range(0, len(points), _PLANNED_AT_ONCE):
            chunk = slice(start, start + _PLANNED_AT_ONCE)
            point_idx, region_ids = regions.within(
                vectors[chunk], radius[chunk] * reach
            )
            queries = points.take(start + point_idx).append_column(
                "region", [region_ids]
            )
            yield from queries.append_column(
                "radius", [radius[start + point_idx]]
            ).to_batches()

    schema = f"id {dict(assigned_df.dtypes)['id']}, vector ARRAY<DOUBLE>, region BIGINT, radius DOUBLE"
    return materialize(
        repartition_by_key(assigned_df, "home")
        .groupBy("home")
        .applyInArrow(plan_queries, schema)
    )


def _split_skewed_regions(
    assigned_df: DataFrame, queries: DataFrame, queries_per_bucket: int
) -> DataFrame:
    """Salt each region's queries into buckets (``lane``) of bounded size, replicating its points to every bucket.

    The replicated points have a null ``radius``, which distinguishes them from the queries.
    """
    # Safe to broadcast: one small row per region, and ``_MAX_DEPTH`` caps the number of regions.
    bucket_counts = broadcast(
        queries.groupBy("region").agg(
            ceil(F.count("*") / queries_per_bucket).alias("lanes")
        )
    )
    salted_queries = queries.join(bucket_counts, "region").withColumn(
        "lane", pmod(xxhash64("id"), "lanes")
    )
    points = assigned_df.withColumnRenamed("home", "region").join(
        bucket_counts, "region"
    )
    replicated_points = points.withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    return salted_queries.unionByName(replicated_points, allowMissingColumns=True).drop(
        "lanes"
    )


def _run_region_queries(salted_df: DataFrame, k: int) -> DataFrame:
    """For each query, return the nearest points in the region that lie within its search radius."""

    def search_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = pa.Table.from_batches(batches).sort_by("id")
        queries = bucket.filter(bucket["radius"].is_valid())
        points = bucket.filter(bucket["radius"].is_null())
        if len(queries):
            index = BoxIndex(_get_vector_matrix(points), k + 1)
            query_idx, neighbour_idx, distance = index.nearest(
                _get_vector_matrix(queries), queries["radius"].to_numpy()
            )
            ids = {
                "id": queries["id"].take(query_idx),
                "neighbour_id": points["id"].take(neighbour_idx),
            }
            yield from pa.table(ids | {"distance": distance}).to_batches()

    schema = "id {0}, neighbour_id {0}, distance DOUBLE".format(
        dict(salted_df.dtypes)["id"]
    )
    pairs = (
        repartition_by_key(salted_df, "region", "lane")
        .groupBy("region", "lane")
        .applyInArrow(search_bucket, schema)
    )
    return pairs.filter("id != neighbour_id")


def _build_knn_edges(
    points: DataFrame, k: int, reach: float, region_points: int
) -> DataFrame:
    if not (count := points.count()):
        return points.selectExpr(
            "id", "1 AS rank", "id AS neighbour_id", "0D AS distance"
        )
    assigned_df, regions = _assign_regions(points, count, region_points)
    candidates = _run_region_queries(
        _split_skewed_regions(
            assigned_df,
            _plan_region_queries(assigned_df, regions, k, reach),
            region_points,
        ),
        k,
    )
    rank = row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour_id")
    )
    ranked = candidates.select("id", rank.alias("rank"), "neighbour_id", "distance")
    return materialize(ranked.filter(col("rank") <= k))


def nearest_neighbours(
    points: DataFrame, k: int, reach: float = 1.0, region_points: int = REGION_POINTS
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each ``(id, vector)`` row as ``(id, rank, neighbour_id, distance)``.

    The result is exact by default, with ties broken by the smaller id. A ``reach`` below 1 queries only the
    regions within that fraction of the search radius, trading some recall for less shuffling. The returned
    distances are exact in both cases.
    """
    ranked = _rank_duplicates(points, k)
    return _propagate_to_duplicates(
        _build_knn_edges(ranked, k, reach, region_points), points, ranked, k
    )


def local_outlier_factor(
    points: DataFrame, k: int = 20, region_points: int = REGION_POINTS
) -> DataFrame:
    """Compute the exact ``k_distance`` and ``lof`` (Breunig et al., 2000) of each ``(id, vector)`` row.

    A factor well above 1 indicates a point with lower local density than its neighbours. Both are null
    for a point with no neighbours.
    """
    ranked = _rank_duplicates(points, k)
    edges = _build_knn_edges(ranked, k, 1.0, region_points)

    def join_neighbour_values(df: DataFrame, value_col: str) -> DataFrame:
        neighbour_values = df.select(
            col("id").alias("neighbour_id"), col(value_col).alias("theirs")
        )
        return edges.join(neighbour_values.hint("merge"), "neighbour_id")

    k_distances = edges.groupBy("id").agg(F.max("distance").alias("k_distance"))
    densities = (
        join_neighbour_values(k_distances, "k_distance")
        .groupBy("id")
        .agg(
            F.max("distance").alias("k_distance"),
            expr("1 / (avg(greatest(distance, theirs)) + 1e-10) AS density"),
        )
    )
    neighbour_densities = (
        join_neighbour_values(densities, "density")
        .groupBy("id")
        .agg(avg("theirs").alias("around"))
    )
    factors = densities.join(neighbour_densities.hint("merge"), "id").selectExpr(
        "id", "k_distance", "around / density AS lof"
    )
    results = materialize(ranked.select("id").join(factors.hint("merge"), "id", "left"))
    return _propagate_to_duplicates(results, points, ranked, k)
