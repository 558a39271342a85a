"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from seasonloom.runtime import join_skewed, stage_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its component. Edges must have ``high > low``.

    In each iteration, a node's parent is the minimum of itself and its neighbours. The edge to the parent is
    redirected to the grandparent, and every other edge to the parents of its endpoints, until each component is
    a star. The edge count never grows, and the number of iterations is logarithmic in the graph size
    (Liu and Tarjan, 2019).
    """
    high, low, high_parent, low_parent = map(
        col, ("high", "low", "above_high", "above_low")
    )
    while True:
        edges = stage_to_parquet(edges.distinct(), "links")
        endpoints = edges.select(explode(array(high, low)).alias("node"), low)
        nodes = stage_to_parquet(
            endpoints.groupBy("node").agg(
                F.min(low).alias("root"), count("*").alias("degree")
            ),
            "nodes",
        )
        if nodes.filter((col("root") < col("node")) & (col("degree") > 1)).isEmpty():
            return nodes.drop("degree")
        for endpoint in ("high", "low"):
            edges = join_skewed(
                edges,
                nodes.toDF(endpoint, f"above_{endpoint}", "degree"),
                [endpoint],
                "degree",
            )
        new_endpoint = when(high_parent == low, high).otherwise(high_parent)
        edges = edges.select(
            greatest(new_endpoint, low_parent).alias("high"),
            least(new_endpoint, low_parent).alias("low"),
        )
        edges = edges.filter(high != low)
