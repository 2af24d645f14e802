"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step consists of a per-node minimum, partially aggregated before the shuffle, and a join whose skewed partitions
adaptive query execution (AQE) can split for high-degree nodes. Adjacency lists are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.sources.storage import materialize


def find_connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node ID in its connected component.

    The input is an edge list with two columns of node IDs. Root nodes have no output row of their own.
    """
    edges = materialize(_orient_edges(node_pairs))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def joined_with(
    df: DataFrame, aggregated: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame that may be skewed on a bigint key with an aggregate just grouped by that key.

    AQE splits a skewed partition only if both sides come directly from a shuffle. Joining on the key's bitwise
    complement forces that shuffle, because the aggregate is not yet partitioned by it.
    """
    aggregated = aggregated.withColumn(key, F.bitwise_not(key)).withColumnRenamed(
        key, "complement"
    )
    return df.join(aggregated, F.bitwise_not(key) == F.col("complement"), how).drop(
        "complement"
    )


def _orient_edges(node_pairs: DataFrame) -> DataFrame:
    edges = node_pairs.toDF("one", "other").filter("one != other")
    return edges.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_greater", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_greater").alias("is_greater"), F.count("*").alias("degree")
    )
    return degrees.filter("is_greater = 1 AND degree > 1").count() == 0


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = joined_with(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("node", "root"),
        "root",
        "left",
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = joined_with(edges, _find_min_neighbours(edges), "node")
    return _orient_edges(joined.select(F.explode(F.array("node", "root")), "least"))
