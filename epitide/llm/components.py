"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from epitide.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node in `edges` (node, other).

    Alternates large-star and small-star steps (Kiveris et al. 2014) until every component is a star
    rooted at its smallest node. The edge count never grows, and a long chain converges in a
    logarithmic number of steps. Intermediate results are materialized, so losing an executor only
    repeats one step and Spark can split joins skewed by high-degree nodes.
    """
    edges = _orient_edges(edges)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from larger `node` to smaller `other`, dropping duplicates and self-loops."""
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return materialize(
        edges.filter(col("node") != col("other")).select(*endpoints).distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("other").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    joined = edges.join(min_neighbours, "other", "left")
    return materialize(
        joined.select("node", coalesce("lowest", "other").alias("other"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("other") == col("lowest"), col("node")).otherwise(
        col("other")
    )
    joined = edges.join(_min_neighbours(edges), "node")
    return _orient_edges(
        joined.select(source_node.alias("node"), col("lowest").alias("other"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("other", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("links"), F.max("is_upper").alias("leaf")
    )
    return degrees.filter((col("leaf") == 1) & (col("links") > 1)).isEmpty()
