"""Connected components of a large graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocurate.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Ties every neighbour above a node to the smallest id among the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = stored(both.groupBy("node").agg(F.least(F.min("low"), "node").alias("least")), "star")
    return (
        both.where("low > node")
        .join(smallest, "node")
        .select(F.col("low").alias("node"), F.col("least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Ties a node and its neighbours below it to the smallest of them."""
    smallest = stored(edges.groupBy("node").agg(F.min("low").alias("least")), "star")
    below = edges.join(smallest, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return below.unionByName(smallest.select("node", F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Finds the smallest id that each linked node can reach.

    ``edges`` links the integer ids in columns ``a`` and ``b``, in either direction; loops, repeated
    links and links with a null end are ignored. Returns (node, component) for every node but the
    smallest of each component. The number of steps grows with the logarithm of the longest path,
    and each step ends in a stored table.
    """
    edges = stored(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).cast("long").alias("node"), F.least(a, b).cast("long").alias("low"))
        .distinct(),
        "edges",
    )
    state = None
    while True:
        total = F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))
        found = edges.agg(F.count("*"), total).first()
        if found == state or not found[0]:
            return edges.select("node", F.col("low").alias("component"))
        state = found
        edges = stored(_small_star(stored(_large_star(edges), "edges")), "edges")
