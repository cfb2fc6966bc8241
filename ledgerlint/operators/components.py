"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.session import store_table


def _to_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(smallest, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _to_smallest_below(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them. Edges have u > v."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.withColumnRenamed("m", "v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``src``, ``dst``) with the smallest node it can reach.

    Returns ``node``, ``component``. Two star operations alternate until the edges no longer
    change; then each node hangs on its component's smallest one. The number of rounds
    grows with the logarithm of the longest chain, and edges never multiply. Edges with a
    null end are ignored; a node linked only to itself is its own component.
    """
    ends = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).dropna()
    ends = store_table(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    alone = ends.filter(F.col("u") == F.col("v")).select("u")
    linked = ends.filter(F.col("u") != F.col("v"))
    digest = None
    while True:
        state = linked.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state[0] == 0 or state == digest:
            break
        digest = state
        linked = store_table(_to_smallest_below(_to_smallest_neighbour(linked)), "stars")
    roots = linked.select(F.col("v").alias("u")).unionByName(alone.join(linked, "u", "left_anti")).distinct()
    return linked.unionByName(roots.select("u", F.col("u").alias("v"))).select(F.col("u").alias("node"), F.col("v").alias("component"))
