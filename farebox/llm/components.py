"""Connected components of a graph that only the cluster holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (``a``, ``b``, both long) to the smallest node it reaches.

    Returns node, component. Alternates the large-star and small-star steps until
    every component is a star around its smallest node, which takes a number of
    rounds that grows with the logarithm of the graph. Minima are aggregated
    before the shuffle, stored and joined back, so that Spark can split a node with
    many edges across tasks. Each round is stored, so a lost executor costs one round.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = stored(edges.where("a <> b").select(low.alias("a"), high.alias("b")).distinct(), "edges")
    before = None
    while (now := _digest(edges)) != before and now[0]:
        before = now
        edges = stored(_small_star(stored(_large_star(edges), "edges")), "edges")
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select("a", "a").distinct()
    )


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    smallest = stored(both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m")), "smallest")
    return edges.join(smallest, F.col("a") == F.col("u")).select(F.col("m").alias("a"), "b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those neighbours."""
    smallest = stored(edges.groupBy(F.col("b").alias("u")).agg(F.min("a").alias("m")), "smallest")
    moved = edges.join(smallest, F.col("b") == F.col("u")).select(F.col("m").alias("a"), F.col("a").alias("b"))
    return moved.where("a <> b").union(smallest.select("m", "u")).distinct()
