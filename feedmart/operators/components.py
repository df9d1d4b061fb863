"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.session import saved


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest reachable node for every node of ``edges`` (columns ``a`` and ``b``).

    Returns ``node`` and ``component``. Edges with a null end are ignored; a node whose only edge
    leads to itself is its own component. Every round hangs each node's larger neighbours, then its
    smaller ones, below the smallest of them (the two "star" steps of Kiveris and others, 2014).
    That keeps the components and ends, after a number of rounds that grows with the logarithm of
    the graph's size, when every node points at its smallest. Rounds are written under ``folder``.
    """
    edges = edges.select("a", "b").where("a is not null and b is not null")
    nodes = saved(edges.where("a = b").select(F.col("a").alias("node")).distinct(), folder, "alone")
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), folder, "round-0")
    before, k = None, 0
    while (now := _fingerprint(edges)) != before:
        before, k = now, k + 1
        edges = saved(_hang_smaller(_hang_larger(edges)), folder, f"round-{k}")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node")).distinct()
    alone = nodes.join(stars.select("node").union(roots), "node", "left_anti")
    return stars.union(roots.union(alone).select("node", F.col("node").alias("component")))


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours below the smallest of the node and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours below the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return lowest.select("a", F.col("low").alias("b")).union(moved).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and hash sum of the edges, which are distinct: equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
