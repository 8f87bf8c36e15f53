"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessrisk.session import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach: columns ``node`` and ``component``.

    ``links`` has the columns ``a`` and ``b`` of one orderable type, in any direction, with
    repeats and self-links allowed; links with a null end are left out. Nodes in no link are
    not returned.

    Every node is hung on its smallest neighbour, first among the larger ones and then among
    the smaller ones, until nothing moves; the graph is then a set of stars around the smallest
    nodes. The number of passes grows with the logarithm of the longest chain. Each pass is
    written to the shared folder, so a lost executor repeats one pass only, and no part of the
    graph comes to the driver.
    """
    edges = materialise(_outward(links.select("a", "b").dropna()), "links")
    state = _state(edges)
    while True:
        edges = materialise(_hang_smaller(_hang_larger(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    centres = edges.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(centres)


def _outward(links: DataFrame) -> DataFrame:
    """Each link once, from its smaller to its larger node."""
    return (links.where("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of links: their number and a sum over their hashes."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), digest).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node on the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("lowest"))
    return _outward(edges.join(lowest, "a").select(F.col("lowest").alias("a"), "b"))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    lowest = edges.groupBy("b").agg(F.min("a").alias("lowest"))
    moved = edges.join(lowest, "b").select(F.col("lowest").alias("a"), F.col("a").alias("b"))
    return _outward(moved.unionByName(lowest.select(F.col("lowest").alias("a"), "b")))
