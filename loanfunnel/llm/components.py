"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanfunnel.llm.common import stage

PARTS = 64  # that the edges of one node are dealt into


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge from a node ``a`` with ``low``, the smallest of the node and its neighbours.

    The edges of a node are dealt into parts, so a node with very many is spread over tasks.
    """
    parted = edges.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    parts = parted.groupBy("a", "part").agg(F.min("b").alias("low"))
    least = parts.groupBy("a").agg(F.least("a", F.min("low")).alias("low"), F.collect_list("part").alias("parts"))
    return parted.join(least.select("a", "low", F.explode("parts").alias("part")), ["a", "part"]).drop("part")


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node has one edge down or only edges up."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))).alias("e"))
    nodes = ends.select("e.*").groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return nodes.filter(F.col("down") + F.col("up") > 1).filter("down > 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, of each node in edges ``a``, ``b``.

    Alternates two steps: each node ties its larger neighbours to its smallest one, then
    its smaller neighbours to the smallest.  Components shrink to stars around their
    smallest node in a number of rounds that grows with the logarithm of their size.
    """
    def downward(pairs: DataFrame) -> DataFrame:
        return pairs.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    now = stage(downward(edges), "edges")
    while not _all_stars(now):
        large = _smallest_neighbour(now.union(now.select("b", "a"))).filter("b > a")
        down = downward(large.select(F.col("b").alias("a"), F.col("low").alias("b")))
        small = _smallest_neighbour(down).select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
            F.struct("a", F.col("low").alias("b")))).alias("e")).select("e.*")
        now = stage(downward(small), "edges")
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
