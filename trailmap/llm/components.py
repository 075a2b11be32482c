"""Connected components of a link table by random contraction.

Each round, every node picks the neighbour (or itself) that comes first in a fresh random
order, and the links are drawn again between the picked nodes. At least a constant share
of the nodes disappears each round, so the rounds grow with the logarithm of the largest
component. Every step is a join or a grouping on node ids; links never leave the cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmap.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, of every linked node.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and loops do not matter.
    """
    links = stored(_drawn(links, "a", "b"))
    picks: list[DataFrame] = []
    while not links.isEmpty():
        turn = len(picks)
        ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = ways.groupBy("a").agg(F.min(_place("b", turn)).alias("first"))
        pick = F.least(_place("a", turn), "first")["id"]
        pick = stored(first.select(F.col("a").alias("id"), pick.alias("pick")))
        picks.append(pick)
        from_a = pick.select(F.col("id").alias("a"), F.col("pick").alias("_a"))
        from_b = pick.select(F.col("id").alias("b"), F.col("pick").alias("_b"))
        links = stored(_drawn(links.join(from_a, "a").join(from_b, "b"), "_a", "_b"))
    if not picks:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    last = stored(reduce(_follow, reversed(picks)))
    smallest = stored(last.groupBy("pick").agg(F.min("id").alias("component_id")))
    return last.join(smallest, "pick").select("id", "component_id")


def _drawn(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each link once, from the smaller to the larger id, without loops."""
    return links.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _place(node: str, turn: int) -> Column:
    """The place of a node in the random order of a round."""
    return F.struct(F.xxhash64(F.lit(turn), node).alias("place"), F.col(node).alias("id"))


def _follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Send the nodes of an earlier round to where the later rounds took their picks."""
    later = later.select(F.col("id").alias("pick"), F.col("pick").alias("end"))
    return earlier.join(later, "pick", "left").select("id", F.coalesce("end", "pick").alias("pick"))
