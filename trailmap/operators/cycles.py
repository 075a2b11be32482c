"""Links of a directed graph that lie on a cycle.

A link lies on one if its ends can reach each other. Every node learns the smallest node
that reaches it and the smallest that it reaches. Ends of a link that disagree on either are
not on a common cycle. Where both smallest nodes are the same, that node and all others with
it reach each other. Links that are still open are looked at again without all settled ones;
each time at least the smallest node of every connected rest is settled.

Nodes learn from their neighbours by joins, once for each step of the longest way that the
smallest node has to travel. Callers keep these ways short by merging nodes that are known to
reach each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmap.session import materialize


def _smallest_around(links: DataFrame) -> DataFrame:
    """``node``, the smallest node ``before`` it and the smallest ``after`` it, itself included."""
    ahead = links.select(F.col("a").alias("node"), F.col("b").alias("other"), F.lit(True).alias("ahead"))
    back = links.select(F.col("b").alias("node"), F.col("a").alias("other"), F.lit(False).alias("ahead"))
    ways = ahead.unionByName(back)
    known = ways.select("node", F.col("node").alias("before"), F.col("node").alias("after")).distinct()
    while True:
        told = ways.join(known, "node").select(
            F.col("other").alias("node"), F.when(F.col("ahead"), F.col("before")), F.when(~F.col("ahead"), F.col("after"))
        )
        heard = told.toDF("node", "before", "after").withColumn("own", F.lit(None).cast("boolean"))
        best = heard.unionByName(known.withColumn("own", F.lit(True))).groupBy("node").agg(
            F.min("before").alias("before"),
            F.min("after").alias("after"),
            F.min(F.when(F.col("own"), F.struct("before", "after"))).alias("old"),
        )
        news = F.struct("before", "after") != F.col("old")
        best = materialize(best.select("node", "before", "after", news.alias("news")))
        known = best.drop("news")
        if best.where("news").isEmpty():
            return known


def links_on_cycles(links: DataFrame) -> DataFrame:
    """The distinct links ``a`` -> ``b`` from whose end a way leads back to their start.

    Loops (``a = b``) count. Nodes can be of any type that has an order.
    """
    links = materialize(links.select("a", "b").distinct())
    found, rest = [links.where("a = b")], links.where("a != b")
    while not rest.isEmpty():
        known = _smallest_around(rest)
        at_a = known.select(F.col("node").alias("a"), "before", "after")
        at_b = known.select(F.col("node").alias("b"), F.col("before").alias("_before"), F.col("after").alias("_after"))
        agreed = rest.join(at_a, "a").join(at_b, "b").where("before = _before and after = _after")
        agreed = materialize(agreed.select("a", "b", (F.col("before") == F.col("after")).alias("settled")))
        found.append(agreed.where("settled").select("a", "b"))
        rest = agreed.where("not settled").select("a", "b")
    return reduce(DataFrame.unionByName, found)
