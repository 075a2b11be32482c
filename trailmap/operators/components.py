"""Connected components of a link table, by alternating large and small stars.

Every step looks at one node and its neighbours and hangs them on the smallest of them
(Kiveris et al., Connected Components in MapReduce and Beyond, 2014). Stars merge until one
is left for each component. All steps are groupings and joins on nodes, so no component is
ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmap.session import materialize


def _hang(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest among them and the node itself."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    hung = links.join(smallest, "a")
    if larger_only:
        return hung.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    nodes = hung.select(F.col("b").alias("a"), F.col("root").alias("b"))
    return nodes.unionByName(smallest.select("a", F.col("root").alias("b"))).where("a != b")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, of every node of ``links``.

    ``links`` has columns ``a`` and ``b`` of any type that can be ordered. Direction,
    repeats and loops do not matter; a node with only a loop is its own component.
    """
    nodes = materialize(links.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    stars = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both, larger_only=True)
        stars = materialize(_hang(large, larger_only=False).distinct())
        state = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    roots = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
