"""The street network as a graph for cyclists, and the one-way streets that trap them.

Ways are cut where they meet. Nodes are compared by id, so a bridge does not meet the road
below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmap.functions.geometry import drop_repeated_vertices, line_length
from trailmap.operators.components import connected_components
from trailmap.operators.cycles import links_on_cycles
from trailmap.plans.facilities import oneway_for_bicycles_col
from trailmap.session import materialize


def cycling_graph(highways: DataFrame, ways_current: DataFrame) -> DataFrame:
    """One row for each piece of a highway between two junctions and each direction open to bicycles.

    A junction is an end of a way, or a node that stands at several places among all ways.
    """
    nodes = ways_current.select(F.col("way_id").alias("osm_id"), drop_repeated_vertices("node_ids").alias("nodes"))
    # The line of a way has one vertex for each of these nodes.
    ways = materialize(
        highways.select("osm_id", "geometry", oneway_for_bicycles_col().alias("one_way")).join(nodes, "osm_id")
    )
    places = ways.select("osm_id", F.posexplode("nodes").alias("place", "node"))
    shared = places.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node")
    crossings = places.join(shared, "node").groupBy("osm_id").agg(F.collect_set("place").alias("crossings"))
    ends = F.array(F.lit(0), F.size("nodes") - 1)
    cuts = F.array_sort(F.array_union(ends, F.coalesce("crossings", F.array().cast("array<int>"))))
    ways = ways.join(crossings, "osm_id", "left").withColumn("cuts", cuts)

    def piece(i):
        first, last = F.get("cuts", i - 1), F.get("cuts", i)
        line = F.slice("geometry", first + 1, last - first + 1)
        a, b = F.get("nodes", first), F.get("nodes", last)
        return F.struct(i.alias("piece"), a.alias("a"), b.alias("b"), line.alias("line"))

    pieces = ways.select("osm_id", "one_way", F.inline(F.transform(F.sequence(F.lit(1), F.size("cuts") - 1), piece)))
    pieces = pieces.select("osm_id", "one_way", "piece", "a", "b", line_length("line").alias("length_m"))
    open_ways = F.when(F.col("one_way"), F.array(F.lit(True))).otherwise(F.array(F.lit(True), F.lit(False)))
    return pieces.withColumn("forward", F.explode(open_ways)).select(
        "osm_id",
        "piece",
        "forward",
        F.when(F.col("forward"), F.col("a")).otherwise(F.col("b")).alias("from_node"),
        F.when(F.col("forward"), F.col("b")).otherwise(F.col("a")).alias("to_node"),
        "length_m",
    )


def one_way_traps(graph: DataFrame) -> DataFrame:
    """One-way pieces of a ``cycling_graph`` from whose end no ride leads back to their start.

    Junctions joined by streets open both ways reach each other, so they are merged first.
    Of a street network that leaves few nodes, with short ways between them.
    """
    ridden = F.struct("from_node", "to_node", "length_m")
    pieces = graph.groupBy("osm_id", "piece").agg(
        F.every("forward").alias("one_way"), F.max_by(ridden, "forward").alias("p")
    )
    pieces = materialize(pieces.select("osm_id", "piece", "one_way", "p.*"))
    places = connected_components(
        pieces.where("not one_way").select(F.col("from_node").alias("a"), F.col("to_node").alias("b"))
    )
    places = materialize(places)
    one_way = pieces.where("one_way and from_node != to_node").drop("one_way")
    for end, node in (("a", "from_node"), ("b", "to_node")):
        place = places.select(F.col("node").alias(node), F.col("component").alias(end))
        one_way = one_way.join(place, node, "left").withColumn(end, F.coalesce(end, node))
    one_way = materialize(one_way.where("a != b"))
    return one_way.join(links_on_cycles(one_way.select("a", "b")), ["a", "b"], "left_anti").select(
        "osm_id", "piece", "from_node", "to_node", "length_m"
    )
