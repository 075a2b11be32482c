"""Checks of route relations for mappers: parts, gaps, duplicates, and the share with a cycling facility.

A route relation can hold a large share of all ways, so nothing is grouped by relation
alone. Ways meet on the points or grid cells that they share within a relation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmap.functions.geometry import is_closed, line_length
from trailmap.operators.components import connected_components
from trailmap.session import materialize


def relation_ways(members: DataFrame, *keep: str) -> DataFrame:
    """Each way with a line once for every relation that lists it, whatever its role."""
    ways = members.where("type = 1 and geometry is not null").select("relation_id", "osm_id", "geometry", *keep)
    return ways.dropDuplicates(["relation_id", "osm_id"])


def _vertices(ways: DataFrame) -> DataFrame:
    """The distinct vertices of each relation's ways."""
    return ways.select("relation_id", "osm_id", F.explode(F.array_distinct("geometry")).alias("p"))


def route_parts(members: DataFrame) -> DataFrame:
    """The connected parts of each route relation: ways linked by common vertices, over any number of steps."""
    ways = materialize(relation_ways(members))
    way = F.struct("relation_id", "osm_id")
    touching = _vertices(ways).groupBy("relation_id", "p").agg(F.array_sort(F.collect_set("osm_id")).alias("met"))
    # Ways that meet in one point are linked in a row.
    links = touching.select("relation_id", F.explode(F.arrays_zip(F.col("met").alias("a"), F.slice("met", 2, F.size("met")).alias("b"))).alias("l"))
    pair = [F.struct("relation_id", F.coalesce(f"l.{side}", "l.a").alias("osm_id")).alias(side) for side in "ab"]
    parts = connected_components(links.select(*pair).distinct())
    lengths = ways.select(way.alias("node"), line_length("geometry").alias("length_m"))
    return (
        parts.join(lengths, "node")
        .groupBy(F.col("component.relation_id").alias("relation_id"), F.col("component.osm_id").alias("part_id"))
        .agg(F.count("*").alias("n_ways"), F.sum("length_m").alias("length_m"))
    )


def route_gaps(members: DataFrame, metres: float = 5.0) -> DataFrame:
    """Pairs of ways of one relation with ends at most ``metres`` apart that are not joined.

    At least one of the two ends must be loose: no other way of the relation has a vertex
    there. Loose ends look for others in the grid cells around them.
    """
    ways = materialize(relation_ways(members))
    met = _vertices(ways).groupBy("relation_id", "p").agg(F.count("*").alias("n_ways"))
    open_ways = ways.where(~is_closed("geometry"))
    ends = open_ways.select("relation_id", "osm_id", F.explode(F.array(F.get("geometry", 0), F.element_at("geometry", -1))).alias("p"))
    cell = {c: F.floor(F.col(f"p.{c}") / metres) for c in "xy"}
    ends = materialize(ends.join(met, ["relation_id", "p"]).withColumns(cell))
    around = F.array(F.lit(-1), F.lit(0), F.lit(1))
    loose = ends.where("n_ways = 1").select("relation_id", F.col("osm_id").alias("_way"), F.col("p").alias("_p"), "x", "y")
    for c in "xy":
        loose = loose.withColumn("_step", F.explode(around)).withColumn(c, F.col(c) + F.col("_step")).drop("_step")
    apart = F.sqrt(F.pow(F.col("p.x") - F.col("_p.x"), 2) + F.pow(F.col("p.y") - F.col("_p.y"), 2))
    pairs = ends.join(loose, ["relation_id", "x", "y"]).where("osm_id != _way").withColumn("gap_m", apart)
    pairs = pairs.where((F.col("gap_m") > 0) & (F.col("gap_m") <= metres))
    return pairs.groupBy(
        "relation_id", F.least("osm_id", "_way").alias("osm_id_a"), F.greatest("osm_id", "_way").alias("osm_id_b")
    ).agg(F.min("gap_m").alias("gap_m"))


def route_facility_coverage(relations: DataFrame, members: DataFrame, features: DataFrame) -> DataFrame:
    """How much of each bicycle route runs on ways with a cycling facility, and on cycleways.

    ``relations`` are rows of ``route_relations``, ``features`` those of the facility layer.
    """
    ways = relation_ways(members.where("route = 'bicycle'")).select("relation_id", "osm_id", line_length("geometry").alias("m"))
    # Null: no facility. Roads with two classes have two features.
    found = features.groupBy("osm_id").agg(F.max(F.coalesce(F.col("facility") == "cycleway", F.lit(False))).alias("cycleway"))
    sums = ways.join(found, "osm_id", "left").groupBy("relation_id").agg(
        F.sum("m").alias("length_m"),
        F.sum(F.when(F.col("cycleway").isNotNull(), F.col("m")).otherwise(0.0)).alias("facility_m"),
        F.sum(F.when(F.col("cycleway"), F.col("m")).otherwise(0.0)).alias("cycleway_m"),
    )
    routes = relations.where("route = 'bicycle'").select("relation_id", "network", "name")
    covered = routes.join(sums, "relation_id", "left").na.fill(0.0, ["length_m", "facility_m", "cycleway_m"])
    return covered.withColumn("share", F.try_divide("facility_m", "length_m"))


def duplicate_routes(members: DataFrame, min_share: float = 0.8) -> DataFrame:
    """Pairs of routes of one kind that have at least ``min_share`` of their joint length in common.

    The common ways of such a pair weigh at least ``min_share`` of either route. They do not
    fit into that part of a route's commonest ways that weighs less, so both routes have one of
    them among their other, rarer ways. Only these are joined, and a street that most routes use
    brings no pairs together. Ways are ordered by classes of rarity, and in these by hash, so
    that nothing has to sort the ways of a long route.
    """
    # Decimal sums do not depend on their order, so routes over the same ways have a share of exactly 1.
    length = line_length("geometry").cast("decimal(22,9)").alias("m")
    ways = materialize(relation_ways(members, "route").select("relation_id", "route", "osm_id", length).where("m > 0"))
    totals = materialize(ways.groupBy("relation_id").agg(F.sum("m").alias("total")))
    rarity = ways.groupBy("route", "osm_id").agg(F.floor(F.log2(F.count("*"))).alias("rarity")).where("rarity > 0")
    classes = F.struct("rarity", F.pmod(F.xxhash64("osm_id"), F.lit(64)).alias("part"))
    ranked = ways.join(rarity, ["route", "osm_id"]).withColumn("class", classes).drop("rarity")
    # Ways of a single route were left out above: they are the rarest and bring no pairs.
    from_here = Window.partitionBy("relation_id").orderBy(F.desc("class")).rowsBetween(Window.unboundedPreceding, 0)
    wanted = ranked.groupBy("relation_id", "class").agg(F.sum("m").alias("m")).withColumn("rest", F.sum("m").over(from_here))
    wanted = wanted.join(totals, "relation_id").where(F.col("rest") >= F.col("total") * (min_share * (1 - 1e-9)))
    probes = materialize(ranked.join(wanted.select("relation_id", "class", "total"), ["relation_id", "class"]))
    a, b = (
        probes.select("route", "osm_id", F.col("relation_id").alias(f"relation_id_{s}"), F.col("total").alias(f"total_{s}"))
        for s in "ab"
    )
    pairs = a.join(b, ["route", "osm_id"]).where("relation_id_a < relation_id_b")
    alike = F.least("total_a", "total_b") >= F.greatest("total_a", "total_b") * (min_share * (1 - 1e-9))
    pairs = pairs.where(alike).drop("osm_id").distinct()
    of_a = ways.select(F.col("relation_id").alias("relation_id_a"), "osm_id", "m")
    of_b = ways.select(F.col("relation_id").alias("relation_id_b"), "osm_id")
    shared = pairs.join(of_a, "relation_id_a").join(of_b, ["relation_id_b", "osm_id"])
    shared = shared.groupBy("relation_id_a", "relation_id_b", "route", "total_a", "total_b").agg(F.sum("m").alias("m"))
    together = F.col("total_a") + F.col("total_b") - F.col("m")
    shared_m = F.col("m").cast("double")
    return shared.select(
        "relation_id_a", "relation_id_b", "route", shared_m.alias("shared_m"), (shared_m / together.cast("double")).alias("share")
    ).where(F.col("share") >= min_share)
