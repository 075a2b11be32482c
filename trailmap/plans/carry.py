"""Carry a backlog of edits into stored layers, with the state after each of its batches.

Everything is worked out for all batches at once and only around what the edits touch:

1. edited elements get timelines; the stored index from nodes to ways, and the difference
   of the relations' member lists, give the moments at which a way can change;
2. lines, facilities, member rows and best routes are worked out at these moments;
3. where ways end, the stored way ends tell which other lines a change can reach. The ways of
   these lines fall into components that never join, whatever the batch, and each component
   is merged again for the batches in which one of its ways changes;
4. images that differ from the ones before are the changes to store.

A way at a moment is identified by a struct of its id and the batch, so the rules of the full
build apply to it unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmap.operators.components import connected_components
from trailmap.operators.linemerge import merge_lines, prepare_ways, way_ends
from trailmap.plans import facilities as fac
from trailmap.plans import route_lines as rl
from trailmap.plans import routes as rt
from trailmap.plans.timelines import BEFORE, at_moments, changed_only, completed, element_timeline, holds, with_until
from trailmap.session import materialize
from trailmap.sources.elements import lines_from_refs, located_nodes, node_refs
from trailmap.sources.schemas import FACILITY_COLUMNS, ROUTE_ATTRIBUTES

Lookup = Callable[[str, DataFrame], DataFrame]

MEMBER_COLUMNS = [c for c in rt.ROUTE_MEMBER_COLUMNS if c != "geometry"]


def _moment(key: str) -> Column:
    return F.struct(F.col(key).alias("id"), F.col("batch").alias("batch"))


def _from_moment(rows: DataFrame, key: str) -> DataFrame:
    """Turn a struct key back into the id and ``batch``."""
    return rows.select(F.col(f"{key}.id").alias(key), F.col(f"{key}.batch").alias("batch"), *[c for c in rows.columns if c != key])


def _images(moments: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """New images of all ``moments``: the ``rows`` of each, or a mark that there are none."""
    at = [key, "batch"]
    marked = moments.select(*at).distinct().join(rows.withColumn("_gone", F.lit(False)), at, "left")
    return marked.withColumn("_gone", F.coalesce("_gone", F.lit(True))).withColumnRenamed("batch", "_batch")


def places(rows: DataFrame, id_col: str = "osm_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """The places where ways end: a row for each end, with the way's attributes and the point as ``place``."""
    ends = way_ends(prepare_ways(rows.where(F.col("geometry").isNotNull()), id_col, "geometry", [*ROUTE_ATTRIBUTES, *keep]),
                    [*ROUTE_ATTRIBUTES, *keep])
    return ends.select(F.struct(*ROUTE_ATTRIBUTES, "p").alias("place"), F.shiftright("e", 1).alias(id_col), *keep)


class Edits:
    """Timelines of the edited elements, and the lines of all ways that they touch."""

    def __init__(self, feed: DataFrame, lookup: Lookup):
        self.lookup = lookup
        self.nodes, self.ways, self.relations = (
            materialize(element_timeline(feed, lookup(table, self._edited(feed, kind)), kind))
            for kind, table in (("node", "nodes"), ("way", "ways"), ("relation", "relations"))
        )

    @staticmethod
    def _edited(feed: DataFrame, element_type: str) -> DataFrame:
        return feed.where(F.col("element_type") == element_type).select("element_id")

    def changes(self, table: str) -> DataFrame:
        """New images of the edited elements, deleted ones included."""
        rows = {"nodes": self.nodes, "ways": self.ways, "relations": self.relations}[table]
        rows = rows.where(F.col("since") > BEFORE).drop("until")
        return rows.withColumnRenamed("since", "_batch").withColumn("_gone", F.lit(False))

    def node_ways(self) -> DataFrame:
        """New rows of the index from nodes to the ways that list them."""
        new = self.ways.where(F.col("since") > BEFORE)
        rows = new.select(F.explode("node_ids").alias("node_id"), "way_id", F.col("since").alias("_batch"))
        return rows.distinct().withColumn("_gone", F.lit(False))

    def way_moments(self) -> DataFrame:
        """When edits of a way or of its nodes can change its line."""
        nodes = self.nodes.where(F.col("since") > BEFORE).select("node_id", F.col("since").alias("batch"))
        listed = self.ways.select(F.explode("node_ids").alias("node_id"), "way_id")
        index = self.lookup("node_ways", nodes.select("node_id")).select("node_id", "way_id").unionByName(listed).distinct()
        own = self.ways.where(F.col("since") > BEFORE).select("way_id", F.col("since").alias("batch"))
        return own.unionByName(nodes.join(index, "node_id").select("way_id", "batch")).distinct()

    def lines_at(self, moments: DataFrame) -> DataFrame:
        """``way_id``, ``batch``, ``tags``, ``geometry``, ``reason`` and ``n_missing`` of live ways at ``moments``."""
        ways = completed(self.ways, self.lookup("ways", moments.select("way_id")), "way_id")
        found = materialize(at_moments(moments, ways, "way_id").where("live").drop("live", "version"))
        refs = materialize(node_refs(found.select(_moment("way_id").alias("way_id"), "node_ids")))
        needed = self.lookup("nodes", refs.select("node_id").where("node_id is not null"))
        nodes = completed(self.nodes, needed, "node_id").where("live")
        nodes = located_nodes(nodes, ("since", "until")).withColumnRenamed("node_id", "_node")
        joined = refs.join(nodes, (F.col("node_id") == F.col("_node")) & holds(F.col("way_id.batch")), "left")
        lines = _from_moment(lines_from_refs(joined), "way_id").drop("n_vertices")
        return found.drop("node_ids").join(lines, ["way_id", "batch"])


def facility_changes(edits: Edits, moments: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    """New images of the highways, quarantine and features of ways at ``moments``."""
    at = moments.withColumnRenamed("way_id", "osm_id")
    found = materialize(fac.cyclable_ways(lines, keep=("batch", "geometry", "reason", "n_missing")))
    highways = found.where("reason is null").drop("reason", "n_missing")
    roads = at.join(edits.lookup("roads", at.select("osm_id")), "osm_id").select(_moment("osm_id").alias("osm_id"), "highway")
    features = fac.facility_features(highways.withColumn("osm_id", _moment("osm_id")), roads)
    broken = found.where("reason is not null").select(F.col("osm_id").alias("way_id"), "batch", "reason", "n_missing")
    return {
        "highways": _images(at, highways, "osm_id"),
        "quarantine": _images(moments, broken, "way_id"),
        "features": _images(at, _from_moment(features.select(*FACILITY_COLUMNS), "osm_id"), "osm_id"),
    }


def member_timeline(edits: Edits) -> DataFrame:
    """Member rows of the edited route relations, each with the batches in which it holds."""
    image = F.struct("relation_id", "since", "until")
    rows = rt.distinct_members(edits.relations.where("live").withColumn("relation_id", image))
    return rows.select(F.col("relation_id.*"), *[c for c in MEMBER_COLUMNS if c != "relation_id"])


def member_moments(members: DataFrame) -> DataFrame:
    """When edits of relations add or remove a member row, or change its attributes."""
    same = Window.partitionBy(*MEMBER_COLUMNS).orderBy("since")
    starts = F.when(~F.lag("until").over(same).eqNullSafe(F.col("since")), F.col("since"))
    ends = F.when(~F.lead("since").over(same).eqNullSafe(F.col("until")), F.col("until"))
    changes = members.select("osm_id", starts.alias("starts"), ends.alias("ends"))
    return changes.select("osm_id", F.explode(F.array("starts", "ends")).alias("batch")).where(F.col("batch") > BEFORE).distinct()


def members_at(edits: Edits, members: DataFrame, moments: DataFrame, lines: DataFrame) -> DataFrame:
    """All member rows of the ways and other members in ``moments`` (``osm_id``, ``batch``), with their lines."""
    edited = edits.relations.where(F.col("since") > BEFORE).groupBy("relation_id").agg(F.min("since").alias("until"))
    stored = edits.lookup("members", moments.select("osm_id")).select(*MEMBER_COLUMNS)
    stored = stored.join(edited, "relation_id", "left").withColumn("since", F.lit(BEFORE).cast("long"))
    rows = at_moments(moments, stored.unionByName(members.where(F.col("since") > BEFORE)), "osm_id")
    drawn = lines.where("reason is null").select(F.col("way_id").alias("osm_id"), "batch", F.lit(1).alias("type"), "geometry")
    return rows.join(drawn, ["osm_id", "batch", "type"], "left")


def route_timeline(edits: Edits, moments: DataFrame, members: DataFrame) -> DataFrame:
    """Best routes of the ways whose best routes or line change, null while they have none."""
    at = members.withColumn("osm_id", _moment("osm_id"))
    found = _from_moment(rt.way_routes(rt.best_network(rt.eligible_members(at))), "osm_id")
    images = ["geometry", *ROUTE_ATTRIBUTES]
    new = moments.join(found, ["osm_id", "batch"], "left").withColumnRenamed("batch", "since")
    stored = edits.lookup("routes", moments.select("osm_id")).withColumn("since", F.lit(BEFORE).cast("long"))
    # Ways without a stored route start without one.
    missing = moments.select("osm_id").distinct().join(stored.select("osm_id"), "osm_id", "left_anti")
    rows = stored.unionByName(new).unionByName(missing.withColumn("since", F.lit(BEFORE).cast("long")), allowMissingColumns=True)
    rows = changed_only(rows.select("osm_id", "since", *images), "osm_id", images)
    changes = F.count("*").over(Window.partitionBy("osm_id"))
    return with_until(rows.withColumn("_n", changes).where("_n > 1").drop("_n"), "osm_id")


def line_changes(edits: Edits, routes: DataFrame) -> dict[str, DataFrame]:
    """New images of merged lines, of the ways' line ids and of the pyramid, and the moved way ends."""
    ends = materialize(places(routes.where("geometry is not null"), keep=("since", "until")))
    near = edits.lookup("way_ends", ends.select("place")).groupBy("place", "osm_id").agg(F.sum("n").alias("n"))
    reached = near.where("n > 0").select("osm_id").unionByName(routes.select("osm_id")).distinct()
    old_ids = edits.lookup("way_line_ids", reached).select("line_id").distinct()
    old_lines = materialize(edits.lookup("lines", old_ids))
    region = materialize(old_lines.select(F.explode("way_ids").alias("osm_id")).unionByName(routes.select("osm_id")).distinct())
    ways = materialize(completed(routes, edits.lookup("routes", region), "osm_id").where("geometry is not null"))

    # How many ways end at each place of the region after each batch.
    own = materialize(places(ways, keep=("since", "until")))
    others = edits.lookup("way_ends", own.select("place")).join(region, "osm_id", "left_anti")
    steps = own.select("place", F.col("since").alias("batch"), F.lit(1).alias("n")).unionByName(
        own.where("until is not null").select("place", F.col("until").alias("batch"), F.lit(-1).alias("n"))
    ).unionByName(others.select("place", F.lit(BEFORE).cast("long").alias("batch"), F.col("n").cast("int").alias("n")))
    steps = steps.groupBy("place", "batch").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("place").orderBy("batch")
    degrees = materialize(
        steps.select(
            "place", F.col("batch").alias("since"), F.lead("batch").over(order).alias("until"), F.sum("n").over(order).alias("deg")
        )
    )

    # Ways can only ever join where two of them end at some time.
    joints = degrees.where("deg = 2").select("place").distinct()
    first = F.min("osm_id").over(Window.partitionBy("place"))
    links = own.join(joints, "place").select(F.col("osm_id").alias("a"), first.alias("b"))
    links = links.unionByName(region.select(F.col("osm_id").alias("a"), F.col("osm_id").alias("b")))
    components = materialize(connected_components(links).withColumnRenamed("node", "osm_id"))

    changed = routes.where(F.col("since") > BEFORE).join(components, "osm_id").select("component", F.col("since").alias("batch")).distinct()
    turn = F.row_number().over(Window.partitionBy("component").orderBy("batch"))
    turns = materialize(changed.withColumn("turn", turn))
    grouped = ways.join(components, "osm_id")
    merged = materialize(
        at_moments(turns, grouped, "component").withColumn("way", F.monotonically_increasing_id())
    )
    attributes = ["batch", *ROUTE_ATTRIBUTES]
    counted = degrees.withColumnRenamed("place", "_place")
    met = places(merged, "way", keep=("batch",)).select("place", "batch").distinct()
    met = met.join(counted, (F.col("place") == F.col("_place")) & holds("batch")).select("batch", "place.*", "deg")
    lines, membership = merge_lines(merged, "way", "geometry", attributes, met)
    in_line = membership.withColumnRenamed("osm_id", "way").join(merged.select("way", "osm_id", "component", "turn"), "way")
    members = in_line.groupBy("line_id", "component", "turn").agg(
        F.min("osm_id").alias("_id"), F.array_sort(F.collect_list("osm_id")).alias("way_ids")
    )
    new = lines.withColumnRenamed("id", "line_id").join(members, "line_id").withColumnRenamed("_id", "id").drop("line_id")

    # A line changes at a turn of its component if it was another one, or none, at the turn before.
    images = ["geometry", *ROUTE_ATTRIBUTES, "way_ids"]
    old = old_lines.join(components.withColumnRenamed("osm_id", "id"), "id").join(turns.select("component").distinct(), "component")
    old = old.withColumns({"turn": F.lit(0), "batch": F.lit(BEFORE).cast("long")})
    line = Window.partitionBy("component", "id").orderBy("turn")
    state = F.struct(*images)
    rows = old.select("component", "turn", "batch", "id", *images).unionByName(new.select("component", "turn", "batch", "id", *images))
    rows = materialize(
        rows.withColumns(
            {
                "_same": F.lag(state).over(line).eqNullSafe(state) & F.lag("turn").over(line).eqNullSafe(F.col("turn") - 1),
                "_next": F.lead("turn").over(line),
            }
        )
    )
    fresh = rows.where((F.col("turn") > 0) & ~F.col("_same")).select("id", "batch", *images)
    ended = rows.where(F.col("_next").isNull() | (F.col("_next") > F.col("turn") + 1)).select("component", "id", (F.col("turn") + 1).alias("turn"))
    ended = ended.join(turns, ["component", "turn"]).select("id", "batch")
    fresh = materialize(fresh)
    moments = fresh.select("id", "batch").unionByName(ended)

    pyramid = _from_moment(rl.route_pyramid(fresh.withColumn("id", _moment("id"))), "id")
    placed = fresh.select(F.explode("way_ids").alias("osm_id"), "batch", F.col("id").alias("line_id"))
    moved = routes.where(F.col("since") > BEFORE).select("osm_id", F.col("since").alias("batch"))
    unplaced = moved.join(in_line.join(turns, ["component", "turn"]).select("osm_id", "batch"), ["osm_id", "batch"], "left_anti")
    here = ends.where(F.col("since") > BEFORE).select("place", "osm_id", F.lit(1).alias("n"), F.col("since").alias("_batch"))
    left = ends.where("until is not null").select("place", "osm_id", F.lit(-1).alias("n"), F.col("until").alias("_batch"))
    return {
        "lines": _images(moments, fresh, "id"),
        "pyramid": _images(moments, pyramid, "id"),
        "way_line_ids": _images(placed.select("osm_id", "batch").unionByName(unplaced), placed, "osm_id"),
        "way_ends": here.unionByName(left).withColumn("_gone", F.lit(False)),
    }


def route_changes(edits: Edits, moments: DataFrame, members: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    """New images of all tables of the route layer at ``moments`` (``osm_id``, ``batch``)."""
    found = materialize(members_at(edits, members, moments, lines))
    routes = materialize(route_timeline(edits, moments, found))
    changed = routes.where(F.col("since") > BEFORE).drop("until").withColumnRenamed("since", "_batch")
    return {
        "members": _images(moments, found, "osm_id"),
        "routes": changed.withColumn("_gone", F.col("geometry").isNull()),
        **line_changes(edits, routes),
    }
