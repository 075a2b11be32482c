"""Change logs, deltas and incremental refresh of both layers.

A refresh must equal a full rebuild of the edited state. The route refresh works on
what an edit can reach:

1. touched ways: ways edited, ways listing an edited node (before or after), and the
   member ways of edited relations;
2. their ``way_routes`` rows are recomputed from the new state; ways whose row is
   unchanged drop out (no-op edits);
3. only the lines an edit can reach are merged again: old lines holding a changed way
   or ending on a point where a changed way ends (before or after). Joints appear or
   vanish only at such points, so every other line stays as it is; way ends are still
   counted over the whole attribute group, so a junction is never mistaken for a
   joint;
4. old lines among those that are not among the new ones are removed, new lines not
   among the old ones added, and the pyramid is replaced by line id at every zoom.

The facility refresh drops the features of touched ways and classifies them again.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmap.operators.linemerge import prepare_ways, way_ends
from trailmap.operators.segments import parts_in_lines
from trailmap.plans import route_lines as rl
from trailmap.plans import routes as rt
from trailmap.plans.builds import FacilityBuild, RouteBuild
from trailmap.plans.state import ElementState
from trailmap.session import materialize
from trailmap.sources.schemas import FACILITY_COLUMNS, ROUTE_ATTRIBUTES

MEMBER_CHANGE_COLUMNS = [
    "relation_id", "osm_id", "role", "is_old", "geometry", "route", "network", "name", "ref",
]


def _semi_null_safe(df: DataFrame, keys: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``cols`` equal, NULL equal to NULL, some row of ``keys``.

    The key side is renamed first, so the join stays unambiguous even when both
    sides descend from the same table.
    """
    renamed = keys.select(*[F.col(c).alias(f"_key_{c}") for c in cols])
    cond = None
    for c in cols:
        e = df[c].eqNullSafe(renamed[f"_key_{c}"])
        cond = e if cond is None else cond & e
    return df.join(renamed, cond, "left_semi")


def difference(old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows only in ``old`` and rows only in ``new``, compared null-safely."""
    return old.subtract(new), new.subtract(old)


def route_member_changes(members0: DataFrame, members1: DataFrame) -> DataFrame:
    """Net change log of way members: old images of removed rows, new of added rows."""
    cols = ["relation_id", "osm_id", "role", "geometry", "route", "network", "name", "ref"]
    m0 = members0.filter(F.col("type") == 1).select(*cols)
    m1 = members1.filter(F.col("type") == 1).select(*cols)
    removed, added = difference(m0, m1)
    return removed.withColumn("is_old", F.lit(True)).unionByName(
        added.withColumn("is_old", F.lit(False))
    ).select(*MEMBER_CHANGE_COLUMNS)


def touched_ways(state0: ElementState, state1: ElementState, feed: DataFrame) -> DataFrame:
    """``osm_id`` of every way an edit can reach through its own row or its nodes."""
    edited_ways = feed.filter(F.col("element_type") == "way").select(F.col("element_id").alias("osm_id"))
    edited_nodes = feed.filter(F.col("element_type") == "node").select(F.col("element_id").alias("node_id")).distinct()
    refs = (
        state0.ways.select("way_id", "node_ids")
        .unionByName(state1.ways.select("way_id", "node_ids"))
        .select(F.col("way_id").alias("osm_id"), F.explode("node_ids").alias("node_id"))
    )
    via_nodes = refs.join(edited_nodes, "node_id", "left_semi").select("osm_id")
    return edited_ways.unionByName(via_nodes).distinct()


def touched_route_ways(state0: ElementState, state1: ElementState, feed: DataFrame) -> DataFrame:
    """Touched ways plus every way member of an edited relation, before or after."""
    edited_rel = feed.filter(F.col("element_type") == "relation").select(
        F.col("element_id").alias("relation_id")
    ).distinct()
    rel_members = (
        state0.relations.select("relation_id", "members")
        .unionByName(state1.relations.select("relation_id", "members"))
        .join(edited_rel, "relation_id", "left_semi")
        .select(F.inline("members"))
        .filter(F.col("member_type") == "way")
        .select(F.col("member_id").alias("osm_id"))
    )
    return touched_ways(state0, state1, feed).unionByName(rel_members).distinct()


def noop_route_changes(
    members0: DataFrame, members1: DataFrame, state0: ElementState, state1: ElementState, feed: DataFrame
) -> DataFrame:
    """Touched member keys whose row is identical in both states."""
    cols = ["relation_id", "osm_id", "role", "type", "geometry", "route", "network", "name", "ref"]
    m0 = members0.filter(F.col("type") == 1).select(*cols)
    m1 = members1.filter(F.col("type") == 1).select(*cols)
    same = m0.intersect(m1)
    edited_rel = feed.filter(F.col("element_type") == "relation").select(
        F.col("element_id").alias("relation_id")
    ).distinct()
    ways = touched_ways(state0, state1, feed)
    by_rel = same.join(edited_rel, "relation_id", "left_semi")
    by_way = same.join(ways, "osm_id", "left_semi")
    return by_rel.unionByName(by_way).select("relation_id", "osm_id", "role").distinct()


def highway_change_log(highways0: DataFrame, highways1: DataFrame) -> DataFrame:
    """Insert, delete or update per way whose imported highway row differs."""
    cols = [c for c in highways0.columns if c != "osm_id"]
    h0 = highways0.select("osm_id", F.struct(*cols).alias("_old"))
    h1 = highways1.select("osm_id", F.struct(*cols).alias("_new"))
    joined = h0.join(h1, "osm_id", "full")
    change = (
        F.when(F.col("_old").isNull(), F.lit("insert"))
        .when(F.col("_new").isNull(), F.lit("delete"))
        .otherwise(F.lit("update"))
    )
    return joined.filter(~F.col("_old").eqNullSafe(F.col("_new"))).select("osm_id", change.alias("change"))


def route_line_delta(lines0: DataFrame, lines1: DataFrame) -> DataFrame:
    cols = ["id", "geometry", *ROUTE_ATTRIBUTES]
    removed, added = difference(lines0.select(*cols), lines1.select(*cols))
    return removed.select(F.lit("removed").alias("op"), *cols).unionByName(
        added.select(F.lit("added").alias("op"), *cols)
    )


def facility_delta(features0: DataFrame, features1: DataFrame) -> DataFrame:
    removed, added = difference(features0.select(*FACILITY_COLUMNS), features1.select(*FACILITY_COLUMNS))
    return removed.select(F.lit("removed").alias("op"), *FACILITY_COLUMNS).unionByName(
        added.select(F.lit("added").alias("op"), *FACILITY_COLUMNS)
    )


def impacted_route_lines(lines0: DataFrame, member_changes: DataFrame) -> DataFrame:
    """Ids of base lines in which some changed member geometry lies."""
    parts = member_changes.filter(F.col("geometry").isNotNull()).select(
        "relation_id", "osm_id", "role", "is_old", "geometry"
    )
    hits = parts_in_lines(parts, ["relation_id", "osm_id", "role", "is_old"], lines0)
    return hits.select(F.col("line_id").alias("id")).distinct()


def members_on_lines(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Way members lying in the given lines, one row per (member, line)."""
    parts = members.filter((F.col("type") == 1) & F.col("geometry").isNotNull()).select(
        "relation_id", "osm_id", "role", "geometry"
    )
    return parts_in_lines(parts, ["relation_id", "osm_id", "role"], lines).distinct()


def refresh_pyramid(pyramid0: DataFrame, delta: DataFrame) -> DataFrame:
    """Replace removed line ids at every zoom and add the pyramid of added lines."""
    removed_ids = delta.filter(F.col("op") == "removed").select("id").distinct()
    added = delta.filter(F.col("op") == "added").drop("op")
    kept = pyramid0.join(removed_ids, "id", "left_anti").select(*rl.PYRAMID_COLUMNS)
    return kept.unionByName(rl.route_pyramid(added))


@dataclass
class RouteRefresh:
    """Result of refreshing the route layer: new tables and the line delta."""

    members: DataFrame
    routes: DataFrame
    lines: DataFrame
    way_line_ids: DataFrame
    pyramid: DataFrame
    delta: DataFrame
    member_changes: DataFrame


def _edited_relations(feed: DataFrame) -> DataFrame:
    return feed.filter(F.col("element_type") == "relation").select(
        F.col("element_id").alias("relation_id")
    ).distinct()


def refresh_routes(build0: RouteBuild, state1: ElementState, feed: DataFrame) -> RouteRefresh:
    """Incrementally carry ``feed`` (already applied to get ``state1``) into the layer."""
    touched = materialize(touched_route_ways(build0.state, state1, feed))
    edited = _edited_relations(feed)
    touched_way_rows = state1.ways.join(
        touched.select(F.col("osm_id").alias("way_id")), "way_id", "left_semi"
    )
    # Member rows that an edit can change: all rows of edited relations, and the way
    # rows of touched ways. Their lines are resolved for touched ways only.
    needed_nodes = touched_way_rows.select(F.explode("node_ids").alias("node_id"))
    recomputed = rt.route_members(state1.relations, touched_way_rows, state1.nodes_among(needed_nodes))
    touched_flag = touched.select("osm_id", F.lit(True).alias("_touched"))
    edited_flag = edited.select("relation_id", F.lit(True).alias("_edited"))

    def reachable(members: DataFrame) -> DataFrame:
        flagged = members.join(edited_flag, "relation_id", "left").join(touched_flag, "osm_id", "left")
        return flagged.withColumn(
            "_reach",
            F.col("_edited").isNotNull() | ((F.col("type") == 1) & F.col("_touched").isNotNull()),
        )

    new_part = materialize(reachable(recomputed).filter("_reach").select(*rt.ROUTE_MEMBER_COLUMNS))
    old_flagged = reachable(build0.members)
    kept_part = old_flagged.filter(~F.col("_reach")).select(*rt.ROUTE_MEMBER_COLUMNS)
    old_part = old_flagged.filter("_reach").select(*rt.ROUTE_MEMBER_COLUMNS)
    members1 = materialize(kept_part.unionByName(new_part))
    # Only reachable member rows can differ, so the change log compares those alone.
    member_changes = route_member_changes(old_part, new_part)

    members_t = members1.join(touched, "osm_id", "left_semi")
    routes_t = materialize(rt.way_routes(rt.best_network(rt.eligible_members(members_t))))
    routes0 = build0.routes
    old_t = routes0.join(touched, "osm_id", "left_semi")
    removed_rows, added_rows = difference(old_t, routes_t)
    changed = materialize(removed_rows.unionByName(added_rows))
    routes1 = materialize(routes0.join(touched, "osm_id", "left_anti").unionByName(routes_t))

    def ends_of(df: DataFrame) -> DataFrame:
        return way_ends(prepare_ways(df, "osm_id", "geometry", ROUTE_ATTRIBUTES), ROUTE_ATTRIBUTES)

    point_keys = [*ROUTE_ATTRIBUTES, "p"]

    def at_points(ends: DataFrame, points: DataFrame) -> DataFrame:
        return _semi_null_safe(ends, points, point_keys)

    # Points where a changed way ends, before or after, within its own group: only
    # there can a joint appear or disappear.
    changed_points = ends_of(changed).select(*point_keys).distinct()
    changed_ids = changed.select("osm_id").distinct()
    # Old lines that hold a changed way or have a way ending on such a point.
    hit_ways = at_points(ends_of(routes0), changed_points).select(
        F.shiftright(F.col("e"), 1).alias("osm_id")
    )
    affected = materialize(
        build0.way_line_ids.join(hit_ways.unionByName(changed_ids), "osm_id", "left_semi")
        .select("line_id")
        .distinct()
    )
    old_members = build0.way_line_ids.join(affected, "line_id", "left_semi").select("osm_id")
    remerge_ids = old_members.unionByName(changed_ids).distinct()
    remerge = materialize(routes1.join(remerge_ids, "osm_id", "left_semi"))
    # End counts over whole groups of the new state, at the points of re-merged ways.
    remerge_points = ends_of(remerge).select(*point_keys).distinct()
    degrees = at_points(ends_of(routes1), remerge_points).groupBy(*point_keys).agg(F.count("*").alias("deg"))
    new_lines, new_membership = rl.merged_route_lines(remerge, degrees)
    new_lines = materialize(new_lines)
    old_lines = build0.lines.join(affected.select(F.col("line_id").alias("id")), "id", "left_semi")
    delta = materialize(route_line_delta(old_lines, new_lines))
    removed_ids = delta.filter(F.col("op") == "removed").select("id")
    lines1 = build0.lines.join(removed_ids, "id", "left_anti").unionByName(
        delta.filter(F.col("op") == "added").drop("op")
    )
    membership1 = build0.way_line_ids.join(remerge_ids, "osm_id", "left_anti").unionByName(new_membership)
    pyramid1 = refresh_pyramid(build0.pyramid, delta)
    return RouteRefresh(members1, routes1, lines1, membership1, pyramid1, delta, member_changes)


def _touched_partial_build(build0: FacilityBuild, state1: ElementState, touched: DataFrame) -> FacilityBuild:
    touched_rows = state1.ways.join(touched.select(F.col("osm_id").alias("way_id")), "way_id", "left_semi")
    return FacilityBuild(replace(state1, ways=touched_rows), build0.roads, narrow_nodes=True)


def refresh_facility_tables(
    build0: FacilityBuild, state1: ElementState, feed: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Highways, quarantine and features after ``feed``: touched ways classified again."""
    touched = materialize(touched_ways(build0.state, state1, feed))
    partial = _touched_partial_build(build0, state1, touched)
    highways = build0.highways.join(touched, "osm_id", "left_anti").unionByName(partial.highways)
    quarantine0 = build0.quarantine.join(touched.select(F.col("osm_id").alias("way_id")), "way_id", "left_anti")
    quarantine = quarantine0.unionByName(partial.quarantine)
    features = build0.features.join(touched, "osm_id", "left_anti").unionByName(
        partial.features.select(*FACILITY_COLUMNS)
    )
    return highways, quarantine, features


def refresh_facilities(build0: FacilityBuild, state1: ElementState, feed: DataFrame) -> DataFrame:
    """Facility features after ``feed``: touched ways dropped and classified again."""
    return refresh_facility_tables(build0, state1, feed)[2]


def refresh_highways(build0: FacilityBuild, state1: ElementState, feed: DataFrame) -> DataFrame:
    """The highways table after ``feed``, rebuilt only for touched ways."""
    return refresh_facility_tables(build0, state1, feed)[0]
