"""One job per published query: a function of (spark, data_dir) returning a DataFrame.

``data_dir`` is the folder holding the input tables as ``<table>.parquet``. Every job
reads the tables it needs with their declared schemas and runs over all their rows.
Parameters with no natural value take defaults derived from the data (for example
the most requested tile for a box query) or the documented layer settings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.functions.geometry import ORIGIN_M, tile_width
from trailmap.operators import segments
from trailmap.operators.simplify import full_detail, step_tolerance
from trailmap.plans import cycling_graph as graph
from trailmap.plans import facilities as fac
from trailmap.plans import layers as lay
from trailmap.plans import refresh as rf
from trailmap.plans import route_lines as rl
from trailmap.plans import route_checks
from trailmap.plans import routes as rt
from trailmap.plans import superroutes
from trailmap.plans.builds import FacilityBuild, RouteBuild
from trailmap.plans.effects import FeedEffects
from trailmap.plans.maintenance import FACILITIES, ROUTES, apply_feed, layer_store, publish_base
from trailmap.plans.store import BASE_LABEL
from trailmap.plans.state import (
    ElementState,
    compacted_changes as compact_feed,
    feed_between,
    read_base_state,
    read_edited_state,
    read_joint_state,
    state_elements,
)
from trailmap.session import materialize, scratch_path
from trailmap.sources import elements
from trailmap.sources.schemas import NODES, RELATIONS, ROUTE_ATTRIBUTES, WAYS
from trailmap.sources.tables import read_table, write_table

# Zooms of the tile jobs when none are given.
DEFAULT_TILE_ZOOMS = [8, 12, 14]
# Zooms whose tiles the expiry job checks when none are given.
EXPIRY_ZOOMS = list(range(4, 15))
# Zoom of the single-box jobs when none is given: the most requested tile's zoom.
DEFAULT_BOX_ZOOM = 14
DEFAULT_MAX_LEVEL = 3


# ---------------------------------------------------------------- helpers


def _base(spark: SparkSession, data_dir: str) -> ElementState:
    return read_base_state(spark, data_dir)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "element_changes")


def _edited(spark: SparkSession, data_dir: str, first=None, last=None) -> tuple[ElementState, ElementState, DataFrame]:
    base = _base(spark, data_dir)
    feed = feed_between(_feed(spark, data_dir), first, last)
    return base, read_edited_state(spark, data_dir, feed), feed


def _effects(spark: SparkSession, data_dir: str) -> FeedEffects:
    return FeedEffects(_base(spark, data_dir), _feed(spark, data_dir))


def _route_build(spark: SparkSession, data_dir: str) -> RouteBuild:
    return RouteBuild(_base(spark, data_dir))


def _facility_build(spark: SparkSession, data_dir: str) -> FacilityBuild:
    return FacilityBuild(_base(spark, data_dir), read_table(spark, data_dir, "roads"))


def _written(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str, build: Callable[[], dict[str, DataFrame]], result: str
) -> DataFrame:
    """Publish the tables of ``build``, unless they are there already for these input files; returns one of them."""
    store = layer_store(spark, data_dir, name, out_dir)
    published = store.last_label() is not None and store.manifest(BASE_LABEL).get("input")
    if published != store.input:
        store.publish(BASE_LABEL, build())
    return store.read(BASE_LABEL, result)


def busiest_tile_box(spark: SparkSession, data_dir: str, layer: str, zoom: int) -> tuple[float, float, float, float]:
    """Box of the tile at ``zoom`` holding most ``layer`` request centres."""
    requests = read_table(spark, data_dir, "tile_requests")
    w = tile_width(zoom)
    top = (
        requests.filter(
            (F.col("layer") == layer)
            & F.col("xmin").isNotNull() & F.col("xmax").isNotNull()
            & F.col("ymin").isNotNull() & F.col("ymax").isNotNull()
        )
        .dropDuplicates(["request_id"])
        .select(
            F.floor(((F.col("xmin") + F.col("xmax")) / 2 + F.lit(ORIGIN_M)) / F.lit(w)).alias("tx"),
            F.floor((F.lit(ORIGIN_M) - (F.col("ymin") + F.col("ymax")) / 2) / F.lit(w)).alias("ty"),
        )
        .groupBy("tx", "ty")
        .count()
        .orderBy(F.col("count").desc(), "tx", "ty")
        .first()
    )
    tx, ty = (0, 0) if top is None else (int(top["tx"]), int(top["ty"]))
    xmin = -ORIGIN_M + tx * w
    ymax = ORIGIN_M - ty * w
    return xmin, ymax - w, xmin + w, ymax


# ---------------------------------------------------------------- elements


def current_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return elements.current_nodes(read_table(spark, data_dir, "nodes"))


def current_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    return elements.current_ways(read_table(spark, data_dir, "ways"))


def current_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    return elements.current_relations(read_table(spark, data_dir, "relations"))


def projected_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return elements.projected_nodes(current_nodes(spark, data_dir))


def way_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    return elements.way_geometry(current_ways(spark, data_dir), current_nodes(spark, data_dir))


def broken_ways(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current ways that cannot get a line, written to a quarantine table."""


    def build() -> dict[str, DataFrame]:
        return {"quarantine": elements.broken_ways(current_ways(spark, data_dir), current_nodes(spark, data_dir))}

    return _written(spark, data_dir, out_dir, "quarantine", build, "quarantine")


# ---------------------------------------------------------------- routes


def route_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.route_relations(current_relations(spark, data_dir))


def network_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.network_levels(current_relations(spark, data_dir))


def route_members(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route members with their way lines, written to the route members table."""
    return _written(
        spark, data_dir, out_dir, "route-members", lambda: {"members": _route_build(spark, data_dir).members}, "members"
    )


def orphan_route_members(spark: SparkSession, data_dir: str) -> DataFrame:
    members = _route_build(spark, data_dir).members
    return rt.orphan_route_members(members, read_table(spark, data_dir, "ways"))


def eligible_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return _route_build(spark, data_dir).eligible


def best_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return _route_build(spark, data_dir).best


def way_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _route_build(spark, data_dir).routes


def shared_mode_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.shared_mode_ways(way_routes(spark, data_dir))


def route_relation_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _route_build(spark, data_dir)
    return rt.route_relation_lengths(b.state.relations, b.members)


def _joint_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route members of the street network and the trail extract taken together."""
    return RouteBuild(read_joint_state(spark, data_dir)).members


def route_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connected parts of every route relation, to show which routes are broken."""
    return route_checks.route_parts(_joint_members(spark, data_dir))


def route_gaps(spark: SparkSession, data_dir: str, metres: float = 5.0) -> DataFrame:
    """Ways of one route whose ends lie a few metres apart but are not joined."""
    return route_checks.route_gaps(_joint_members(spark, data_dir), metres)


def superroute_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ways of long-distance routes that are made of other routes, which the route layer leaves out."""
    return superroutes.superroute_ways(current_relations(spark, data_dir))


def duplicate_routes(spark: SparkSession, data_dir: str, min_share: float = 0.8) -> DataFrame:
    """Pairs of route relations that run over nearly the same ways, for mapper review."""
    return route_checks.duplicate_routes(_route_build(spark, data_dir).members, min_share)


def route_facility_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each bicycle route has a cycling facility."""
    routes = _route_build(spark, data_dir)
    features = facility_features(spark, data_dir)
    return route_checks.route_facility_coverage(rt.route_relations(routes.state.relations), routes.members, features)


def merged_route_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _route_build(spark, data_dir).lines


def way_line_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _route_build(spark, data_dir).way_line_ids


def route_line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return rl.route_line_lengths(merged_route_lines(spark, data_dir))


def long_route_lines(spark: SparkSession, data_dir: str, metres: float = 20.0) -> DataFrame:
    return rl.long_route_lines(merged_route_lines(spark, data_dir), metres)


def important_route_lines(spark: SparkSession, data_dir: str, max_level: int = DEFAULT_MAX_LEVEL) -> DataFrame:
    return rl.important_route_lines(merged_route_lines(spark, data_dir), max_level)


def simplified_route_lines(spark: SparkSession, data_dir: str, tolerance: float | None = None) -> DataFrame:
    tol = step_tolerance(12) if tolerance is None else tolerance
    return rl.simplified_route_lines(merged_route_lines(spark, data_dir), tol)


def route_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    return _route_build(spark, data_dir).pyramid


def build_route_layer(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full route build, stored: members, way routes, merged lines with way-to-line
    ids, and the zoom pyramid. A rerun on the same input keeps the stored version; other
    input replaces it as a whole."""
    store = layer_store(spark, data_dir, "route-layer", out_dir)
    return store.read(publish_base(spark, data_dir, store, (ROUTES,)), "pyramid")


def pyramid_zoom_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rl.pyramid_zoom_counts(route_pyramid(spark, data_dir))


def route_length_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return rl.route_length_by_level(merged_route_lines(spark, data_dir))


def merge_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _route_build(spark, data_dir)
    return rl.merge_group_sizes(b.routes, b.lines)


def route_layer_box(
    spark: SparkSession, data_dir: str, bbox: tuple[float, float, float, float] | None = None, zoom: int | None = None
) -> DataFrame:
    z = DEFAULT_BOX_ZOOM if zoom is None else zoom
    box = bbox or busiest_tile_box(spark, data_dir, "routes", z)
    build = _route_build(spark, data_dir)
    detailed = z >= lay.ROUTE_FULL_DETAIL_ZOOM
    return lay.route_layer_box(full_detail(build.lines, ROUTE_ATTRIBUTES) if detailed else build.pyramid, *box, z)


def viewport_route_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return lay.viewport_route_features(read_table(spark, data_dir, "tile_requests"), route_pyramid(spark, data_dir))


def route_tile_features(spark: SparkSession, data_dir: str, zooms: list[int] | None = None) -> DataFrame:
    return lay.route_tile_features(route_pyramid(spark, data_dir), zooms or DEFAULT_TILE_ZOOMS)


def tile_feature_counts(spark: SparkSession, data_dir: str, zooms: list[int] | None = None) -> DataFrame:
    return lay.tile_feature_counts(route_tile_features(spark, data_dir, zooms))


def request_zooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return lay.request_zooms(read_table(spark, data_dir, "tile_requests"))


def popular_tiles(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return lay.popular_tiles(read_table(spark, data_dir, "tile_requests"), k)


# ---------------------------------------------------------------- facilities


def cyclable_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facility_build(spark, data_dir).cyclable


def import_highways(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cyclable ways with lines, written to the highways table; ways without a line go
    to the quarantine table beside it."""


    def build() -> dict[str, DataFrame]:
        b = _facility_build(spark, data_dir)
        return {"highways": b.highways, "quarantine": b.quarantine}

    return _written(spark, data_dir, out_dir, "highways", build, "highways")


def _highways(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facility_build(spark, data_dir).highways


def effective_cycleway(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.effective_cycleway(_highways(spark, data_dir))


def bicycle_oneway(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.bicycle_oneway(_highways(spark, data_dir))


def left_side_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.left_side_candidates(_highways(spark, data_dir))


def right_side_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.right_side_candidates(_highways(spark, data_dir))


def generic_side_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.generic_side_candidates(_highways(spark, data_dir))


def default_side_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.default_side_candidates(_highways(spark, data_dir))


def side_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.side_candidates(_highways(spark, data_dir))


def resolved_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.resolved_sides(_highways(spark, data_dir))


def way_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.way_facilities(_highways(spark, data_dir))


def ways_with_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.ways_with_facility(_highways(spark, data_dir))


def dedicated_cycleways(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.dedicated_cycleways(_highways(spark, data_dir))


def sided_facility_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.sided_facility_features(_highways(spark, data_dir), read_table(spark, data_dir, "roads"))


def facility_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facility_build(spark, data_dir).features


def build_facility_layer(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full facility build, stored: highways, quarantine and facility features. A
    rerun on the same input keeps the stored version; other input replaces it as a whole."""
    store = layer_store(spark, data_dir, "facility-layer", out_dir)
    return store.read(publish_base(spark, data_dir, store, (FACILITIES,)), "features")


def facility_layer_box(
    spark: SparkSession, data_dir: str, bbox: tuple[float, float, float, float] | None = None, zoom: int | None = None
) -> DataFrame:
    z = DEFAULT_BOX_ZOOM if zoom is None else zoom
    box = bbox or busiest_tile_box(spark, data_dir, "facilities", z)
    return lay.facility_layer_box(facility_features(spark, data_dir), *box, z)


def viewport_facility_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return lay.viewport_facility_features(read_table(spark, data_dir, "tile_requests"), facility_features(spark, data_dir))


def facility_tile_features(spark: SparkSession, data_dir: str, zooms: list[int] | None = None) -> DataFrame:
    return lay.facility_tile_features(facility_features(spark, data_dir), zooms or DEFAULT_TILE_ZOOMS)


def facility_length_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.facility_length_by_class(facility_features(spark, data_dir))


def facility_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highways whose tags for one side contradict the generic cycleway tag, for mapper review."""
    return fac.facility_conflicts(_highways(spark, data_dir))


def cycling_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cyclable ways as a directed graph between junctions, for route planning."""
    build = _facility_build(spark, data_dir)
    return graph.cycling_graph(build.highways, build.state.ways)


def one_way_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way street pieces that a cyclist can ride but never get back from, for mapper review."""
    return graph.one_way_traps(cycling_graph(spark, data_dir))


def unknown_tag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.unknown_tag_values(cyclable_ways(spark, data_dir))


# ---------------------------------------------------------------- edits


def compacted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return compact_feed(_feed(spark, data_dir))


def apply_element_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the feed into the element tables and write the new nodes, ways and
    relations tables in the input schemas; returns one row per live element."""
    _, state1, _ = _edited(spark, data_dir)
    root = out_dir or scratch_path(spark, "elements")
    for name, schema, df in (("nodes", NODES, state1.nodes), ("ways", WAYS, state1.ways), ("relations", RELATIONS, state1.relations)):
        write_table(df.select(*[f.name for f in schema.fields]), f"{root}/{name}.parquet")
    return state_elements(state1)


def middle_batch(spark: SparkSession, data_dir: str) -> int:
    row = _feed(spark, data_dir).agg(F.min("batch").alias("lo"), F.max("batch").alias("hi")).first()
    if row is None or row["lo"] is None:
        return 0
    return int(row["lo"] + (row["hi"] - row["lo"]) // 2)


def snapshot_at_batch(spark: SparkSession, data_dir: str, b: int | None = None) -> DataFrame:
    last = middle_batch(spark, data_dir) if b is None else b
    _, state1, _ = _edited(spark, data_dir, None, last)
    return state_elements(state1)


def route_member_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _effects(spark, data_dir).member_changes()


def noop_route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _effects(spark, data_dir).unchanged_members()


def highway_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _effects(spark, data_dir).highway_changes()


def impacted_route_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _impacted_ids(spark, data_dir)[1]


def _impacted_ids(spark: SparkSession, data_dir: str) -> tuple[RouteBuild, DataFrame]:
    """The base build and the ids of its lines that the edits change."""
    effects = _effects(spark, data_dir)
    build = RouteBuild(effects.state)
    return build, rf.impacted_route_lines(build.lines, effects.member_changes())


def _impacted_lines(spark: SparkSession, data_dir: str) -> tuple[RouteBuild, DataFrame]:
    """The base build and those of its lines that the edits change."""
    build, impacted = _impacted_ids(spark, data_dir)
    return build, build.lines.join(impacted, "id", "left_semi")


def members_on_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    build, impacted = _impacted_lines(spark, data_dir)
    return rf.members_on_lines(build.members, impacted)


def drop_equal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged lines whose geometry equals that of no line changed by the edits."""
    build, impacted = _impacted_lines(spark, data_dir)
    return segments.drop_equal_lines(build.lines, impacted)


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each geometry among the lines changed by the edits once."""
    return segments.distinct_lines(_impacted_lines(spark, data_dir)[1])


def route_line_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    state0, state1, feed = _edited(spark, data_dir)
    return rf.refresh_routes(RouteBuild(state0), state1, feed).delta


def facility_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    state0, state1, feed = _edited(spark, data_dir)
    b0 = FacilityBuild(state0, read_table(spark, data_dir, "roads"))
    return rf.facility_delta(b0.features, rf.refresh_facilities(b0, state1, feed))


def _refreshed(
    spark: SparkSession, data_dir: str, layer: str, result: str, first_batch, last_batch, out_dir
) -> DataFrame:
    """Build ``layer`` from the base state into a store, carry the feed's batches into
    it, and read ``result`` from the last published version."""
    name = "-".join(["refreshed", layer, *(str(b) for b in (first_batch, last_batch) if b is not None)])
    store = layer_store(spark, data_dir, name, out_dir)
    feed = feed_between(_feed(spark, data_dir), first_batch, last_batch)
    apply_feed(spark, data_dir, store, feed, (layer,))
    return store.read(store.last_label(), result)


def refresh_route_pyramid(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored pyramid with removed lines replaced by id and added lines inserted."""
    return _refreshed(spark, data_dir, ROUTES, "pyramid", None, None, out_dir)


def refresh_route_layer(
    spark: SparkSession, data_dir: str, first_batch: int | None = None, last_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    return _refreshed(spark, data_dir, ROUTES, "pyramid", first_batch, last_batch, out_dir)


def refresh_facility_layer(
    spark: SparkSession, data_dir: str, first_batch: int | None = None, last_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    return _refreshed(spark, data_dir, FACILITIES, "features", first_batch, last_batch, out_dir)


def expired_tiles(spark: SparkSession, data_dir: str, zooms: list[int] | None = None) -> DataFrame:
    state0, state1, feed = _edited(spark, data_dir)
    delta = rf.refresh_routes(RouteBuild(state0), state1, feed).delta
    old, new = (rl.route_pyramid(delta.filter(F.col("op") == op).drop("op")) for op in ("removed", "added"))
    return lay.changed_route_tiles(old, new, zooms or EXPIRY_ZOOMS)


def rerender_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map tiles of both layers that the edits change, with how often clients request each."""
    delta = materialize(facility_delta(spark, data_dir))
    facilities = lay.changed_facility_tiles(*(delta.filter(F.col("op") == op) for op in ("removed", "added")), EXPIRY_ZOOMS)
    requests = read_table(spark, data_dir, "tile_requests")
    return lay.rerender_plan(expired_tiles(spark, data_dir), facilities, requests)


def highway_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cyclable ways the facility import cannot give a line, with the reason."""
    return _facility_build(spark, data_dir).quarantine
