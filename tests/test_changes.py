"""Change logs and deltas against their definitions over two full builds."""

from __future__ import annotations

import os

import pytest
from compare import normalise, spark_rows
from trailmap import jobs
from trailmap.plans import layers
from trailmap.plans.builds import FacilityBuild, RouteBuild
from trailmap.plans.state import read_base_state, read_edited_state
from trailmap.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def states(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    feed = read_table(spark, data_dir, "element_changes")
    s0 = read_base_state(spark, data_dir)
    s1 = read_edited_state(spark, data_dir, feed)
    return data_dir, RouteBuild(s0), RouteBuild(s1), read_table(spark, data_dir, "roads"), s0, s1


def test_route_line_delta_equals_full_difference(spark, states):
    data_dir, b0, b1, *_ = states
    cols = ["id", "geometry", "bicycle_network", "bicycle_name", "bicycle_ref", "hiking_network", "hiking_name", "hiking_ref"]
    l0 = set(spark_rows(b0.lines.select(*cols)))
    l1 = set(spark_rows(b1.lines.select(*cols)))
    got = spark_rows(jobs.route_line_delta(spark, data_dir))
    exp = sorted([("removed",) + r for r in l0 - l1] + [("added",) + r for r in l1 - l0], key=repr)
    assert got == exp


def test_member_changes_and_noops(spark, states):
    data_dir, b0, b1, _, s0, s1 = states
    cols = ["relation_id", "osm_id", "role", "geometry", "route", "network", "name", "ref"]
    m0 = {normalise(tuple(r)) for r in b0.members.filter("type = 1").select(*cols).collect()}
    m1 = {normalise(tuple(r)) for r in b1.members.filter("type = 1").select(*cols).collect()}
    got = {
        normalise((r.relation_id, r.osm_id, r.role, r.geometry, r.route, r.network, r.name, r.ref, r.is_old))
        for r in jobs.route_member_changes(spark, data_dir).collect()
    }
    exp = {m + (True,) for m in m0 - m1} | {m + (False,) for m in m1 - m0}
    assert got == exp
    feed = read_table(spark, data_dir, "element_changes").collect()
    rel_ids = {r.element_id for r in feed if r.element_type == "relation"}
    way_ids = {r.element_id for r in feed if r.element_type == "way"}
    node_ids = {r.element_id for r in feed if r.element_type == "node"}
    lists = {}
    for st in (s0, s1):
        for w in st.ways.select("way_id", "node_ids").collect():
            lists.setdefault(w.way_id, set()).update(w.node_ids or [])
    touched_way = way_ids | {w for w, ns in lists.items() if ns & node_ids}
    same = m0 & m1
    exp_noop = {
        (m[0], m[1], m[2]) for m in same if m[0] in rel_ids or m[1] in touched_way
    }
    got_noop = {(r.relation_id, r.osm_id, r.role) for r in jobs.noop_route_changes(spark, data_dir).collect()}
    assert got_noop == exp_noop


def test_highway_change_log(spark, states):
    data_dir, _, _, roads, s0, s1 = states
    h0 = {r.osm_id: normalise(tuple(r)) for r in FacilityBuild(s0, roads).highways.collect()}
    h1 = {r.osm_id: normalise(tuple(r)) for r in FacilityBuild(s1, roads).highways.collect()}
    exp = {}
    for k in set(h0) | set(h1):
        if k not in h0:
            exp[k] = "insert"
        elif k not in h1:
            exp[k] = "delete"
        elif h0[k] != h1[k]:
            exp[k] = "update"
    got = {r.osm_id: r.change for r in jobs.highway_change_log(spark, data_dir).collect()}
    assert got == exp


def test_facility_delta_equals_full_difference(spark, states):
    data_dir, _, _, roads, s0, s1 = states
    f0 = set(spark_rows(FacilityBuild(s0, roads).features))
    f1 = set(spark_rows(FacilityBuild(s1, roads).features))
    got = spark_rows(jobs.facility_delta(spark, data_dir))
    exp = sorted([("removed",) + r for r in f0 - f1] + [("added",) + r for r in f1 - f0], key=repr)
    assert got == exp


def segments(coords):
    out = set()
    for a, b in zip(coords, coords[1:]):
        out.add((a, b) if a <= b else (b, a))
    return out


def test_impacted_lines_by_segments(spark, states):
    data_dir, b0, *_ = states
    changes = [r for r in jobs.route_member_changes(spark, data_dir).collect() if r.geometry is not None]
    lines = {r.id: segments([(p.x, p.y) for p in r.geometry]) for r in b0.lines.collect()}
    exp = set()
    for c in changes:
        segs = segments([(p.x, p.y) for p in c.geometry])
        if not segs:
            continue
        for lid, lsegs in lines.items():
            if segs <= lsegs:
                exp.add(lid)
    got = {r.id for r in jobs.impacted_route_lines(spark, data_dir).collect()}
    assert got == exp
    on_lines = {(r.relation_id, r.osm_id, r.role, r.line_id) for r in jobs.members_on_lines(spark, data_dir).collect()}
    exp_on = set()
    for m in b0.members.filter("type = 1 AND geometry IS NOT NULL").collect():
        segs = segments([(p.x, p.y) for p in m.geometry])
        for lid in exp:
            if segs and segs <= lines[lid]:
                exp_on.add((m.relation_id, m.osm_id, m.role, lid))
    assert on_lines == exp_on


def test_expired_tiles_equal_full_multiset_difference(spark, states):
    data_dir, b0, b1, *_ = states
    zooms = [6, 10, 13, 14]
    cols = ["zoom", "tile_x", "tile_y", "geometry", "bicycle_network", "bicycle_name", "bicycle_ref",
            "hiking_network", "hiking_name", "hiking_ref"]
    t0 = spark_rows(layers.route_tile_features(b0.pyramid, zooms).select(*cols), 9)
    t1 = spark_rows(layers.route_tile_features(b1.pyramid, zooms).select(*cols), 9)
    from collections import Counter

    c0, c1 = Counter(t0), Counter(t1)
    tiles = {r[:3] for r in (c0 - c1) + (c1 - c0)}
    got = {(r.zoom, r.tile_x, r.tile_y) for r in jobs.expired_tiles(spark, data_dir, zooms).collect()}
    assert got == tiles


def test_rerender_plan_covers_both_layers(spark, states):
    """Facility tiles equal the multiset difference of both builds; each tile has its number of requests."""
    data_dir, _, _, roads, s0, s1 = states
    from collections import Counter

    tiles = [
        Counter(spark_rows(layers.facility_tile_features(FacilityBuild(s, roads).features, [11, 14]), 9)) for s in (s0, s1)
    ]
    expected = {r[:3] for r in (tiles[0] - tiles[1]) + (tiles[1] - tiles[0])}
    requests = read_table(spark, data_dir, "tile_requests")
    asked = {tuple(r)[:4]: r.n_requests for r in layers.requested_tiles(requests).collect()}
    plan = jobs.rerender_plan(spark, data_dir).collect()
    assert {(r.zoom, r.tile_x, r.tile_y) for r in plan if r.layer == "facilities" and r.zoom in (11, 14)} == expected
    assert {r.layer for r in plan} == {"routes", "facilities"}
    assert all(r.n_requests == asked.get(tuple(r)[:4], 0) for r in plan)
