"""Route members, ranking and pairing against a plain walk over the raw rows."""

from __future__ import annotations

import os

import brute
import pyarrow.parquet as pq
import pytest
from compare import normalise
from trailmap import jobs


def raw(data_dir, table):
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    nodes = brute.latest(raw(data_dir, "nodes"), "node_id")
    ways = brute.latest(raw(data_dir, "ways"), "way_id")
    relations = brute.latest(raw(data_dir, "relations"), "relation_id")
    members, rels = brute.route_members(relations, ways, nodes)
    best, pairs = brute.best_and_pairs(members)
    return data_dir, members, rels, best, pairs, raw(data_dir, "ways")


def geom(g):
    return None if g is None else tuple((p.x, p.y) for p in g)


def test_route_members(spark, case):
    data_dir, members, *_ = case
    got = {
        (r.relation_id, r.osm_id, r.role, r.type, r.route, r.network, r.name, r.ref, geom(r.geometry))
        for r in jobs.route_members(spark, data_dir).collect()
    }
    assert {normalise(m) for m in got} == {normalise(m) for m in members}


def test_best_network_and_way_routes(spark, case):
    data_dir, _, _, best, pairs, _ = case
    got_best = {(r.osm_id, r.route): (r.network, r.name, r.ref) for r in jobs.best_network(spark, data_dir).collect()}
    assert got_best == {k: v[0:1] + v[2:4] for k, v in best.items()}
    got = {}
    for r in jobs.way_routes(spark, data_dir).collect():
        got[r.osm_id] = (
            (r.bicycle_network, r.bicycle_name, r.bicycle_ref),
            (r.hiking_network, r.hiking_name, r.hiking_ref),
            normalise(geom(r.geometry)),
        )
    exp = {
        osm: (row.get("bicycle", (None, None, None)), row.get("hiking", (None, None, None)), normalise(row["geometry"]))
        for osm, row in pairs.items()
    }
    assert got == exp
    shared = {r.osm_id for r in jobs.shared_mode_ways(spark, data_dir).collect()}
    assert shared == {o for o, row in pairs.items() if "bicycle" in row and "hiking" in row}


def test_relation_lengths_and_orphans(spark, case):
    data_dir, members, rels, _, _, raw_ways = case
    got = {r.relation_id: r for r in jobs.route_relation_lengths(spark, data_dir).collect()}
    assert set(got) == set(rels)
    for rid in rels:
        ways = {}
        for m in members:
            if m[0] == rid and m[3] == 1:
                ways[m[1]] = m[8]
        r = got[rid]
        assert r.n_way_members == len(ways)
        assert r.n_without_geometry == sum(1 for g in ways.values() if g is None)
        total = sum(brute.length(list(g)) for g in ways.values() if g is not None)
        assert abs(r.length_m - total) < 1e-6 * max(1.0, total)
    known = {w["way_id"] for w in raw_ways}
    orphans = {(r.relation_id, r.osm_id, r.role, r.reason) for r in jobs.orphan_route_members(spark, data_dir).collect()}
    exp = {
        (m[0], m[1], m[2], "absent" if m[1] not in known else "no_geometry")
        for m in members
        if m[3] == 1 and m[8] is None
    }
    assert orphans == exp
