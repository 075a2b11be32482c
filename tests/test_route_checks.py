"""Parts and gaps of route relations against plain loops over every pair of ways."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest
from compare import spark_rows

from trailmap import jobs
from trailmap.plans.route_checks import duplicate_routes, route_gaps, route_parts

SCHEMA = "relation_id long, osm_id long, role string, type int, geometry array<struct<x: double, y: double>>"


def made_up_members():
    """Relations on a coarse grid with shifted ends, rings, repeated members, and members without a line."""
    draw, rows = random.Random(9), []
    for way in range(160):
        relation, x, y = way % 3, draw.randint(0, 12) * 40.0, draw.randint(0, 12) * 40.0
        line = [(x, y), (x + 20, y), (x + draw.choice([40, 41, 44.9, 45]), y + draw.choice([0, 0, 40, 3]))]
        line = line + [line[0]] if way % 17 == 0 else line
        rows.append((relation, way, "", 1, line))
    rows += [(r, w, "forward", t, g) for r, w, _, t, g in rows[:20]]
    return [*rows, (0, 900, "", 1, None), (0, 901, "", 0, None), (7, 902, "", 1, None)]


def ways_of(rows):
    found = {}
    for r in rows:
        if r[3] == 1 and r[4]:
            found.setdefault(r[0], {})[r[1]] = [tuple(p) for p in r[4]]
    return found


def plain_parts(rows):
    out = []
    for relation, ways in ways_of(rows).items():
        part = {w: w for w in ways}
        changed = True
        while changed:
            changed = False
            for a, b in combinations(ways, 2):
                if part[a] != part[b] and set(ways[a]) & set(ways[b]):
                    part[a] = part[b] = min(part[a], part[b])
                    changed = True
        for p in set(part.values()):
            own = [ways[w] for w in ways if part[w] == p]
            out.append((relation, p, len(own), round(sum(math.dist(*s) for g in own for s in zip(g, g[1:])), 6)))
    return sorted(out, key=repr)


def plain_gaps(rows, metres):
    out = []
    for relation, ways in ways_of(rows).items():
        ends = {w: [] if g[0] == g[-1] else [g[0], g[-1]] for w, g in ways.items()}
        loose = {(w, p) for w in ways for p in ends[w] if not any(p in ways[o] for o in ways if o != w)}
        for a, b in combinations(sorted(ways), 2):
            near = [
                math.dist(p, q) for p in ends[a] for q in ends[b]
                if 0 < math.dist(p, q) <= metres and ((a, p) in loose or (b, q) in loose)
            ]
            if near:
                out.append((relation, a, b, round(min(near), 6)))
    return sorted(out, key=repr)


def test_made_up_routes_equal_plain_loops(spark):
    rows = made_up_members()
    members = spark.createDataFrame(rows, SCHEMA)
    assert spark_rows(route_parts(members)) == plain_parts(rows)
    gaps = plain_gaps(rows, 5.0)
    assert len(gaps) > 10 and spark_rows(route_gaps(members)) == gaps


def test_extracts_equal_plain_loops(spark, sf001):
    rows = [(r.relation_id, r.osm_id, r.role, r.type, r.geometry) for r in jobs._joint_members(spark, sf001).collect()]
    found, plain = spark_rows(jobs.route_parts(spark, sf001)), plain_parts(rows)
    assert [r[:3] for r in found] == [r[:3] for r in plain]
    assert [r[3] for r in found] == pytest.approx([r[3] for r in plain])
    assert spark_rows(jobs.route_gaps(spark, sf001)) == plain_gaps(rows, 5.0)


def plain_duplicates(rows, min_share):
    kind, out = {r[0]: r[5] for r in rows}, []
    lengths = {r: {w: sum(math.dist(*s) for s in zip(g, g[1:])) for w, g in ws.items()} for r, ws in ways_of(rows).items()}
    for a, b in combinations(sorted(lengths), 2):
        joint = lengths[a] | lengths[b]
        shared = sum(m for w, m in lengths[a].items() if w in lengths[b])
        if kind[a] == kind[b] and shared > 0 and shared / sum(joint.values()) >= min_share:
            out.append((a, b, kind[a], round(shared, 6), round(shared / sum(joint.values()), 6)))
    return out


@pytest.mark.parametrize("min_share", [0.8, 0.5, 0.1])
def test_duplicate_routes_equal_plain_comparison(spark, min_share):
    """Made-up routes: variants of a few originals, all of them over one common street."""
    draw, rows = random.Random(4), []
    lines = {w: [(0.0, 0.0), (draw.choice([0.0, 10.0, 25.5, 300.1]), 0.0)] for w in range(400)}
    for relation in range(60):
        own = range(relation % 12 * 30, relation % 12 * 30 + draw.choice([1, 5, 30]))
        listed = [w for w in own if draw.random() < 0.95] + [399] * 2
        rows += [(relation, w, "", 1, lines[w], "hiking" if relation % 5 == 0 else "bicycle") for w in listed]
    expected = plain_duplicates(rows, min_share)
    found = duplicate_routes(spark.createDataFrame(rows, SCHEMA + ", route string"), min_share)
    assert len(expected) > 5 and spark_rows(found) == sorted(expected, key=repr)


def test_same_ways_share_everything(spark, sf01):
    shares = [r.share for r in jobs.duplicate_routes(spark, sf01).collect()]
    assert shares and max(shares) == 1.0


def test_facility_coverage_equals_plain_sums(spark, sf001):
    members = jobs.route_members(spark, sf001).where("route = 'bicycle'").collect()
    rows = [(r.relation_id, r.osm_id, r.role, r.type, r.geometry) for r in members]
    features = {}
    for f in jobs.facility_features(spark, sf001).collect():
        features.setdefault(f.osm_id, set()).add(f.facility)
    ways, expected = ways_of(rows), []
    for r in jobs.route_relations(spark, sf001).where("route = 'bicycle'").collect():
        sizes = {w: sum(math.dist(*s) for s in zip(g, g[1:])) for w, g in ways.get(r.relation_id, {}).items()}
        length = sum(sizes.values())
        facility = sum(m for w, m in sizes.items() if w in features)
        cycleway = sum(m for w, m in sizes.items() if "cycleway" in features.get(w, ()))
        share = round(facility / length, 6) if length else None
        expected.append((r.relation_id, r.network, r.name, round(length, 6), round(facility, 6), round(cycleway, 6), share))
    found = spark_rows(jobs.route_facility_coverage(spark, sf001))
    assert any(r[5] for r in found) and found == sorted(expected, key=repr)
