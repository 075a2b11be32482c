"""Reports and filters over merged lines and facility features, against sums over a few made-up rows."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from compare import spark_rows
from test_layers import plain_tiles

from trailmap.plans import facilities, layers, route_lines
from trailmap.sources.schemas import FACILITY_COLUMNS, ROUTE_ATTRIBUTES

LINE = "geometry array<struct<x: double, y: double>>"
ATTRIBUTES = ", ".join(f"{c} {'int' if c.endswith('network') else 'string'}" for c in ROUTE_ATTRIBUTES)
NONE = (None, None, None)

# Id, line, and the attributes of the bicycle and the hiking route.
LINES = [
    (1, [(0.0, 0.0), (20.0, 0.0)], 1, "a", "", *NONE),
    (2, [(0.0, 0.0), (20.0, 0.0), (20.0, 0.001)], 3, "b", "", 4, "c", ""),
    (3, [(0.0, 0.0), (30.0, 40.0)], 4, "b", "", 3, "c", ""),
    (4, [(0.0, 0.0), (5.0, 0.0), (5.0, 5.0), (0.0, 0.0)], *NONE, 4, "", "x"),
    (5, [(9.0, 9.0), (9.0, 12.0)], *NONE, 4, "", "x"),
]


def length(line):
    return sum(math.dist(*pair) for pair in zip(line, line[1:]))


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, f"id long, {LINE}, {ATTRIBUTES}")


def test_length_and_level_filters_are_exact_at_their_limits(lines):
    assert {r.id for r in route_lines.long_route_lines(lines, 20.0).collect()} == {2, 3}
    assert {r.id for r in route_lines.long_route_lines(lines, 50.0).collect()} == set()
    assert {r.id for r in route_lines.important_route_lines(lines, 3).collect()} == {1, 2, 3}
    assert {r.id for r in route_lines.important_route_lines(lines, 1).collect()} == {1}


def test_line_lengths_and_sums(spark, lines):
    measured = {r.id: (r.length_m, r.n_vertices, r.is_ring) for r in route_lines.route_line_lengths(lines).collect()}
    assert measured == {i: (pytest.approx(length(g)), len(g), g[0] == g[-1]) for i, g, *_ in LINES}
    sums = defaultdict(lambda: [0, 0.0])
    for _, g, *attributes in LINES:
        for route, level in (("bicycle", attributes[0]), ("hiking", attributes[3])):
            if level:
                sums[route, level][0] += 1
                sums[route, level][1] += length(g)
    found = {(r.route, r.level): [r.n_lines, r.length_m] for r in route_lines.route_length_by_level(lines).collect()}
    assert found == {key: [n, pytest.approx(m)] for key, (n, m) in sums.items()}
    routes = spark.createDataFrame([(10, *LINES[3][1:]), (11, *LINES[4][1:]), (12, *LINES[4][1:]), (13, *LINES[0][1:])],
                                   f"osm_id long, {LINE}, {ATTRIBUTES}")
    groups = spark_rows(route_lines.merge_group_sizes(routes, lines))
    assert groups == sorted([(*LINES[3][2:], 3, 2, 1), (*LINES[0][2:], 1, 1, 0)], key=repr)


def test_facility_sums_and_tiles(spark):
    rows = [
        (1, LINES[0][1], "residential", None, None, "lane", 1, "track", 1),
        (1, LINES[0][1], "construction", None, None, "lane", 1, "track", 1),
        (2, LINES[2][1], "cycleway", "cycleway", 1, None, None, None, None),
        (3, [(-5000.0, 10.0), (5000.0, 10.0)], "primary", None, None, None, 0, "lane", 1),
    ]
    types = {"osm_id": "long", "geometry": LINE.removeprefix("geometry ")}
    types |= {c: "short" for c in FACILITY_COLUMNS if c.startswith("access")}
    features = spark.createDataFrame(rows, ", ".join(f"{c} {types.get(c, 'string')}" for c in FACILITY_COLUMNS))
    found = {(r.side, r.facility): (r.n_ways, r.length_m) for r in facilities.facility_length_by_class(features).collect()}
    assert found == {
        ("left", "lane"): (1, 40.0), ("right", "track"): (1, 40.0), ("both", "cycleway"): (1, 50.0),
        ("right", "lane"): (1, 10_000.0),
    }
    tiles = layers.facility_tile_features(features, [8, 11, 14])
    expected = []
    for _, g, highway, *_ in rows:
        xs, ys = zip(*g)
        for zoom in (11, 14):
            expected += [(zoom, x, y, highway) for x, y in plain_tiles((min(xs), min(ys), max(xs), max(ys)), zoom, 16)]
    assert sorted((r.zoom, r.tile_x, r.tile_y, r.highway) for r in tiles.collect()) == sorted(expected)
    counts = defaultdict(int)
    for zoom, x, y, _ in expected:
        counts[zoom, x, y] += 1
    found = layers.tile_feature_counts(tiles).collect()
    assert {(r.zoom, r.tile_x, r.tile_y): (r.n_features, r.n_vertices) for r in found} == {k: (n, 2 * n) for k, n in counts.items()}
