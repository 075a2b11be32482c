"""Box queries, tile assignment and request fan-out against plain loops."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T
from trailmap import jobs
from trailmap.functions.geometry import ORIGIN_M, WORLD_WIDTH_M
from trailmap.plans import layers
from trailmap.sources.schemas import FACILITY_COLUMNS, LINE, ROUTE_ATTRIBUTES

PYRAMID_SCHEMA = T.StructType(
    [T.StructField("zoom", T.IntegerType()), T.StructField("id", T.LongType()), T.StructField("geometry", LINE)]
    + [
        T.StructField(c, T.IntegerType() if c.endswith("network") else T.StringType())
        for c in ROUTE_ATTRIBUTES
    ]
)


def test_box_touching_counts_and_envelope_only(spark):
    rows = [(13, 1, [(0.0, 0.0), (100.0, 100.0)], 1, "a", "", None, None, None)]
    pyramid = spark.createDataFrame(rows, PYRAMID_SCHEMA)
    assert layers.route_layer_box(pyramid, 90, 0, 100, 10, 14).count() == 1
    assert layers.route_layer_box(pyramid, 100, 100, 110, 110, 13).count() == 1
    assert layers.route_layer_box(pyramid, 100.5, 100, 110, 110, 13).count() == 0
    assert layers.route_layer_box(pyramid, 0, 0, 200, 200, 3).count() == 0
    assert layers.route_layer_box(pyramid, 0, 0, 200, 200, 12).count() == 0


def plain_tiles(env, zoom, buffer_px):
    w = WORLD_WIDTH_M / 2**zoom
    b = buffer_px * w / 256
    out = []
    xmin, ymin, xmax, ymax = env
    n = 2**zoom
    tx0 = max(0, int(math.floor((xmin - b + ORIGIN_M) / w)) - 2)
    tx1 = min(n - 1, int(math.floor((xmax + b + ORIGIN_M) / w)) + 2)
    ty0 = max(0, int(math.floor((ORIGIN_M - ymax - b) / w)) - 2)
    ty1 = min(n - 1, int(math.floor((ORIGIN_M - ymin + b) / w)) + 2)
    for tx in range(tx0, tx1 + 1):
        for ty in range(ty0, ty1 + 1):
            x0 = -ORIGIN_M + tx * w
            y1 = ORIGIN_M - ty * w
            box = (x0 - b, (ORIGIN_M - (ty + 1) * w) - b, (x0 + w) + b, y1 + b)
            if xmin <= box[2] and xmax >= box[0] and ymin <= box[3] and ymax >= box[1]:
                out.append((tx, ty))
    return out


def test_tiles_match_plain_loop(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        x, y = rng.uniform(1.2e6, 1.3e6), rng.uniform(6.0e6, 6.1e6)
        coords = [(x, y), (x + rng.uniform(-3000, 3000), y + rng.uniform(-3000, 3000))]
        if i % 10 == 0:
            # Exactly on a zoom-12 tile edge.
            w = WORLD_WIDTH_M / 2**12
            edge = -ORIGIN_M + round((x + ORIGIN_M) / w) * w
            coords = [(edge, y), (edge, y + 10)]
        rows.append((rng.choice([4, 8, 12, 13]), i, coords, 1, "a", "", None, None, None))
    pyramid = spark.createDataFrame(rows, PYRAMID_SCHEMA)
    zooms = [4, 8, 12, 14, 15]
    got = sorted(
        (r.zoom, r.tile_x, r.tile_y, r.geometry[0].x)
        for r in layers.route_tile_features(pyramid, zooms).collect()
    )
    exp = []
    for level, _, coords, *_ in rows:
        env = (min(p[0] for p in coords), min(p[1] for p in coords), max(p[0] for p in coords), max(p[1] for p in coords))
        for z in zooms:
            if min(z, 13) == level:
                exp += [(z, tx, ty, coords[0][0]) for tx, ty in plain_tiles(env, z, 4)]
    assert got == sorted(exp)


def test_viewports_match_one_box_at_a_time(spark, sf01):
    from trailmap.sources.tables import read_table

    requests = read_table(spark, sf01, "tile_requests")
    pyramid = jobs.route_pyramid(spark, sf01).checkpoint()
    got = sorted(
        (r.request_id, r.zoom, tuple((p.x, p.y) for p in r.geometry))
        for r in layers.viewport_route_features(requests, pyramid).collect()
    )
    reqs = layers.request_zooms(requests).join(
        requests.dropDuplicates(["request_id"]).select("request_id", "xmin", "ymin", "xmax", "ymax"), "request_id"
    ).filter((F.col("layer") == "routes") & F.col("valid_box") & (F.col("zoom") >= 4)).collect()
    feats = [
        (r.zoom, tuple((p.x, p.y) for p in r.geometry))
        for r in pyramid.collect()
    ]
    exp = []
    for q in reqs:
        level = min(q.zoom, 13)
        for z, g in feats:
            if z != level:
                continue
            xs = [p[0] for p in g]
            ys = [p[1] for p in g]
            if min(xs) <= q.xmax and max(xs) >= q.xmin and min(ys) <= q.ymax and max(ys) >= q.ymin:
                exp.append((q.request_id, q.zoom, g))
    assert got == sorted(exp)
    assert len(got) > 0


def test_facility_viewports_match_boxes(spark, sf01):
    from trailmap.sources.tables import read_table

    requests = read_table(spark, sf01, "tile_requests")
    feats = jobs.facility_features(spark, sf01).checkpoint()
    got = sorted((r.request_id, r.osm_id, r.highway) for r in layers.viewport_facility_features(requests, feats).collect())
    reqs = layers.request_zooms(requests).join(
        requests.dropDuplicates(["request_id"]).select("request_id", "xmin", "ymin", "xmax", "ymax"), "request_id"
    ).filter((F.col("layer") == "facilities") & F.col("valid_box") & (F.col("zoom") >= 11)).collect()
    rows = [(r.osm_id, r.highway, [(p.x, p.y) for p in r.geometry]) for r in feats.collect()]
    exp = []
    for q in reqs:
        for osm_id, hw, g in rows:
            xs = [p[0] for p in g]
            ys = [p[1] for p in g]
            if min(xs) <= q.xmax and max(xs) >= q.xmin and min(ys) <= q.ymax and max(ys) >= q.ymin:
                exp.append((q.request_id, osm_id, hw))
    assert got == sorted(exp)


def test_popular_tiles_rank_by_count(spark, sf01):
    top = jobs.popular_tiles(spark, sf01, 5).collect()
    by_layer = {}
    for r in top:
        by_layer.setdefault(r.layer, []).append(r)
    for rows in by_layer.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        counts = [r.n_requests for r in rows]
        assert counts == sorted(counts, reverse=True)


def test_hot_boxes_split_without_changing_result(spark, sf01, monkeypatch):
    from trailmap.sources.tables import read_table

    requests = read_table(spark, sf01, "tile_requests")
    pyramid = jobs.route_pyramid(spark, sf01).checkpoint()
    whole = sorted(map(repr, layers.viewport_route_features(requests, pyramid).collect()))
    monkeypatch.setattr(layers, "REQUESTS_PER_SPLIT", 3)
    split = sorted(map(repr, layers.viewport_route_features(requests, pyramid).collect()))
    assert whole == split


def test_boxes_of_any_size_match_plain_loops(spark):
    draw = random.Random(12)
    features = [("one", draw.uniform(-2e7, 2e7), draw.uniform(-2e7, 5e7), 10 ** draw.uniform(0, 7.4)) for _ in range(150)]
    features += [("two", -ORIGIN_M + WORLD_WIDTH_M / 2**9 * draw.randint(1, 9), 0.0, 10.0) for _ in range(20)]
    line = [
        (i, level, [(x, y), (x + size, y + size / 3)]) for i, (level, x, y, size) in enumerate(features)
    ]
    boxes = [("one", x - s, y - s, x + s / 2, y) for _, x, y, s in features[::3]]
    boxes += [(level, -2.1e7, -2.1e7, 2.1e7, 2.1e7) for level in ("one", "two")] + [("one", -1e300, -1e300, 1e300, 1e300)]
    boxes += [("two", -2e7, -5.0, line[-1][2][0][0], 0.0)]
    found = layers.boxes_join_features(
        spark.createDataFrame(boxes, "level string, bxmin double, bymin double, bxmax double, bymax double"),
        layers.with_envelope(
            spark.createDataFrame(line, "id long, level string, geometry array<struct<x: double, y: double>>")
        ),
        F.lit(layers.MAX_GRID_ZOOM),
    )
    expected = [
        (i, *box) for i, level, ((x0, y0), (x1, y1)) in line for box in boxes
        if level == box[0] and x0 <= box[3] and x1 >= box[1] and y0 <= box[4] and y1 >= box[2]
    ]
    assert sorted((r.id, r.level, r.bxmin, r.bymin, r.bxmax, r.bymax) for r in found.collect()) == sorted(expected)
    assert len(expected) > 300


def test_changed_tiles_of_world_wide_lines(spark):
    """Two made-up lines across the world touch over 200 million tiles of zoom 14; each comes once, none is lost."""
    wide = [(-1.99e7, 1.9e7), (1.99e7, -1.9e7)]
    old = [(13, 1, wide, 1, "a", "", None, None, None), (13, 2, [(10.0, 10.0), (20.0, 20.0)], 1, "a", "", None, None, None)]
    new = [(13, 3, wide, 1, "b", "", None, None, None), old[1]]
    tables = [spark.createDataFrame(rows, PYRAMID_SCHEMA) for rows in (old, new)]
    found = layers.changed_route_tiles(*tables, [14]).agg(
        F.count("*"), F.min("tile_x"), F.max("tile_x"), F.min("tile_y"), F.max("tile_y")
    ).first()
    low, high = ((ORIGIN_M + at) / WORLD_WIDTH_M * 2**14 for at in (-1.99e7, 1.99e7))
    top, bottom = ((ORIGIN_M - at) / WORLD_WIDTH_M * 2**14 for at in (1.9e7, -1.9e7))
    wanted = (math.floor(low), math.floor(high), math.floor(top), math.floor(bottom))
    assert tuple(found)[1:] == wanted
    assert found[0] == (wanted[1] - wanted[0] + 1) * (wanted[3] - wanted[2] + 1)


def test_changed_tiles_match_plain_loop(spark):
    rng = random.Random(4)
    rows = []
    for i in range(60):
        x, y = rng.uniform(-2.1e7, 2.1e7), rng.uniform(-2.1e7, 2.1e7)
        size = 10 ** rng.uniform(1, 5)
        rows.append((13, i, [(x, y), (x + rng.uniform(-size, size), y + rng.uniform(-size, size))], 1, "a", "", None, None, None))
    # Boxes that end on the edge of a buffered tile.
    w = WORLD_WIDTH_M / 2**13
    rows.append((13, 60, [(-ORIGIN_M + 5 * w + 4 * w / 256, 9.0), (-ORIGIN_M + 6 * w - 4 * w / 256, 99.0)], 1, "a", "", None, None, None))
    lines, none = spark.createDataFrame(rows, PYRAMID_SCHEMA), spark.createDataFrame([], PYRAMID_SCHEMA)
    found = [tuple(r) for r in layers.changed_route_tiles(none, lines, [13, 14]).collect()]
    expected = set()
    for _, _, g, *_ in rows:
        xs, ys = zip(*g)
        expected |= {(z, *tile) for z in (13, 14) for tile in plain_tiles((min(xs), min(ys), max(xs), max(ys)), z, 4)}
    assert sorted(found) == sorted(expected)


def test_changed_facility_tiles_of_a_world_wide_way(spark):
    """A made-up way across the world turns from a path into a track; its tiles are listed once, others not at all."""
    types = {"osm_id": "long", "geometry": "array<struct<x: double, y: double>>"}
    types |= {c: "short" for c in FACILITY_COLUMNS if c.startswith("access")}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in FACILITY_COLUMNS)
    wide, none = [(-1.99e7, 10.0), (1.99e7, -1.9e7)], (None,) * 6
    same = (2, [(10.0, 1e6), (20.0, 1e6)], "path", *none)
    old, new = (spark.createDataFrame([(1, wide, highway, *none), same], schema) for highway in ("path", "track"))
    found = layers.changed_facility_tiles(old, new, [8, 14])
    across, down = (math.floor((ORIGIN_M + at) / WORLD_WIDTH_M * 2**14) for at in (1.99e7, 1.9e7))
    # From the row above the equator, which the buffer reaches, to the lower end.
    assert found.groupBy("zoom").count().collect() == [(14, (2 * across - 2**14 + 2) * (down - 2**13 + 2))]
