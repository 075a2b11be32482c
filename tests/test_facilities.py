"""Facility rules: hand-worked cases and the exhaustive tag cross product."""

from __future__ import annotations

import itertools

import brute
from pyspark.sql import types as T
from trailmap.plans import facilities as fac
from trailmap.sources.schemas import LINE

HIGHWAY_SCHEMA = T.StructType(
    [T.StructField("osm_id", T.LongType()), T.StructField("geometry", LINE)]
    + [T.StructField(c, T.StringType()) for c in fac.HIGHWAY_TAG_COLUMNS]
)
LINE_0 = [(0.0, 0.0), (10.0, 0.0)]


def highway(osm_id, **tags):
    row = {c: "" for c in fac.HIGHWAY_TAG_COLUMNS}
    row["highway"] = "residential"
    row.update({k: v for k, v in tags.items()})
    return (osm_id, LINE_0, *[row[c] for c in fac.HIGHWAY_TAG_COLUMNS])


# (tags, left (facility, access), right (facility, access), has any side row, in the layer)
HAND_CASES = [
    ({}, (None, -1), (None, 1), False),
    ({"cycleway": "lane"}, ("lane", -1), ("lane", 1), True),
    ({"cycleway": "lane", "oneway": "yes"}, (None, 0), ("lane", 1), True),
    ({"cycleway": "lane", "oneway": "yes", "oneway_bicycle": "no"}, ("lane", -1), ("lane", 1), True),
    ({"cycleway": "lane", "oneway": "-1"}, ("lane", -1), ("lane", 1), True),
    ({"cycleway": "opposite_lane", "oneway": "yes"}, ("lane", -1), (None, 1), True),
    ({"cycleway": "opposite", "oneway": "yes"}, (None, -1), (None, 1), False),
    ({"cycleway_left": "track"}, ("track", 1), (None, 1), True),
    ({"cycleway_right": "opposite_track"}, (None, -1), ("track", -1), True),
    ({"cycleway_right": "share_busway", "cycleway": "lane"}, ("lane", -1), ("busway", 1), True),
    ({"cycleway_left": "no", "cycleway": "lane"}, ("lane", -1), ("lane", 1), True),
    ({"cycleway_both": "no", "cycleway": "lane"}, (None, -1), (None, 1), False),
    ({"cycleway_left": "opposite", "cycleway": "track"}, ("track", -1), ("track", 1), True),
    ({"highway": "trunk", "junction": "roundabout", "cycleway": "track"}, (None, 0), ("track", 1), True),
    ({"highway": "footway", "bicycle": "yes"}, ("pedestrian", -1), ("pedestrian", 1), True),
    ({"highway": "path", "bicycle": "designated", "oneway": "yes"}, (None, 0), ("pedestrian", 1), True),
    ({"highway": "footway", "cycleway_right": "lane"}, (None, None), ("lane", 1), True),
    ({"highway": "steps", "ramp_bicycle": "yes"}, (None, -1), (None, 1), False),
]


def test_hand_worked_sides(spark):
    rows = [highway(i + 1, **tags) for i, (tags, *_rest) in enumerate(HAND_CASES)]
    rows.append(highway(100, highway="footway"))
    df = spark.createDataFrame(rows, HIGHWAY_SCHEMA)
    got = {r.osm_id: r for r in fac.way_facilities(df).collect()}
    kept = {r.osm_id for r in fac.ways_with_facility(df).collect()}
    assert 100 not in got
    for i, (tags, left, right, in_layer) in enumerate(HAND_CASES):
        r = got[i + 1]
        assert (r.facility_left, r.access_left) == left, tags
        assert (r.facility_right, r.access_right) == right, tags
        assert ((i + 1) in kept) == in_layer, tags


def test_dedicated_cycleway_ignores_side_tags(spark):
    rows = [
        highway(1, highway="cycleway", cycleway_right="lane"),
        highway(2, highway="cycleway", oneway="yes", oneway_bicycle="no"),
        highway(3, highway="cycleway", junction="roundabout"),
    ]
    df = spark.createDataFrame(rows, HIGHWAY_SCHEMA)
    roads = spark.createDataFrame([(1, "cycleway"), (2, "cycleway"), (3, "cycleway")], "osm_id long, highway string")
    feats = {r.osm_id: r for r in fac.facility_features(df, roads).collect()}
    assert len(feats) == 3
    assert feats[1].facility == "cycleway" and feats[1].access is None
    assert feats[1].facility_left is None and feats[1].facility_right is None
    assert feats[2].access == 1
    assert feats[3].access == 1


def test_road_table_decides_class_and_membership(spark):
    rows = [highway(1, cycleway="lane"), highway(2, cycleway="lane")]
    df = spark.createDataFrame(rows, HIGHWAY_SCHEMA)
    roads = spark.createDataFrame(
        [(1, "secondary"), (1, "construction"), (1, "secondary"), (3, "primary")],
        "osm_id long, highway string",
    )
    feats = sorted((r.osm_id, r.highway) for r in fac.sided_facility_features(df, roads).collect())
    assert feats == [(1, "construction"), (1, "secondary")]


VALUES = ["", "lane", "opposite_lane", "track", "opposite", "share_busway", "no", "Lane", "separate"]


def test_exhaustive_cross_product(spark):
    """Every combination of the side tags and one-way settings against the plain rules."""
    rows = []
    combos = list(
        itertools.product(
            ["residential", "footway", "steps", "cycleway"],
            ["", "yes"],
            ["", "yes", "-1"],
            ["", "no"],
            VALUES,
            VALUES,
            VALUES,
            ["", "no", "track"],
        )
    )
    for i, (hw, bike, oneway, ob, cw, left, right, both) in enumerate(combos):
        rows.append(
            highway(
                i, highway=hw, bicycle=bike, oneway=oneway, oneway_bicycle=ob, cycleway=cw,
                cycleway_left=left, cycleway_right=right, cycleway_both=both, ramp_bicycle=bike,
            )
        )
    df = spark.createDataFrame(rows, HIGHWAY_SCHEMA)
    got = {(r.osm_id, r.side): (r.facility, r.access) for r in fac.resolved_sides(df).collect()}
    cands = {}
    for r in fac.side_candidates(df).collect():
        cands.setdefault(r.osm_id, set()).add((r.side, r.priority, r.facility, r.access))
    expected = {}
    for row in rows:
        h = dict(zip(["osm_id", "geometry", *fac.HIGHWAY_TAG_COLUMNS], row))
        c = brute.classify(h)
        assert cands.get(h["osm_id"], set()) == set(c), h
        for side, value in brute.resolve(c).items():
            expected[(h["osm_id"], side)] = value
    assert got == expected


def test_side_tags_that_contradict_the_generic_tag(spark):
    cases = [
        ({"cycleway_right": "no", "cycleway": "lane"}, [("right", "no", "lane", "none", "lane")]),
        ({"cycleway_right": "track", "cycleway_both": "lane", "cycleway": "no"}, [("right", "track", "lane", "track", "lane")]),
        ({"cycleway_left": "lane", "cycleway_right": "lane", "cycleway": "none"},
         [("left", "lane", "none", "lane", "none"), ("right", "lane", "none", "lane", "none")]),
        ({"cycleway_right": "lane", "cycleway": "lane"}, []),
        ({"cycleway_right": "sidepath?", "cycleway": "lane"}, []),
        ({"cycleway_right": "lane"}, []),
        ({"cycleway_left": "track", "cycleway": "lane", "oneway": "yes"}, []),
        ({"cycleway_right": "no", "cycleway": "lane", "highway": "cycleway"}, []),
    ]
    df = spark.createDataFrame([highway(i, **tags) for i, (tags, _) in enumerate(cases)], HIGHWAY_SCHEMA)
    expected = sorted((i, *row) for i, (_, rows) in enumerate(cases) for row in rows)
    assert sorted(map(tuple, fac.facility_conflicts(df).collect())) == expected
