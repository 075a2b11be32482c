"""Line merge: hand-worked cases, randomised networks against the plain walk, laws."""

from __future__ import annotations

import random

import brute
from pyspark.sql import functions as F
from pyspark.sql import types as T
from trailmap.operators.linemerge import _double, merge_lines
from trailmap.sources.schemas import LINE

SCHEMA = T.StructType(
    [
        T.StructField("osm_id", T.LongType()),
        T.StructField("geometry", LINE),
        T.StructField("name", T.StringType()),
        T.StructField("level", T.IntegerType()),
    ]
)


def run(spark, ways):
    df = spark.createDataFrame(ways, SCHEMA)
    lines, membership = merge_lines(df, "osm_id", "geometry", ["name", "level"])
    got = {r.id: ([(p.x, p.y) for p in r.geometry], (r.name, r.level)) for r in lines.collect()}
    members = {r.osm_id: r.line_id for r in membership.collect()}
    return got, members


def expected(ways):
    return brute.merge_lines((w[0], w[1], (w[2], w[3])) for w in ways)


def pts(*xy):
    return [(float(x), float(y)) for x, y in xy]


def test_reversed_neighbours_join_with_smallest_id(spark):
    ways = [(7, pts((0, 0), (10, 0)), "a", 1), (3, pts((20, 0), (10, 0)), "a", 1)]
    got, members = run(spark, ways)
    assert got == {3: (pts((0, 0), (10, 0), (20, 0)), ("a", 1))}
    assert members == {7: 3, 3: 3}


def test_different_attributes_do_not_join(spark):
    ways = [(7, pts((0, 0), (10, 0)), "a", 1), (3, pts((20, 0), (10, 0)), "b", 1)]
    got, _ = run(spark, ways)
    assert len(got) == 2


def test_null_and_empty_names_are_different_groups(spark):
    ways = [(1, pts((0, 0), (10, 0)), None, 1), (2, pts((10, 0), (20, 0)), "", 1),
            (3, pts((20, 0), (30, 0)), "", 1), (4, pts((-10, 0), (0, 0)), None, 1)]
    got, _ = run(spark, ways)
    assert sorted(got) == [1, 2]
    assert got[1][1] == (None, 1) and got[2][1] == ("", 1)


def test_three_ends_stop_every_line(spark):
    ways = [(1, pts((0, 0), (10, 0)), "a", 1), (2, pts((10, 0), (20, 0)), "a", 1),
            (3, pts((10, 0), (10, 10)), "a", 1)]
    got, _ = run(spark, ways)
    assert len(got) == 3


def test_interior_crossing_does_not_join(spark):
    ways = [(1, pts((0, 0), (10, 0), (20, 0)), "a", 1), (2, pts((10, -10), (10, 0), (10, 10)), "a", 1)]
    got, _ = run(spark, ways)
    assert len(got) == 2


def test_triangle_becomes_ring_at_smallest_vertex(spark):
    ways = [(5, pts((10, 0), (5, 8)), "a", 1), (6, pts((5, 8), (0, 0)), "a", 1),
            (9, pts((10, 0), (0, 0)), "a", 1)]
    got, _ = run(spark, ways)
    assert got == {5: (pts((0, 0), (5, 8), (10, 0), (0, 0)), ("a", 1))}


def test_closed_way_with_tail_gives_two_lines(spark):
    ways = [(1, pts((0, 0), (10, 0), (10, 10), (0, 0)), "a", 1), (2, pts((0, 0), (-10, 0)), "a", 1)]
    got, _ = run(spark, ways)
    assert len(got) == 2


def test_loop_that_closes_on_a_junction_keeps_its_start(spark):
    loop = pts((10, 0), (0, 5), (5, 10), (10, 0))
    got, _ = run(spark, [(1, loop, "a", 1), (2, pts((20, 0), (10, 0)), "a", 1)])
    assert got == {1: (loop, ("a", 1)), 2: (pts((10, 0), (20, 0)), ("a", 1))}


def test_finished_states_do_not_gather_in_one_task(spark):
    finished = spark.range(4000).selectExpr(
        "id as d", "if(id = 1, 0L, null) as nxt", "id = 0 as has_pred", "1L as hops",
        "if(id = 1, null, id) as tail", "id as m", "0L as f", "cast(null as long) as s",
    )
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        sizes = [r["count"] for r in _double(finished).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 4000 and max(sizes) < 1000


def test_zero_length_way_at_joint_is_ignored(spark):
    ways = [(1, pts((0, 0), (10, 0)), "a", 1), (2, pts((10, 0), (10, 0)), "a", 1),
            (3, pts((10, 0), (20, 0)), "a", 1)]
    got, members = run(spark, ways)
    assert got == {1: (pts((0, 0), (10, 0), (20, 0)), ("a", 1))}
    assert 2 not in members


def test_repeated_vertices_are_dropped(spark):
    ways = [(1, pts((0, 0), (0, 0), (10, 0), (10, 0)), "a", 1)]
    got, _ = run(spark, ways)
    assert got == {1: (pts((0, 0), (10, 0)), ("a", 1))}


def test_long_shuffled_chain_is_one_line(spark):
    n = 10000
    rng = random.Random(3)
    ids = list(range(1, n + 1))
    rng.shuffle(ids)
    ways = []
    for i, wid in enumerate(ids):
        a, b = (float(i), 0.0), (float(i + 1), 0.0)
        ways.append((wid, [b, a] if rng.random() < 0.5 else [a, b], "chain", 2))
    got, members = run(spark, ways)
    assert list(got) == [1]
    assert len(got[1][0]) == n + 1
    assert set(members.values()) == {1}


def random_network(rng, group, base_id, size):
    """A few ways on a small grid, so junctions, rings and crossings all occur."""
    ways = []
    for k in range(size):
        n = rng.randint(2, 4)
        pts_ = [(float(rng.randint(0, 4)), float(rng.randint(0, 4))) for _ in range(n)]
        if rng.random() < 0.15:
            pts_.append(pts_[0])
        ways.append((base_id + k, pts_, group[0], group[1]))
    return ways


def test_random_networks_match_plain_walk(spark):
    rng = random.Random(11)
    ways = []
    for g in range(300):
        group = (rng.choice(["a", "b", ""]) + str(g) if g % 7 else None, rng.choice([1, 2, None]))
        ways += random_network(rng, group, g * 100, rng.randint(1, 9))
    got, members = run(spark, ways)
    assert got == expected(ways)
    # Each used way appears in exactly one line, and line ids are the smallest way ids.
    by_line = {}
    for w, line in members.items():
        by_line.setdefault(line, []).append(w)
    assert all(line == min(ws) for line, ws in by_line.items())
    assert set(by_line) == set(got)


def test_order_direction_and_partitioning_do_not_matter(spark):
    rng = random.Random(5)
    ways = []
    for g in range(100):
        ways += random_network(rng, (f"g{g}", 1), g * 100, rng.randint(2, 8))
    first, _ = run(spark, ways)
    flipped = [(w, list(reversed(c)) if rng.random() < 0.5 else c, n, l) for w, c, n, l in ways]
    rng.shuffle(flipped)
    df = spark.createDataFrame(flipped, SCHEMA).repartition(7)
    lines, _ = merge_lines(df, "osm_id", "geometry", ["name", "level"])
    second = {r.id: ([(p.x, p.y) for p in r.geometry], (r.name, r.level)) for r in lines.collect()}
    assert first == second


def test_length_is_conserved(spark):
    rng = random.Random(8)
    ways = []
    for g in range(50):
        ways += random_network(rng, (f"g{g}", 1), g * 100, rng.randint(2, 8))
    got, _ = run(spark, ways)
    total_in = sum(brute.length(brute.clean(c)) for _, c, _, _ in ways)
    total_out = sum(brute.length(c) for c, _ in got.values())
    assert abs(total_in - total_out) < 1e-6


def test_partial_merge_counts_ends_over_the_whole_group(spark):
    """Ways A and B meet C at a junction; only A and B (with their neighbours) are
    merged again, and the junction must still stop them."""
    full = [
        (1, pts((0, 0), (10, 0)), "g", 1),      # A
        (2, pts((10, 0), (20, 0)), "g", 1),     # B
        (3, pts((10, 0), (10, 10)), "g", 1),    # C, left out of the partial merge
        (4, pts((-10, 0), (0, 0)), "g", 1),     # next to A
        (5, pts((20, 0), (30, 0)), "g", 1),     # next to B
    ]
    subset = [w for w in full if w[0] != 3]
    df_full = spark.createDataFrame(full, SCHEMA)
    ends = {}
    for _, c, name, level in full:
        for p in (c[0], c[-1]):
            ends[(name, level, p)] = ends.get((name, level, p), 0) + 1
    degrees = spark.createDataFrame(
        [(n, lv, {"x": p[0], "y": p[1]}, d) for (n, lv, p), d in ends.items()],
        "name string, level int, p struct<x:double,y:double>, deg long",
    )
    lines, _ = merge_lines(spark.createDataFrame(subset, SCHEMA), "osm_id", "geometry", ["name", "level"], degrees)
    got = {r.id: [(p.x, p.y) for p in r.geometry] for r in lines.collect()}
    exp = {k: v[0] for k, v in expected(full).items() if k != 3}
    assert got == exp
    naive, _ = merge_lines(spark.createDataFrame(subset, SCHEMA), "osm_id", "geometry", ["name", "level"])
    assert naive.count() == 1
    assert df_full.count() == 5
