"""Douglas-Peucker and the zoom cascade: hand-worked lines and random lines."""

from __future__ import annotations

import random

import brute
from pyspark.sql import types as T
from trailmap.operators.simplify import build_pyramid, simplify_lines
from trailmap.plans.route_lines import pyramid_zoom_counts
from trailmap.sources.schemas import LINE, ROUTE_ATTRIBUTES

SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("geometry", LINE)]
    + [
        T.StructField(c, T.IntegerType() if c.endswith("network") else T.StringType())
        for c in ROUTE_ATTRIBUTES
    ]
)


def line_row(i, coords, level=1):
    return (i, [(float(x), float(y)) for x, y in coords], level, "n", "r", None, None, None)


def zooms_of(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = {}
    for r in build_pyramid(df, ROUTE_ATTRIBUTES).collect():
        out.setdefault(r.id, {})[r.zoom] = [(p.x, p.y) for p in r.geometry]
    return out


def test_hand_worked_cascade(spark):
    rows = [
        line_row(1, [(0, 0), (20, 0)]),
        line_row(2, [(0, 0), (21, 0)]),
        line_row(3, [(0, 0), (40, 30), (80, 0)]),
        line_row(4, [(0, 0), (12, 9), (24, 0), (36, 9), (48, 0), (60, 9), (72, 0)]),
        line_row(5, [(0, 0), (0, 6), (6, 6), (6, 0), (0, 0)]),
        line_row(6, [(0, 0), (2000, 0)]),
        line_row(7, [(0, 0), (3000, 0)], 1),
        line_row(8, [(0, 0), (3000, 0)], 2),
        line_row(9, [(0, 0), (3000, 0)], 3),
        line_row(10, [(0, 0), (3000, 0)], 4),
    ]
    got = zooms_of(spark, rows)
    levels = {i: sorted(z for z in zs if z < 13) for i, zs in got.items()}
    assert levels[1] == []
    assert levels[2] == [12]
    assert levels[3] == [11, 12] and len(got[3][11]) == 3
    assert levels[4] == [12]
    assert levels[5] == []
    assert levels[6] == [7, 8, 9, 10, 11, 12]
    assert levels[7] == list(range(4, 13))
    assert levels[8] == list(range(5, 13))
    assert levels[9] == list(range(6, 13))
    assert levels[10] == list(range(8, 13))
    assert all(13 in zs for zs in got.values())


def random_line(rng, n):
    x = y = 0.0
    out = []
    for _ in range(n):
        out.append((round(x, 2), round(y, 2)))
        x += rng.uniform(-400, 600)
        y += rng.uniform(-500, 500)
    if rng.random() < 0.2 and n > 3:
        out.append(out[0])
    return out


def test_random_lines_match_plain_recursion(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        rows.append(line_row(i, random_line(rng, rng.randint(2, 60)), rng.choice([1, 2, 3, 4, None])))
    got = zooms_of(spark, rows)
    for row in rows:
        coords = [tuple(p) for p in row[1]]
        exp = brute.pyramid(coords, row[2], row[5])
        exp[13] = coords
        assert got.get(row[0]) == exp


def test_simplify_drops_collapsed_rings(spark):
    rows = [line_row(1, [(0, 0), (0, 6), (6, 6), (6, 0), (0, 0)]), line_row(2, [(0, 0), (50, 1), (100, 0)])]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.id: [(p.x, p.y) for p in r.geometry] for r in simplify_lines(df, 10.0).collect()}
    assert got == {2: [(0.0, 0.0), (100.0, 0.0)]}


def test_zoom_counts_never_grow_downwards(spark):
    rng = random.Random(9)
    rows = [line_row(i, random_line(rng, rng.randint(2, 40)), rng.choice([1, 2, 3, 4])) for i in range(200)]
    df = spark.createDataFrame(rows, SCHEMA)
    counts = sorted(pyramid_zoom_counts(build_pyramid(df, ROUTE_ATTRIBUTES)).collect(), key=lambda r: r.zoom)
    assert [r.zoom for r in counts] == list(range(4, 14))
    for lower, upper in zip(counts, counts[1:]):
        assert lower.n_lines <= upper.n_lines
        assert lower.n_vertices <= upper.n_vertices
        assert lower.length_m <= upper.length_m + 1e-6
