"""Super-routes against a plain walk over relations that hold each other in every way."""

from __future__ import annotations

import os
import random

import pytest

from trailmap import jobs
from trailmap.plans.superroutes import superroute_ways

SCHEMA = (
    "relation_id long, members array<struct<member_type: string, member_id: long, role: string>>, "
    "tags array<struct<key: string, value: string>>"
)


def plain_walk(relations):
    routes = {}
    for r in relations:
        tags = {}
        for key, value in r[2] or []:
            tags.setdefault(key, value)
        if tags.get("type") in ("route", "superroute") and tags.get("route") in ("bicycle", "hiking"):
            routes[r[0]] = (tags, [(m[0], m[1]) for m in r[1] if m[0] and m[1] is not None])
    rows = []
    for start, (tags, members) in routes.items():
        if not any(kind == "relation" for kind, _ in members):
            continue
        seen, level, depth, ways = {start}, [start], 0, {}
        while level:
            below = []
            for stage in level:
                for kind, member in routes[stage][1]:
                    if kind == "way":
                        ways.setdefault(member, depth)
                    if kind == "relation" and member not in seen and routes.get(member, ({},))[0].get("route") == tags["route"]:
                        seen.add(member)
                        below.append(member)
            level, depth = below, depth + 1
        rows += [(start, w, d, tags["route"], *(tags.get(k, "") for k in ("network", "name", "ref"))) for w, d in ways.items()]
    return sorted(rows)


def test_made_up_relations_equal_plain_walk(spark):
    draw, rows = random.Random(3), []
    for i in range(60):
        members = [("relation", draw.randint(0, 65), "")] * draw.choice([0, 1, 1]) + [("relation", draw.randint(0, 65), "x")]
        members = members * draw.choice([0, 1, 1]) + [("way", draw.randint(0, 30), "") for _ in range(draw.randint(0, 3))]
        members += [("node", 5, ""), (None, 7, ""), ("relation", None, ""), ("way", None, "")]
        tags = [("type", draw.choice(["route", "route", "superroute", "site"])), ("route", draw.choice(["bicycle", "bicycle", "hiking", "bus"]))]
        rows.append((i, members, tags + [("name", f"n{i}")] * draw.randint(0, 1)))
    expected = plain_walk(rows)
    assert max(r[2] for r in expected) > 2
    assert sorted(map(tuple, superroute_ways(spark.createDataFrame(rows, SCHEMA)).select(
        "relation_id", "osm_id", "depth", "route", "network", "name", "ref").collect())) == expected


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_extracts_equal_plain_walk(spark, data_root, extract):
    data_dir = os.path.join(data_root, extract)
    rows = [(r.relation_id, r.members, r.tags) for r in jobs.current_relations(spark, data_dir).collect()]
    assert sorted(map(tuple, jobs.superroute_ways(spark, data_dir).collect())) == plain_walk(rows)
