"""The cycling graph, cycles and one-way traps against plain walks."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
from compare import spark_rows

from trailmap import jobs
from trailmap.operators.cycles import links_on_cycles
from trailmap.plans.cycling_graph import one_way_traps


def reachable(links):
    """Every node that each node reaches, itself included, found one ride at a time."""
    onward, found = defaultdict(set), {}
    for a, b in links:
        onward[a].add(b)
    for start in {n for link in links for n in link}:
        seen, todo = {start}, [start]
        while todo:
            new = onward[todo.pop()] - seen
            seen |= new
            todo += new
        found[start] = seen
    return found


@pytest.mark.parametrize("seed", range(2))
def test_links_on_cycles_equal_plain_search(spark, seed):
    draw = random.Random(seed)
    links = [(draw.randint(0, 40), draw.randint(0, 40)) for _ in range(50)]
    # A long ring whose smallest node has to travel all the way, with a way in and a way out.
    ring = draw.sample(range(100, 112), 12)
    links += [*zip(ring, ring[1:] + ring[:1]), (3, ring[0]), (ring[5], 200), (200, 201)]
    reach = reachable(links)
    expected = sorted({(a, b) for a, b in links if a in reach[b]})
    assert sorted(map(tuple, links_on_cycles(spark.createDataFrame(links, "a long, b long")).collect())) == expected
    assert links_on_cycles(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_graph(build):
    """Pieces of all highways, cut in one pass over all node lists."""
    lists = {w.way_id: w.node_ids for w in build.state.ways.collect()}
    rows, count, ways = [], Counter(), build.highways.collect()
    for way in ways:
        nodes = [n for i, n in enumerate(lists[way.osm_id]) if i == 0 or n != lists[way.osm_id][i - 1]]
        lists[way.osm_id] = nodes
        count.update([*nodes, nodes[0], nodes[-1]])  # ends count twice
    for way in ways:
        nodes, start, piece = lists[way.osm_id], 0, 0
        one_way = (way.oneway == "yes" or way.junction == "roundabout") and way.oneway_bicycle != "no"
        for at in range(1, len(nodes)):
            if count[nodes[at]] > 1:
                piece += 1
                points = way.geometry[start : at + 1]
                length = sum(((p.x - q.x) ** 2 + (p.y - q.y) ** 2) ** 0.5 for p, q in zip(points, points[1:]))
                rows.append((way.osm_id, piece, True, nodes[start], nodes[at], round(length, 6)))
                if not one_way:
                    rows.append((way.osm_id, piece, False, nodes[at], nodes[start], round(length, 6)))
                start = at
    return sorted(rows, key=repr)


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
def test_extracts_equal_plain_graph_and_search(spark, data_root, extract):
    data_dir = os.path.join(data_root, extract)
    expected = plain_graph(jobs._facility_build(spark, data_dir))
    assert expected and spark_rows(jobs.cycling_graph(spark, data_dir)) == expected
    reach = reachable([r[3:5] for r in expected])
    traps = sorted((r[0], r[1]) for r in expected if r[3] not in reach[r[4]])
    assert sorted((r.osm_id, r.piece) for r in jobs.one_way_traps(spark, data_dir).collect()) == traps


def test_traps_are_one_way_in_or_out(spark):
    """A one-way street into a dead end traps; one with a long way round, and a lone roundabout, do not."""
    schema = "osm_id long, piece int, forward boolean, from_node long, to_node long, length_m double"
    both = [(1, 1, True, 10, 11, 5.0), (1, 1, False, 11, 10, 5.0), (2, 1, True, 20, 21, 5.0), (2, 1, False, 21, 20, 5.0)]
    one_way = [(3, 1, True, 11, 20, 7.0), (4, 1, True, 11, 12, 1.0), (4, 2, True, 12, 10, 1.0), (5, 1, True, 30, 30, 9.0)]
    traps = one_way_traps(spark.createDataFrame(both + one_way, schema))
    assert [tuple(r) for r in traps.collect()] == [(3, 1, 11, 20, 7.0)]
    assert one_way_traps(spark.createDataFrame(both, schema)).count() == 0
