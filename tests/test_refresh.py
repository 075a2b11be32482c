"""Incremental refresh and streaming maintenance equal a full rebuild."""

from __future__ import annotations

import os

from compare import spark_rows
from pyspark.sql import functions as F
from trailmap.plans import refresh as rf
from trailmap.plans.builds import FacilityBuild, RouteBuild
from trailmap.plans.state import apply_changes, feed_between, read_base_state
from trailmap.sources.tables import read_table
from trailmap.streaming.maintain import maintain_layers_stream


def _feed(spark, data_dir):
    return read_table(spark, data_dir, "element_changes")


def test_route_refresh_equals_rebuild_in_two_steps(spark, sf001):
    feed = _feed(spark, sf001)
    lo, hi = feed.agg(F.min("batch"), F.max("batch")).first()
    middle = lo + (hi - lo) // 2
    state0 = read_base_state(spark, sf001)
    first = feed_between(feed, None, middle)
    second = feed_between(feed, middle + 1, None)
    state1 = apply_changes(state0, first)
    step1 = rf.refresh_routes(RouteBuild(state0), state1, first)
    build1 = RouteBuild(state1)
    build1.__dict__["routes"] = step1.routes.checkpoint()
    build1.__dict__["_merged"] = (step1.lines.checkpoint(), step1.way_line_ids.checkpoint())
    build1.__dict__["pyramid"] = step1.pyramid.checkpoint()
    state2 = apply_changes(state1, second)
    step2 = rf.refresh_routes(build1, state2, second)
    full = RouteBuild(apply_changes(state0, feed))
    assert spark_rows(step2.pyramid) == spark_rows(full.pyramid)
    assert spark_rows(step2.lines) == spark_rows(full.lines)
    assert spark_rows(step2.way_line_ids) == spark_rows(full.way_line_ids)


def test_line_delta_laws_and_replay(spark, sf001):
    feed = _feed(spark, sf001)
    state0 = read_base_state(spark, sf001)
    state1 = apply_changes(state0, feed)
    b0 = RouteBuild(state0)
    out = rf.refresh_routes(b0, state1, feed)
    removed = out.delta.filter("op = 'removed'").drop("op")
    added = out.delta.filter("op = 'added'").drop("op")
    rebuilt = b0.lines.subtract(removed).unionByName(added)
    assert spark_rows(rebuilt) == spark_rows(RouteBuild(state1).lines)
    # Applying the same feed again to the new state changes nothing.
    b1 = RouteBuild(state1)
    again = rf.refresh_routes(b1, apply_changes(state1, feed), feed)
    assert again.delta.count() == 0


def test_facility_refresh_equals_rebuild(spark, sf01):
    feed = _feed(spark, sf01)
    roads = read_table(spark, sf01, "roads")
    state0 = read_base_state(spark, sf01)
    state1 = apply_changes(state0, feed)
    b0 = FacilityBuild(state0, roads)
    full = FacilityBuild(state1, roads)
    assert spark_rows(rf.refresh_facilities(b0, state1, feed)) == spark_rows(full.features)
    assert spark_rows(rf.refresh_highways(b0, state1, feed)) == spark_rows(full.highways)


def test_stream_equals_rebuild_and_survives_restart(spark, sf001, scratch):
    store = os.path.join(scratch, "layers")
    first = spark_rows(maintain_layers_stream(spark, sf001, store))
    full = RouteBuild(apply_changes(read_base_state(spark, sf001), _feed(spark, sf001)))
    assert first == spark_rows(full.pyramid)
    again = spark_rows(maintain_layers_stream(spark, sf001, store))
    assert again == first


def test_files_that_share_batches_lose_no_edit(spark, sf001, scratch):
    import glob
    import shutil

    from trailmap.plans.store import LayerStore

    data_dir = os.path.join(scratch, "extract")
    feed_dir = os.path.join(data_dir, "element_changes.parquet")
    os.makedirs(feed_dir)
    for t in ("nodes", "ways", "relations", "roads", "tile_requests"):
        os.symlink(os.path.join(sf001, f"{t}.parquet"), os.path.join(data_dir, f"{t}.parquet"))
    feed = _feed(spark, sf001)
    store_root = os.path.join(scratch, "layers")
    for i in (1, 0):  # a restart between the two deliveries
        part = os.path.join(scratch, f"part{i}")
        feed.filter(F.pmod("element_id", F.lit(2)) == i).coalesce(1).write.parquet(part)
        shutil.copy(glob.glob(os.path.join(part, "*.parquet"))[0], os.path.join(feed_dir, f"part-{i}.parquet"))
        got = spark_rows(maintain_layers_stream(spark, data_dir, store_root))
    state = apply_changes(read_base_state(spark, sf001), feed)
    assert got == spark_rows(RouteBuild(state).pyramid)
    store = LayerStore(spark, store_root)
    features = FacilityBuild(state, read_table(spark, sf001, "roads")).features
    assert spark_rows(store.read(store.last_label(), "features")) == spark_rows(features)


def test_equal_and_distinct_lines_of_the_edits(spark, sf001):
    from trailmap import jobs

    def segments(line):
        return frozenset(frozenset(pair) for pair in zip(line, line[1:]))

    lines = {r.id: [(p.x, p.y) for p in r.geometry] for r in jobs.merged_route_lines(spark, sf001).collect()}
    impacted = {r.id for r in jobs.impacted_route_lines(spark, sf001).collect()}
    assert impacted
    gone = {segments(lines[i]) for i in impacted}
    kept = {r.id for r in jobs.drop_equal_lines(spark, sf001).collect()}
    assert kept == {i for i, line in lines.items() if segments(line) not in gone}
    smallest = {}
    for i in sorted(impacted, reverse=True):
        smallest[tuple(lines[i])] = i
    found = {tuple((p.x, p.y) for p in r.geometry): r.id for r in jobs.distinct_lines(spark, sf001).collect()}
    assert found == smallest
