"""Physical plan checks: pruning and pushdown on stored layers, no nested loops."""

from __future__ import annotations

import glob
import os

from pyspark.sql import types as T
from trailmap import jobs
from trailmap.operators import linemerge
from trailmap.operators.segments import distinct_lines, drop_equal_lines
from trailmap.plans import builds
from trailmap.plans import facilities as fac
from trailmap.plans import layers, routes
from trailmap.plans.maintenance import BASE_TABLES, layer_store, publish_base
from trailmap.plans.store import BASE_LABEL, LayerStore
from trailmap.session import materialize
from trailmap.sources.elements import assemble_ways
from trailmap.sources.schemas import LINE, ROUTE_ATTRIBUTES, TILE_REQUESTS
from trailmap.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_layer_box_prunes_zoom_and_pushes_envelope(spark, sf001, scratch):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    store = LayerStore(spark, os.path.join(scratch, "layers"))
    label = publish_base(spark, sf001, store)
    store.read_layer(label, "pyramid").createOrReplaceTempView("stored_pyramid")
    store.read_layer(label, "features").createOrReplaceTempView("stored_features")
    layers.register_layer_functions(spark, "stored_pyramid", "stored_features")
    box = jobs.busiest_tile_box(spark, sf001, "routes", 14)
    q = spark.sql(f"SELECT * FROM route_layer({box[0]}, {box[1]}, {box[2]}, {box[3]}, 14)")
    plan = plan_of(q)
    assert "PartitionFilters: [isnotnull(zoom" in plan and "(zoom" in plan and "= 13)" in plan
    assert "PushedFilters: [IsNotNull(env_xmin)" in plan
    assert "LessThanOrEqual(env_xmin" in plan and "GreaterThanOrEqual(env_xmax" in plan
    direct = jobs.route_layer_box(spark, sf001, box, 14)
    assert sorted(map(repr, q.collect())) == sorted(map(repr, direct.collect()))
    fbox = jobs.busiest_tile_box(spark, sf001, "facilities", 14)
    fq = spark.sql(f"SELECT * FROM facility_layer({fbox[0]}, {fbox[1]}, {fbox[2]}, {fbox[3]}, 14)")
    assert sorted(map(repr, fq.collect())) == sorted(
        map(repr, jobs.facility_layer_box(spark, sf001, fbox, 14).collect())
    )
    low = spark.sql(f"SELECT * FROM facility_layer({fbox[0]}, {fbox[1]}, {fbox[2]}, {fbox[3]}, 10)")
    assert low.count() == 0


def test_many_box_joins_are_equi_joins(spark, sf001):
    requests = read_table(spark, sf001, "tile_requests")
    plans = [
        plan_of(layers.viewport_route_features(requests, jobs.route_pyramid(spark, sf001))),
        plan_of(layers.viewport_facility_features(requests, jobs.facility_features(spark, sf001))),
    ]
    for plan in plans:
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_answers_to_many_boxes_are_not_moved(spark):
    """Boxes and features are compared after the last shuffle, since the answers are far more than both."""
    requests = spark.createDataFrame([], TILE_REQUESTS)
    pyramid = spark.createDataFrame([], T.StructType([T.StructField("zoom", T.IntegerType()), *SCHEMA.fields]))
    pyramid = pyramid.selectExpr("*", *[f"{'1' if c.endswith('network') else 'id'} AS {c}" for c in ROUTE_ATTRIBUTES])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(layers.viewport_route_features(requests, pyramid.repartition(2)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Exchange" in plan and "env_xmin" in plan.split("Exchange")[0]


def test_detailed_box_needs_no_generalisation(spark, sf001):
    assert "MapInArrow" not in plan_of(jobs.route_layer_box(spark, sf001, zoom=14))
    assert "MapInArrow" in plan_of(jobs.route_layer_box(spark, sf001, zoom=12))


def test_classification_needs_no_shuffle(spark, sf001):
    highways = jobs._facility_build(spark, sf001).highways
    for df in (fac.way_facilities(highways), fac.side_candidates(highways), fac.resolved_sides(highways)):
        assert "Exchange" not in plan_of(df)


SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("geometry", LINE)])


def test_equal_lines_ignore_direction(spark):
    lines = spark.createDataFrame(
        [(1, [(0.0, 0.0), (1.0, 0.0), (2.0, 0.0)]), (2, [(5.0, 5.0), (6.0, 6.0)]), (3, [(0.0, 0.0), (2.0, 0.0)])],
        SCHEMA,
    )
    removed = spark.createDataFrame([(9, [(2.0, 0.0), (1.0, 0.0), (0.0, 0.0)])], SCHEMA)
    assert sorted(r.id for r in drop_equal_lines(lines, removed).collect()) == [2, 3]
    twice = lines.unionByName(lines)
    assert distinct_lines(twice).count() == 3


def test_few_keys_are_looked_up_without_moving_the_table(spark, scratch):
    store = LayerStore(spark, scratch)
    entry = store.write_base("routes", spark.range(1000).withColumnRenamed("id", "osm_id"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = store.rows(entry, "routes", BASE_LABEL, spark.range(990, 1010))
        assert found.count() == 10
        assert "SortMergeJoin" not in found._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_two_million_keys_are_looked_up_without_moving_the_table(spark, scratch):
    store = LayerStore(spark, scratch)
    entry = store.write_base("routes", spark.range(1000).withColumnRenamed("id", "osm_id"))
    found = store.rows(entry, "routes", BASE_LABEL, spark.range(990, 2_000_990))
    assert "strategy=broadcast" in found._jdf.queryExecution().optimizedPlan().toString()


def test_highways_and_quarantine_are_stored_once(spark, sf001, monkeypatch):
    stored = []
    monkeypatch.setattr(builds, "materialize", lambda df: stored.append(df) or materialize(df))
    build = jobs._facility_build(spark, sf001)
    assert build.highways.count() + build.quarantine.count() == build.cyclable.count()
    assert len(stored) == 1


def test_way_versions_are_resolved_once_for_edits_and_lines(spark, sf001):
    build, impacted = jobs._impacted_lines(spark, sf001)
    assert "Window" not in plan_of(build.state.ways)
    assert 0 < impacted.count() < build.lines.count()


def test_tables_of_a_large_extract_are_stored_without_another_shuffle(spark, scratch):
    """The files are made up: a gigabyte each by their size, with nothing in them."""
    for table in BASE_TABLES:
        with open(os.path.join(scratch, f"{table}.parquet"), "wb") as file:
            file.truncate(1 << 30)
    store = layer_store(spark, scratch, "layers", os.path.join(scratch, "store"))
    entry = store.write_base("roads", spark.range(10).withColumnRenamed("id", "osm_id").repartition(3))
    assert len(glob.glob(f"{entry['base']}/*.parquet")) == 3
    assert store.rows(entry, "roads", BASE_LABEL).count() == 10


def test_lines_of_both_layers_are_worked_out_once(spark, sf001, scratch, monkeypatch):
    calls = []
    for module in (builds, routes):
        monkeypatch.setattr(module, "assemble_ways", lambda *args: calls.append(args) or assemble_ways(*args))
    publish_base(spark, sf001, layer_store(spark, sf001, "layers", scratch))
    assert len(calls) == 1


def test_a_changed_table_is_read_without_moving_it(spark, scratch):
    store = LayerStore(spark, scratch)
    entry = store.write_base("routes", spark.range(1000).withColumnRenamed("id", "osm_id"))
    changes = spark.range(990, 1010).selectExpr("id AS osm_id", "5L AS _batch", "id < 995 AS _gone")
    entry = store.with_changes(entry, "routes", changes, BASE_LABEL)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = store.rows(entry, "routes", 5)
        assert "SortMergeJoin" not in plan_of(found)
        assert sorted(r.osm_id for r in found.collect()) == [*range(990), *range(995, 1010)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_stored_tables_are_compressed_well(spark, scratch):
    entry = LayerStore(spark, scratch).write_base("roads", spark.range(10).withColumnRenamed("id", "osm_id"))
    files = glob.glob(f"{entry['base']}/*.parquet")
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_line_merge_moves_only_unfinished_states(spark):
    ways = spark.createDataFrame([(i, [(float(i), 0.0), (i + 1.0, 0.0)]) for i in range(4)], SCHEMA)
    prepared = linemerge.prepare_ways(ways, "id", "geometry", [])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        states = linemerge._initial_states(prepared, linemerge._links(prepared, []))
        assert plan_of(states).count("SortMergeJoin") == 1
        assert "Union" in plan_of(linemerge._double(materialize(states)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_request_ids_are_not_copied_to_the_cells_a_box_looks_up(spark, monkeypatch):
    found, look_up = [], layers._occupied_visits
    monkeypatch.setattr(layers, "_occupied_visits", lambda boxes, cells: found.append(boxes.columns) or look_up(boxes, cells))
    pyramid = spark.createDataFrame([], T.StructType([T.StructField("zoom", T.IntegerType()), *SCHEMA.fields]))
    pyramid = pyramid.selectExpr("*", *[f"{'1' if c.endswith('network') else 'id'} AS {c}" for c in ROUTE_ATTRIBUTES])
    layers.viewport_route_features(spark.createDataFrame([], TILE_REQUESTS), pyramid)
    assert found and all("_ids" not in columns for columns in found)
