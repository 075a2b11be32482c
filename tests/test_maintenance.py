"""Stored versions equal full builds after every batch, through stops, restarts and removal."""

from __future__ import annotations

import os

import pytest
from compare import spark_rows
from pyspark.sql import functions as F

from trailmap import jobs
from trailmap.plans.builds import FacilityBuild, RouteBuild
from trailmap.plans.maintenance import BOTH, FACILITIES, ROUTES, apply_feed, layer_store, publish_base, stored_member_changes
from trailmap.plans.state import feed_between, read_edited_state
from trailmap.plans.store import BASE_LABEL, LayerStore
from trailmap.sources.tables import read_table


def built(spark, data_dir, batch):
    """All tables of both layers from a full build on the state after ``batch``."""
    state = read_edited_state(spark, data_dir, feed_between(read_table(spark, data_dir, "element_changes"), None, batch))
    routes, roads = RouteBuild(state), FacilityBuild(state, read_table(spark, data_dir, "roads"))
    return {
        "members": routes.members, "routes": routes.routes, "lines": routes.lines, "way_line_ids": routes.way_line_ids,
        "pyramid": routes.pyramid, "highways": roads.highways, "quarantine": roads.quarantine, "features": roads.features,
    }


def assert_version(store, label, expected):
    manifest = store.manifest(label)
    for name, table in expected.items():
        rows = spark_rows(table)
        assert spark_rows(store.read(label, name).select(*table.columns)) == rows, (label, name)
        assert manifest["rows"].get(name, len(rows)) == len(rows), (label, name)


def data_files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_versions_survive_a_stop_and_removal(spark, sf001, scratch, monkeypatch):
    store = layer_store(spark, sf001, "layers", scratch)
    feed = read_table(spark, sf001, "element_changes")
    batches = sorted(r.batch for r in feed.select("batch").distinct().collect())
    publish_base(spark, sf001, store)
    base_files = data_files(scratch)

    # The run stops after ten versions; some edits of the next batches come only later.
    mark, left = LayerStore._mark, iter(range(10))

    def stopping(self, *args):
        next(left)
        return mark(self, *args)

    late = F.pmod("element_id", F.lit(5)) == 0
    monkeypatch.setattr(LayerStore, "_mark", stopping)
    with pytest.raises(StopIteration):
        apply_feed(spark, sf001, store, feed.where(~late | (F.col("batch") <= batches[9])), BOTH)
    monkeypatch.undo()
    assert store.labels() == [BASE_LABEL, *batches[:10]]
    assert apply_feed(spark, sf001, store, feed, BOTH) == batches[-1]
    assert store.labels() == [BASE_LABEL, *batches]
    assert apply_feed(spark, sf001, store, feed, BOTH) is None
    assert base_files <= data_files(scratch)

    checked = {batch: built(spark, sf001, batch) for batch in (batches[9], batches[-12], batches[-1])}
    for batch, expected in checked.items():
        assert_version(store, batch, expected)
    changes = stored_member_changes(store, BASE_LABEL, batches[-1])
    assert spark_rows(changes) == spark_rows(jobs.route_member_changes(spark, sf001))

    assert store.keep_newest(12) == []
    assert store.labels() == batches[-12:]
    # The road table never changes, so all versions share its base.
    assert {os.path.relpath(f, scratch).split(os.sep)[0] for f in base_files & data_files(scratch)} == {"roads"}
    for batch in (batches[-12], batches[-1]):
        assert_version(store, batch, checked[batch])
    kept = data_files(scratch)
    assert store.keep_newest(12) == [] and data_files(scratch) == kept


def test_layers_can_share_a_store_and_reruns_leave_one_copy(spark, sf001, scratch):
    jobs.build_route_layer(spark, sf001, scratch)
    files = data_files(scratch)
    again = spark_rows(jobs.build_route_layer(spark, sf001, scratch))
    assert data_files(scratch) == files
    features = spark_rows(jobs.build_facility_layer(spark, sf001, scratch))
    assert files < data_files(scratch)
    store = layer_store(spark, sf001, "any", scratch)
    assert publish_base(spark, sf001, store, (FACILITIES, ROUTES)) == BASE_LABEL
    assert spark_rows(store.read(BASE_LABEL, "pyramid")) == again
    assert spark_rows(store.read(BASE_LABEL, "features")) == features
