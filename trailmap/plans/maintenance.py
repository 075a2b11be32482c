"""Build, store and refresh the layers: the batch side of layer maintenance.

``publish_base`` stores the elements of the extract and the layers built from them as the
first version of a ``LayerStore``. ``apply_feed`` carries any number of feed batches into it
and publishes one version for each batch, in batch order. Every version equals a full build
on the elements as they are after its batch. Rows of a batch that is already published are
not lost: what they change appears in a new revision of the newest version. Rows that
were delivered before change nothing.
"""

from __future__ import annotations

import posixpath
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmap.plans.builds import FacilityBuild, RouteBuild, share_lines
from trailmap.plans.carry import Edits, facility_changes, member_moments, member_timeline, places, route_changes
from trailmap.plans.refresh import route_member_changes
from trailmap.plans.state import ElementState, read_base_state
from trailmap.plans.store import BASE_LABEL, KEYS, LayerStore, input_identity
from trailmap.plans.timelines import BEFORE, stored_elements
from trailmap.session import materialize, shared_dir
from trailmap.sources.tables import read_table, table_path

ROUTES = "routes"
FACILITIES = "facilities"
BOTH = (ROUTES, FACILITIES)
# One table that tells whether a version holds a layer.
MARKER_TABLES = {ROUTES: "pyramid", FACILITIES: "features"}
# Tables whose rows are counted for each version.
COUNTED = ("lines", "pyramid", "highways", "features")

BASE_TABLES = ("nodes", "ways", "relations", "roads")


def layer_store(spark: SparkSession, data_dir: str, name: str, root: str | None = None) -> LayerStore:
    """The store in ``root``, or the one that belongs to these input files in the shared folder."""
    identity = input_identity(spark, [table_path(data_dir, t) for t in BASE_TABLES])
    root = root or posixpath.join(shared_dir(spark), f"{name}-{identity}")
    return LayerStore(spark, root, identity)


def _route_tables(store: LayerStore, build: RouteBuild) -> dict[str, dict]:
    tables = {"members": store.write_base("members", build.members)}
    build.__dict__["members"] = store.rows(tables["members"], "members", BASE_LABEL)
    tables["routes"] = store.write_base("routes", build.routes)
    tables["way_ends"] = store.write_base("way_ends", places(build.routes).withColumn("n", F.lit(1)))
    tables["way_line_ids"] = store.write_base("way_line_ids", build.way_line_ids)
    ways = store.rows(tables["way_line_ids"], "way_line_ids", BASE_LABEL).groupBy(F.col("line_id").alias("id"))
    ways = ways.agg(F.array_sort(F.collect_list("osm_id")).alias("way_ids"))
    tables["lines"] = store.write_base("lines", build.lines.join(ways, "id"))
    tables["pyramid"] = store.write_base("pyramid", build.pyramid)
    return tables


def _facility_tables(store: LayerStore, build: FacilityBuild) -> dict[str, dict]:
    built = {"roads": build.roads, "highways": build.highways, "quarantine": build.quarantine, "features": build.features}
    return {name: store.write_base(name, df) for name, df in built.items()}


def _stored_state(store: LayerStore, tables: dict[str, dict], label: int) -> ElementState:
    nodes, ways, relations = (store.rows(tables[t], t, label).where("live").drop("live") for t in ("nodes", "ways", "relations"))
    return ElementState(nodes, ways, relations)


def publish_base(spark: SparkSession, data_dir: str, store: LayerStore, layers: tuple[str, ...] = BOTH) -> int:
    """Make sure that the newest version in ``store`` holds ``layers``; returns its label.

    A store that was filled from other input files gets a new first version, which takes
    the place of all older ones at once. A layer that the newest version lacks is built from
    the elements of that version and added to it.
    """
    label = store.last_label()
    manifest = store.manifest(label) if label is not None else {}
    new = manifest.get("input") != store.input
    tables = {} if new else dict(manifest["tables"])
    label = BASE_LABEL if new else label
    missing = [layer for layer in layers if MARKER_TABLES[layer] not in tables]
    if not missing:
        return label
    if new:
        # Nodes, by far the most, are stored as delivered: readers deal them by id anyway and take the newest version then.
        state = replace(read_base_state(spark, data_dir), nodes=read_table(spark, data_dir, "nodes"))
        for name, kind in (("nodes", "node"), ("ways", "way"), ("relations", "relation")):
            tables[name] = store.write_base(name, stored_elements(state.table(kind), kind))
        listed = store.rows(tables["ways"], "ways", label).select(F.explode(F.array_distinct("node_ids")).alias("node_id"), "way_id")
        tables["node_ways"] = store.write_base("node_ways", listed)
    state = _stored_state(store, tables, label)
    routes = RouteBuild(state)
    if FACILITIES in missing:
        facilities = FacilityBuild(state, read_table(spark, data_dir, "roads"))
        if ROUTES in missing:
            share_lines(routes, facilities)
        tables |= _facility_tables(store, facilities)
    if ROUTES in missing:
        tables |= _route_tables(store, routes)
    rows = {} if new else manifest["rows"]
    rows |= {t: store.rows(tables[t], t, label).count() for t in COUNTED if t in tables and t not in rows}
    store.publish_versions({label: rows}, tables, new_generation=new)
    return label


def _row_changes(store: LayerStore, entry: dict, name: str, last: int, changes: DataFrame) -> dict[int, int]:
    """By how many rows each batch makes a table longer."""
    key = KEYS[name]
    new = changes.groupBy(key, "_batch").agg(F.count_if(~F.col("_gone")).alias("n"))
    old = store.rows(entry, name, last, changes.select(key)).groupBy(key).agg(F.count("*").alias("n"))
    counts = new.unionByName(old.withColumn("_batch", F.lit(BEFORE).cast("long")))
    before = F.lag("n", 1, 0).over(Window.partitionBy(key).orderBy("_batch"))
    counts = counts.withColumn("more", F.col("n") - before).where(F.col("_batch") > BEFORE)
    return {r["_batch"]: r["more"] for r in counts.groupBy("_batch").agg(F.sum("more").alias("more")).collect()}


def apply_feed(
    spark: SparkSession, data_dir: str, store: LayerStore, rows: DataFrame, layers: tuple[str, ...] = BOTH
) -> int | None:
    """Publish a version for each batch in ``rows``; returns the last one's label, or None if nothing is new."""
    last = publish_base(spark, data_dir, store, layers)
    manifest = store.manifest(last)
    tables, counts = dict(manifest["tables"]), dict(manifest["rows"])
    # One number for each batch of the backlog.
    batches = sorted(r["batch"] for r in rows.where(F.col("batch") > last).select("batch").distinct().collect())
    feed = materialize(rows.withColumn("batch", F.greatest("batch", F.lit(last))))
    edits = Edits(feed, lambda table, keys: store.rows(manifest["tables"][table], table, last, keys))
    elements = {name: edits.changes(name) for name in ("nodes", "ways", "relations")}
    # Rows of published batches that still change something.
    outdated = any(not df.where(F.col("_batch") <= last).isEmpty() for df in elements.values())
    if not batches and not outdated:
        return None

    changes = elements | {"node_ways": edits.node_ways()}
    way_moments = materialize(edits.way_moments())
    moments = way_moments
    held = [layer for layer in BOTH if MARKER_TABLES[layer] in tables]
    if ROUTES in held:
        members = materialize(member_timeline(edits))
        moments = materialize(moments.union(member_moments(members)).distinct())
    lines = materialize(edits.lines_at(moments))
    if ROUTES in held:
        changes |= route_changes(edits, moments.withColumnRenamed("way_id", "osm_id"), members, lines)
    if FACILITIES in held:
        changes |= facility_changes(edits, way_moments, lines)

    longer = {}
    for name, df in changes.items():
        tables[name] = store.with_changes(manifest["tables"][name], name, df, last)
        if name in COUNTED:
            written = store.last_changes(tables[name])
            longer[name] = _row_changes(store, manifest["tables"][name], name, last, written)
    versions = {}
    for label in [last, *batches] if outdated else batches:
        counts = {name: n + longer[name].get(label, 0) for name, n in counts.items()}
        versions[label] = counts
    store.publish_versions(versions, tables)
    return max(batches, default=last)


def stored_member_changes(store: LayerStore, first: int, last: int) -> DataFrame:
    """Net change log of way members between two versions, from the members changed in between."""
    entry = store.manifest(last)["tables"]["members"]
    keys = store.changed_keys(entry, "members", first, last)
    before, after = (store.rows(entry, "members", label, keys) for label in (first, last))
    return route_member_changes(before, after)
