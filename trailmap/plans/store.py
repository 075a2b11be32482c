"""Stored layers: versions that share files, published atomically.

A table is stored as a base and a row of change files. A change file holds new images: all
rows that one key has from a feed batch on, or a mark that it is gone. Reading a version
takes, for each key, the last image up to its batch, and the base for all keys without one.
Writing therefore costs what has changed, and versions share every file.

A version is a small manifest that names its files. It is written last and appears by a
rename, so readers see whole versions only, and a crash leaves the earlier ones as they
were. A rebuild starts a new generation, whose first manifest hides the older ones at once.

Looking up some keys filters a table where it lies. Base tables can also be split into buckets
by key, so that single keys open only their buckets; this costs another shuffle of each table
and pays off only for far fewer keys than buckets. The pyramid and the facility features are instead laid out for box queries, with
envelope columns and range-clustered by a coarse grid cell.
"""

from __future__ import annotations

import json
import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailmap.functions.geometry import ORIGIN_M, envelope, tile_width
from trailmap.sources.elements import latest_versions

BASE_LABEL = -1
# Grid zoom used to cluster stored features so row groups cover compact areas.
CLUSTER_ZOOM = 10

# The column that identifies the rows of one image in each table.
KEYS = {
    "nodes": "node_id", "ways": "way_id", "relations": "relation_id", "members": "osm_id", "routes": "osm_id",
    "way_line_ids": "osm_id", "lines": "id", "pyramid": "id", "highways": "osm_id", "quarantine": "way_id",
    "features": "osm_id", "roads": "osm_id",
}
# Tables whose changes add to the base instead of replacing images.
ADDING = {"node_ways": "node_id", "way_ends": "place"}
# Tables whose base may hold several versions and copies of a key; the highest version counts.
VERSIONED = {"nodes"}
# Tables laid out for box queries, with the columns that partition them.
BOXED = {"pyramid": ["zoom"], "features": []}

# So many keys go to every task, so that looking them up moves no row of the table. They take about 250 MB.
FEW_KEYS = 5_000_000

_MARKS = ["_batch", "_commit", "_gone"]
_ENDLESS = 1 << 62
_WITHDRAWN = ".withdrawn.json"


def _place(manifest: str) -> tuple[int, ...]:
    """Generation, label and revision in the name of a manifest."""
    return tuple(map(int, manifest.split(".")[0].split("_")))


class _Files:
    """Folders and small files through Hadoop's FileSystem, so any shared store works."""

    def __init__(self, spark: SparkSession):
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self.jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.conf)

    def statuses(self, path: str) -> list:
        p, fs = self._fs(path)
        return list(fs.listStatus(p)) if fs.exists(p) else []

    def list_names(self, path: str) -> list[str]:
        return [status.getPath().getName() for status in self.statuses(path)]

    def is_dir(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())

    def read_text(self, path: str) -> str:
        p, fs = self._fs(path)
        stream = fs.open(p)
        try:
            return bytes(self.jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
        finally:
            stream.close()

    def appear(self, path: str, text: str) -> None:
        """Write a file that appears with its whole content or not at all."""
        hidden, fs = self._fs(posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}"))
        out = fs.create(hidden, False)
        out.write(bytearray(text.encode()))
        out.close()
        if not fs.rename(hidden, self._fs(path)[0]):
            raise FileExistsError(path)

    def remove(self, path: str) -> None:
        p, fs = self._fs(path)
        fs.delete(p, True)


def input_identity(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the input files' names, sizes and times."""
    files, found = _Files(spark), []
    for path in paths:
        for status in files.statuses(path):
            found.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return uuid.uuid5(uuid.NAMESPACE_URL, "\n".join(sorted(found))).hex


def with_cluster_key(df: DataFrame) -> DataFrame:
    """Envelope columns and a grid cell of the envelope's lower-left corner."""
    out = df.select("*", *envelope("geometry"))
    w = tile_width(CLUSTER_ZOOM)
    return out.withColumn(
        "_cell",
        F.floor((F.col("env_xmin") + F.lit(ORIGIN_M)) / F.lit(w)) * F.lit(1 << CLUSTER_ZOOM)
        + F.floor((F.lit(ORIGIN_M) - F.col("env_ymin")) / F.lit(w)),
    )


class LayerStore:
    """Versioned layer tables under one root folder.

    ``buckets`` is into how many parts new base tables are split by key. ``input`` tells what the store is filled from.
    """

    #: Folders and manifests written by this process; only these are ever removed.
    _made: set[str] = set()

    def __init__(self, spark: SparkSession, root: str, input: str = "", buckets: int = 1):
        self.spark, self.root, self.input, self.buckets = spark, root, input, buckets
        self.files = _Files(spark)
        self._versions = posixpath.join(root, "_versions")

    # ---- versions

    def _manifests(self) -> dict[int, str]:
        """The manifest file of each version of the newest generation; the last revision counts."""
        found = sorted((*_place(name), name) for name in self._manifest_files())
        last = {label: name for generation, label, _, name in found if generation == found[-1][0]}
        return {label: name for label, name in last.items() if not name.endswith(_WITHDRAWN)}

    def _manifest_files(self) -> list[str]:
        return [n for n in self.files.list_names(self._versions) if n.endswith(".json")]

    def labels(self) -> list[int]:
        """Published versions, oldest first."""
        return sorted(self._manifests())

    def last_label(self) -> int | None:
        return max(self._manifests(), default=None)

    def manifest(self, label: int) -> dict:
        return json.loads(self.files.read_text(posixpath.join(self._versions, self._manifests()[label])))

    def publish_versions(self, rows: dict[int, dict], tables: dict[str, dict], new_generation: bool = False) -> None:
        """Write the manifests of versions with these ``tables``, each with its row counts, in the given order.

        Each can be read as soon as its manifest is there.
        """
        places = self._places()
        for label, counts in rows.items():
            manifest = {"label": label, "published_at": time.time(), "input": self.input, "rows": counts, "tables": tables}
            self._mark(label, json.dumps(manifest), ".json", places, new_generation)

    def _places(self) -> list[tuple[int, ...]]:
        return [_place(name) for name in self._manifest_files()]

    def _mark(self, label: int, text: str, ending: str, places: list[tuple[int, ...]], new_generation: bool = False) -> None:
        """Write the next revision of the manifest of ``label`` and add it to ``places``."""
        generation = max((g for g, _, _ in places), default=0) + new_generation
        revision = max((r + 1 for g, at, r in places if (g, at) == (generation, label)), default=0)
        path = posixpath.join(self._versions, f"{generation}_{label}_{revision}{ending}")
        self.files.appear(path, text)
        self._made.add(path)
        places.append((generation, label, revision))

    def versions(self) -> DataFrame:
        """``label``, ``name``, ``published_at`` and the row counts of every published version."""
        paths = [posixpath.join(self._versions, name) for name in self._manifests().values()]
        counts = "n_lines long, n_pyramid_rows long, n_highways long, n_facilities long"
        if not paths:
            return self.spark.createDataFrame([], f"label long, name string, published_at timestamp, {counts}")
        rows = "struct<lines: long, pyramid: long, highways: long, features: long>"
        found = self.spark.read.schema(f"label long, published_at double, rows {rows}").json(paths)
        return found.select(
            "label",
            F.regexp_replace("_metadata.file_name", "[.]json$", "").alias("name"),
            F.timestamp_micros((F.col("published_at") * 1_000_000).cast("long")).alias("published_at"),
            F.col("rows.lines").alias("n_lines"),
            F.col("rows.pyramid").alias("n_pyramid_rows"),
            F.col("rows.highways").alias("n_highways"),
            F.col("rows.features").alias("n_facilities"),
        )

    def publish(self, label: int, tables: dict[str, DataFrame]) -> None:
        """Write whole tables and publish them as the first version of a new generation."""
        written = {name: self.write_base(name, df) for name, df in tables.items()}
        self.publish_versions({label: {}}, written, new_generation=True)

    # ---- writing

    def _write(self, df: DataFrame, name: str, partition_by: list[str]) -> str:
        path = posixpath.join(self.root, name, uuid.uuid4().hex)
        self._made.add(path)
        df.write.partitionBy(*partition_by).option("compression", "zstd").parquet(path)
        return path

    def write_base(self, name: str, df: DataFrame) -> dict:
        """Store a whole table; returns its manifest entry."""
        if name in BOXED:
            # Range-partition on the grid cell so each file covers a compact area
            # and row-group envelope statistics let box filters skip the rest.
            order = [*BOXED[name], "_cell"]
            df = with_cluster_key(df).repartitionByRange(*order).sortWithinPartitions(*order).drop("_cell")
            parts = BOXED[name]
        else:
            parts = []
            if self.buckets > 1:
                key, parts = (KEYS | ADDING).get(name, df.columns[0]), ["_bucket"]
                df = df.withColumn("_bucket", self._bucket(key, self.buckets)).repartition("_bucket")
        path = self._write(df, name, parts)
        return {"base": path, "schema": df.schema.json(), "buckets": self.buckets, "changes": [], "through": []}

    def with_changes(self, entry: dict, name: str, changes: DataFrame, last: int) -> dict:
        """Store new images with their ``_batch`` and ``_gone``; returns the new manifest entry.

        They continue version ``last``. What earlier files hold of later batches, left by a
        run that stopped before it could publish them, no longer counts.
        """
        commit = len(entry["changes"]) + 1
        changes = with_cluster_key(changes).drop("_cell") if name in BOXED else changes
        changes = changes.withColumn("_commit", F.lit(commit))
        path = self._write(changes, name, [])
        return entry | {"changes": [*entry["changes"], path], "change_schema": changes.schema.json(),
                        "through": [*(min(t, last) for t in entry["through"]), _ENDLESS]}

    def last_changes(self, entry: dict) -> DataFrame:
        """The change rows that were written last."""
        return self._parquet(entry["change_schema"], entry["changes"][-1])

    @staticmethod
    def _bucket(key: str, buckets: int):
        return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

    # ---- reading

    def _parquet(self, schema: str, *paths: str) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(*paths)

    def rows(self, entry: dict, name: str, upto: int, keys: DataFrame | None = None) -> DataFrame:
        """The rows of a manifest entry's table as of batch ``upto``, of all keys or of ``keys`` only."""
        key = (KEYS | ADDING).get(name)
        base, buckets = self._parquet(entry["schema"], entry["base"]), entry["buckets"]
        if keys is not None:
            keys = keys.select(F.col(keys.columns[0]).alias(key)).distinct()
            if buckets > 1 and name not in BOXED:
                filled = [r[0] for r in keys.select(self._bucket(key, buckets)).distinct().collect()]
                base = base.where(F.col("_bucket").isin(filled)) if len(filled) < buckets else base
            if keys.count() <= FEW_KEYS:
                keys = F.broadcast(keys)
            base = base.join(keys, key, "left_semi")
        base = base.drop("_bucket")
        base = latest_versions(base, key) if name in VERSIONED else base
        if not entry["changes"]:
            return base
        changes = self._changes(entry).where(F.col("_batch") <= upto)
        if keys is not None:
            changes = changes.join(keys, key, "left_semi")
        if name in ADDING:
            return base.unionByName(changes.drop(*_MARKS))
        last = F.max(F.struct("_batch", "_commit")).alias("_last")
        newest = changes.groupBy(F.col(key).alias("_key")).agg(last)
        if keys is None and changes.select(key).distinct().count() <= FEW_KEYS:
            newest = F.broadcast(newest)
        images = changes.join(newest, F.col(key) == F.col("_key"))
        images = images.where((F.struct("_batch", "_commit") == F.col("_last")) & ~F.col("_gone"))
        kept = base.join(newest, F.col(key) == F.col("_key"), "left_anti")
        return kept.unionByName(images.select(*kept.columns))

    def _changes(self, entry: dict) -> DataFrame:
        """All change rows that count."""
        through = F.get(F.array(*[F.lit(t).cast("long") for t in entry["through"]]), F.col("_commit") - 1)
        return self._parquet(entry["change_schema"], *entry["changes"]).where(F.col("_batch") <= through)

    def changed_keys(self, entry: dict, name: str, first: int, last: int) -> DataFrame:
        """Keys of a table that have new images after ``first``, up to ``last``."""
        if not entry["changes"]:
            return self._parquet(entry["schema"], entry["base"]).select(KEYS[name]).limit(0)
        return self._changes(entry).where(F.col("_batch").between(first + 1, last)).select(KEYS[name]).distinct()

    def read_layer(self, label: int, table: str) -> DataFrame:
        """A table of a version; layer tables have their envelope columns, for box queries."""
        df = self.rows(self.manifest(label)["tables"][table], table, label)
        return df.select(F.col("zoom").cast("int"), *[c for c in df.columns if c != "zoom"]) if table == "pyramid" else df

    def read(self, label: int, table: str) -> DataFrame:
        return self.read_layer(label, table).drop("env_xmin", "env_ymin", "env_xmax", "env_ymax")

    # ---- removal

    def _folded(self, name: str, entry: dict, oldest: int) -> dict:
        """The same table with its state at ``oldest`` as the base, and only later changes beside it."""
        if not entry["changes"]:
            return entry
        folded = self.write_base(name, self.rows(entry, name, oldest).drop("env_xmin", "env_ymin", "env_xmax", "env_ymax"))
        later = self._changes(entry).where(F.col("_batch") > oldest)
        if name in KEYS:
            commit = F.max("_commit").over(Window.partitionBy(KEYS[name], "_batch"))
            later = later.withColumn("_newest", commit).where("_commit = _newest").drop("_newest")
        later = later.drop("_commit", "env_xmin", "env_ymin", "env_xmax", "env_ymax")
        return self.with_changes(folded, name, later, oldest)

    def keep_newest(self, keep: int) -> list[str]:
        """Withdraw all but the newest ``keep`` versions, and remove the data that only they need.

        Tables are folded to the oldest kept version first, and every kept version is moved to
        the folded tables before anything goes, so a stop at any point leaves each of them
        readable. Only files that this process wrote are removed; the paths of others that are
        no longer needed are returned, for whoever cleans the storage.
        """
        labels = self.labels()
        gone, kept = labels[:-keep], labels[-keep:]
        if not gone:
            return []
        before = self._manifest_files()
        manifests = {label: self.manifest(label) for label in labels}
        folded = {name: self._folded(name, entry, kept[0]) for name, entry in manifests[kept[-1]]["tables"].items()}
        places = self._places()
        for label in kept:
            self._mark(label, json.dumps(manifests[label] | {"tables": folded}), ".json", places)
        for label in gone:
            self._mark(label, "{}", _WITHDRAWN, places)
        needed = {path for entry in folded.values() for path in (entry["base"], *entry["changes"])}
        data = {p for m in manifests.values() for e in m["tables"].values() for p in (e["base"], *e["changes"])}
        unneeded = [posixpath.join(self._versions, name) for name in before] + sorted(data - needed)
        for path in self._made.intersection(unneeded):
            self.files.remove(path)
        return [path for path in unneeded if path not in self._made]
