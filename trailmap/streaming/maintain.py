"""Keep both layers current from the edit feed read as a stream.

The feed is read with Structured Streaming, and each micro-batch goes to
``trailmap.plans.maintenance.apply_feed``, which publishes a version for every feed batch in
it, in batch order, however the feed is split into files. The work is done for all of them
at once, so a long backlog costs little more than a short one.

Stream progress lives in the store's folder. After a stop, the stream resumes behind the last
micro-batch it finished; feed batches that it had published before the stop are recognised,
since their edits change nothing any more.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.plans.maintenance import BOTH, apply_feed, layer_store, publish_base
from trailmap.plans.store import BASE_LABEL, LayerStore
from trailmap.sources.schemas import ELEMENT_CHANGES
from trailmap.sources.tables import read_table, table_path

VERSION_COUNTS = ["n_lines", "n_pyramid_rows", "n_highways", "n_facilities"]


def read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edit feed as a stream: a folder of feed files, or one feed file."""
    path = table_path(data_dir, "element_changes")
    reader = spark.readStream.schema(ELEMENT_CHANGES)
    if LayerStore(spark, data_dir).files.is_dir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))


def start_maintenance(spark: SparkSession, data_dir: str, store_root: str, available_now: bool = True):
    """Start the streaming job that keeps the layers in ``store_root`` current."""
    store = layer_store(spark, data_dir, "layers", store_root)
    publish_base(spark, data_dir, store, BOTH)

    def handle(rows: DataFrame, epoch_id: int) -> None:
        apply_feed(spark, data_dir, store, rows, BOTH)

    writer = (
        read_feed_stream(spark, data_dir)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", posixpath.join(store.root, f"_stream-{store.input}"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _maintained(spark: SparkSession, data_dir: str, name: str, store_root: str | None) -> LayerStore:
    """The store after the stream has taken in every edit available now."""
    store = layer_store(spark, data_dir, name, store_root)
    start_maintenance(spark, data_dir, store.root).awaitTermination()
    return store


def maintain_layers_stream(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Run the stream over every edit available now; return the newest route pyramid."""
    store = _maintained(spark, data_dir, "layers", store_root)
    return store.read(store.last_label(), "pyramid")


def layer_versions(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Every version that the stream has published, with its time and row counts."""
    versions = _maintained(spark, data_dir, "layers", store_root).versions().where(F.col("label") != BASE_LABEL)
    return versions.select(F.col("label").alias("batch"), F.col("name").alias("label"), "published_at", *VERSION_COUNTS)


def expire_layer_versions(
    spark: SparkSession, data_dir: str, keep: int = 24, store_root: str | None = None
) -> DataFrame:
    """Keep the newest versions that the stream has published; return what became of each feed batch."""
    store = _maintained(spark, data_dir, "recent-layers", store_root)
    store.keep_newest(keep)
    batches = read_table(spark, data_dir, "element_changes").select("batch").distinct()
    kept = store.versions().select(F.col("label").alias("batch"), F.lit(True).alias("kept"), *VERSION_COUNTS)
    return batches.join(kept, "batch", "left").select("batch", F.coalesce("kept", F.lit(False)).alias("kept"), *VERSION_COUNTS)
