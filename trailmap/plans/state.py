"""Element state: the current nodes, ways and relations, and applying the edit feed.

An edit names one element version. For every element the highest version among the
base rows and the feed rows wins, a feed row winning a tie; if that version is a
delete the element is gone. Arrival order, batch and lateness play no part, and a
repeated delivery is the same row again, so applying a feed twice changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmap.sources import elements
from trailmap.sources.schemas import NODES, RELATIONS, WAYS
from trailmap.sources.tables import read_table

ELEMENT_TYPES = {
    "node": ("node_id", NODES),
    "way": ("way_id", WAYS),
    "relation": ("relation_id", RELATIONS),
}


@dataclass(frozen=True)
class ElementState:
    """Current elements, one row per id, in the input table schemas.

    ``from_feed`` (when present) tells whether the row came from the edit feed.
    ``node_candidates`` (when known) are the node rows before the version rule, so
    that a few nodes can be resolved without resolving the whole node table.
    """

    nodes: DataFrame
    ways: DataFrame
    relations: DataFrame
    node_candidates: DataFrame | None = None

    def table(self, element_type: str) -> DataFrame:
        return {"node": self.nodes, "way": self.ways, "relation": self.relations}[element_type]

    def nodes_among(self, node_ids: DataFrame) -> DataFrame:
        """Current rows of the nodes in ``node_ids`` (a ``node_id`` column) only.

        The id filter comes before the version window, so only the listed nodes are
        shuffled; with a small id set Spark's adaptive planner broadcasts it.
        """
        if self.node_candidates is None:
            return self.nodes.join(node_ids, "node_id", "left_semi")
        return _winners(self.node_candidates.join(node_ids, "node_id", "left_semi"), "node")


def read_base_state(spark: SparkSession, data_dir: str) -> ElementState:
    """Current versions of the base extract."""
    nodes = read_table(spark, data_dir, "nodes")
    return ElementState(
        nodes=elements.current_nodes(nodes),
        ways=elements.current_ways(read_table(spark, data_dir, "ways")),
        relations=elements.current_relations(read_table(spark, data_dir, "relations")),
        node_candidates=_candidates(nodes, None, "node"),
    )


def read_joint_state(spark: SparkSession, data_dir: str) -> ElementState:
    """Current versions of the base extract and the trail extract taken together.

    For an id in both, the higher version holds, and the base extract's on a tie.
    """

    def joint(name: str, key: str) -> DataFrame:
        both = [read_table(spark, data_dir, t).withColumn("_extract", F.lit(i)) for i, t in enumerate((name, f"trail_{name}"))]
        order = Window.partitionBy(key).orderBy(F.col("version").desc(), "_extract")
        rows = both[0].unionByName(both[1]).withColumn("_rank", F.row_number().over(order))
        return rows.where("_rank = 1").drop("_rank", "_extract")

    return ElementState(joint("nodes", "node_id"), joint("ways", "way_id"), joint("relations", "relation_id"))


def _feed_rows(feed: DataFrame, element_type: str) -> DataFrame:
    """Feed rows of one element type in that type's table schema, plus the action."""
    key, schema = ELEMENT_TYPES[element_type]
    rows = feed.filter(F.col("element_type") == element_type)
    cols = []
    for field in schema.fields:
        name = field.name
        if name == key:
            cols.append(F.col("element_id").alias(key))
        elif name == "changeset":
            cols.append(F.lit(None).cast("long").alias("changeset"))
        elif name in rows.columns:
            cols.append(F.col(name).cast(field.dataType).alias(name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(name))
    return rows.select(*cols, F.col("action"), F.lit(True).alias("from_feed"))


def _candidates(base: DataFrame, feed: DataFrame | None, element_type: str) -> DataFrame:
    """Base rows and feed rows of one element type, before the version rule."""
    _, schema = ELEMENT_TYPES[element_type]
    names = [f.name for f in schema.fields]
    rows = base.select(*names, F.lit(None).cast("string").alias("action"), F.lit(False).alias("from_feed"))
    if feed is not None:
        rows = rows.unionByName(_feed_rows(feed, element_type))
    return rows


def _winners(candidates: DataFrame, element_type: str) -> DataFrame:
    """Highest version per element, a feed row winning a tie; deletes removed."""
    key, schema = ELEMENT_TYPES[element_type]
    names = [f.name for f in schema.fields]
    w = Window.partitionBy(key).orderBy(F.col("version").desc(), F.col("from_feed").desc())
    winners = candidates.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1")
    return winners.filter(
        F.col("action").isNull() | (F.col("action") != "delete")
    ).select(*names, "from_feed")


def _apply_one(base: DataFrame, feed: DataFrame, element_type: str) -> DataFrame:
    return _winners(_candidates(base, feed, element_type), element_type)


def apply_changes(state: ElementState, feed: DataFrame) -> ElementState:
    """The element state after applying ``feed`` by the version rule."""
    node_candidates = _candidates(state.nodes, feed, "node")
    return ElementState(
        nodes=_winners(node_candidates, "node"),
        ways=_apply_one(state.ways, feed, "way"),
        relations=_apply_one(state.relations, feed, "relation"),
        node_candidates=node_candidates,
    )


def read_edited_state(spark: SparkSession, data_dir: str, feed: DataFrame) -> ElementState:
    """The base extract with ``feed`` applied, in one version window per element type.

    Equal to ``apply_changes(read_base_state(...), feed)``, but raw base rows and feed
    rows meet in a single window, so each table is shuffled once.
    """
    node_candidates = _candidates(read_table(spark, data_dir, "nodes"), feed, "node")
    return ElementState(
        nodes=_winners(node_candidates, "node"),
        ways=_apply_one(read_table(spark, data_dir, "ways"), feed, "way"),
        relations=_apply_one(read_table(spark, data_dir, "relations"), feed, "relation"),
        node_candidates=node_candidates,
    )


def feed_between(feed: DataFrame, first_batch: int | None = None, last_batch: int | None = None) -> DataFrame:
    """Feed rows delivered in batches ``first_batch`` to ``last_batch`` (inclusive)."""
    cond = F.lit(True)
    if first_batch is not None:
        cond = cond & (F.col("batch") >= F.lit(int(first_batch)))
    if last_batch is not None:
        cond = cond & (F.col("batch") <= F.lit(int(last_batch)))
    return feed.filter(cond)


def state_elements(state: ElementState) -> DataFrame:
    """One row per live element: ``element_type, element_id, version, ts, from_feed``."""
    parts = []
    for element_type, (key, _) in ELEMENT_TYPES.items():
        df = state.table(element_type)
        from_feed = F.col("from_feed") if "from_feed" in df.columns else F.lit(False)
        parts.append(
            df.select(
                F.lit(element_type).alias("element_type"),
                F.col(key).alias("element_id"),
                "version",
                "ts",
                from_feed.alias("from_feed"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compacted_changes(feed: DataFrame) -> DataFrame:
    """One row per touched element: first and last version, last action, edit count.

    The feed is hash partitioned once on the element; both aggregation levels (per
    version, then per element) reuse that partitioning.
    """
    keys = ["element_type", "element_id"]
    per_version = (
        feed.repartition(*keys)
        .groupBy(*keys, "version")
        .agg(
            F.min("batch").alias("_first_batch"),
            F.max("batch").alias("_last_batch"),
            F.min("action").alias("_action"),
        )
    )
    return per_version.groupBy(*keys).agg(
        F.min("version").alias("first_version"),
        F.max("version").alias("last_version"),
        F.max_by("_action", "version").alias("last_action"),
        F.count("*").alias("n_edits"),
        F.min("_first_batch").alias("first_batch"),
        F.max("_last_batch").alias("last_batch"),
    )


# ---------------------------------------------------------------- DuckDB oracles
# Reference SQL for DuckDB over the input tables registered as views under their
# names. Tests compare the Spark jobs with these statements.

COMPACTED_CHANGES_SQL = """
WITH edits AS (
  SELECT element_type, element_id, version, min(action) AS action,
         min(batch) AS first_batch, max(batch) AS last_batch
  FROM element_changes GROUP BY element_type, element_id, version
)
SELECT element_type, element_id,
       min(version) AS first_version, max(version) AS last_version,
       arg_max(action, version) AS last_action, count(*) AS n_edits,
       min(first_batch) AS first_batch, max(last_batch) AS last_batch
FROM edits GROUP BY element_type, element_id
"""


def _apply_sql(batch_filter: str) -> str:
    def one(element_type: str, table: str, key: str) -> str:
        return f"""
SELECT '{element_type}' AS element_type, element_id, version, ts, from_feed FROM (
  SELECT element_id, version, ts, action, from_feed,
         row_number() OVER (PARTITION BY element_id ORDER BY version DESC, from_feed DESC) AS rn
  FROM (
    SELECT {key} AS element_id, version, ts, NULL AS action, false AS from_feed FROM {table}
    UNION ALL
    SELECT element_id, version, ts, action, true AS from_feed FROM element_changes
    WHERE element_type = '{element_type}' AND {batch_filter}
  )
) WHERE rn = 1 AND (action IS NULL OR action <> 'delete')"""

    return " UNION ALL ".join(
        [one("node", "nodes", "node_id"), one("way", "ways", "way_id"), one("relation", "relations", "relation_id")]
    )


APPLY_ELEMENT_CHANGES_SQL = _apply_sql("true")
# The default batch of the snapshot job: the middle of the feed's batch range.
SNAPSHOT_AT_BATCH_SQL = _apply_sql(
    "batch <= (SELECT min(batch) + (max(batch) - min(batch)) // 2 FROM element_changes)"
)
