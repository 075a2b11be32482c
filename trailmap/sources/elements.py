"""Element versioning and way geometry.

Raw extracts repeat rows and carry older versions. ``latest_versions`` keeps the
highest version per element id with a top-1 window, which Spark plans with a partial
group limit before the shuffle, so copies and old versions are dropped map-side.

``assemble_ways`` builds each way's line from its ordered node references: the node
references are exploded with their positions, joined to the current nodes on node id
(one shuffle on node id; the node side is already partitioned by the version window)
and gathered back per way (one shuffle on way id). The same pass classifies the ways
that cannot get a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmap.functions.geometry import mercator_x, mercator_y


def latest_versions(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: the row with the highest ``version``.

    Rows equal in key and version are copies of one another, so whichever copy the
    window keeps is the same row.
    """
    w = Window.partitionBy(key).orderBy(F.col("version").desc())
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def current_nodes(nodes: DataFrame) -> DataFrame:
    return latest_versions(nodes, "node_id")


def current_ways(ways: DataFrame) -> DataFrame:
    return latest_versions(ways, "way_id")


def current_relations(relations: DataFrame) -> DataFrame:
    return latest_versions(relations, "relation_id")


def projected_nodes(nodes_current: DataFrame) -> DataFrame:
    """Current nodes with coordinates, projected to Web Mercator metres."""
    return nodes_current.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        "node_id", mercator_x("lon").alias("x"), mercator_y("lat").alias("y")
    )


def node_refs(ways_current: DataFrame) -> DataFrame:
    """One row per position of ``node_ids``; ``keep`` is false on back-to-back repeats.

    Ways with an empty node list keep one row with NULL position so they can still be
    classified.
    """
    ids = F.col("node_ids")
    refs = F.transform(
        ids,
        lambda x, i: F.struct(
            i.alias("pos"),
            x.alias("node_id"),
            ((i == 0) | (x != F.get(ids, i - 1))).alias("keep"),
        ),
    )
    return ways_current.select("way_id", F.inline_outer(refs))


def assemble_ways(ways_current: DataFrame, nodes_current: DataFrame) -> DataFrame:
    """Line and health of every way in ``ways_current``.

    Returns ``way_id, geometry, n_vertices, reason, n_missing``. ``geometry`` is set
    only when ``reason`` is NULL. Reasons, in order of precedence:
    ``missing_node`` (a listed id has no row in the nodes table), ``no_coordinates``
    (a listed node's current row lacks lon or lat) and ``too_short`` (fewer than two
    vertices after collapsing back-to-back repeats). ``n_missing`` counts positions of
    ``node_ids`` whose node is absent.
    """
    return lines_from_refs(node_refs(ways_current).join(located_nodes(nodes_current), "node_id", "left"))


def located_nodes(nodes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Nodes with their projected position, null without coordinates, and the columns to ``keep``."""
    located = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    return nodes.select(
        "node_id",
        F.lit(True).alias("_known"),
        F.when(located, mercator_x("lon")).alias("x"),
        F.when(located, mercator_y("lat")).alias("y"),
        *keep,
    )


def lines_from_refs(joined: DataFrame) -> DataFrame:
    """Line and health of each ``way_id`` from its ``node_refs``, joined to ``located_nodes``."""
    kept_point = F.when(
        F.col("keep") & F.col("x").isNotNull(),
        F.struct(F.col("pos"), F.col("x"), F.col("y")),
    )
    per_way = joined.groupBy("way_id").agg(
        F.sum(F.when(F.col("pos").isNotNull() & F.col("_known").isNull(), 1).otherwise(0))
        .cast("int")
        .alias("n_missing"),
        F.sum(F.when(F.col("_known") & F.col("x").isNull(), 1).otherwise(0)).alias("n_nocoord"),
        F.sum(F.when(F.col("keep"), 1).otherwise(0)).alias("n_kept"),
        F.array_sort(F.collect_list(kept_point)).alias("pts"),
    )
    reason: Column = (
        F.when(F.col("n_missing") > 0, F.lit("missing_node"))
        .when(F.col("n_nocoord") > 0, F.lit("no_coordinates"))
        .when(F.col("n_kept") < 2, F.lit("too_short"))
    )
    geometry = F.transform(
        F.col("pts"), lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"))
    )
    return per_way.select(
        "way_id",
        F.when(reason.isNull(), geometry).alias("geometry"),
        F.when(reason.isNull(), F.size("pts")).alias("n_vertices"),
        reason.alias("reason"),
        "n_missing",
    )


def way_geometry(ways_current: DataFrame, nodes_current: DataFrame) -> DataFrame:
    """``way_id, geometry, n_vertices`` for every way that gets a line."""
    return (
        assemble_ways(ways_current, nodes_current)
        .filter(F.col("reason").isNull())
        .select("way_id", "geometry", "n_vertices")
    )


def broken_ways(ways_current: DataFrame, nodes_current: DataFrame) -> DataFrame:
    """``way_id, reason, n_missing`` for every way that cannot get a line."""
    return (
        assemble_ways(ways_current, nodes_current)
        .filter(F.col("reason").isNotNull())
        .select("way_id", "reason", "n_missing")
    )


# ---------------------------------------------------------------- DuckDB oracles
# Reference SQL for DuckDB over the input tables registered as views under their
# names. Tests compare the Spark jobs with these statements.


def duckdb_tag(key: str, tags: str = "tags") -> str:
    """DuckDB expression for a tag value, '' when absent."""
    return f"coalesce((list_filter({tags}, lambda t: t.key = '{key}')[1]).value, '')"


def _latest_sql(table: str, key: str, cols: str) -> str:
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
        f"ORDER BY version DESC) AS _rn FROM {table}) WHERE _rn = 1"
    )


CURRENT_NODES_SQL = _latest_sql("nodes", "node_id", "node_id, version, changeset, ts, lon, lat, tags")
CURRENT_WAYS_SQL = _latest_sql("ways", "way_id", "way_id, version, changeset, ts, node_ids, tags")
CURRENT_RELATIONS_SQL = _latest_sql(
    "relations", "relation_id", "relation_id, version, changeset, ts, members, tags"
)

PROJECTED_NODES_SQL = f"""
SELECT node_id,
       6378137 * lon * pi() / 180 AS x,
       6378137 * ln(tan(pi() / 4 + lat * pi() / 360)) AS y
FROM ({CURRENT_NODES_SQL})
WHERE lon IS NOT NULL AND lat IS NOT NULL
"""

# Health of every current way: missing nodes, nodes without coordinates, and the
# vertex count after collapsing back-to-back repeats.
WAY_HEALTH_SQL = f"""
WITH cw AS ({CURRENT_WAYS_SQL}),
cn AS ({CURRENT_NODES_SQL}),
refs AS (
  SELECT way_id, generate_subscripts(node_ids, 1) AS i, unnest(node_ids) AS node_id FROM cw
),
joined AS (
  SELECT r.way_id, r.i, r.node_id, n.node_id IS NOT NULL AS known,
         n.lon IS NOT NULL AND n.lat IS NOT NULL AS located,
         lag(r.node_id) OVER (PARTITION BY r.way_id ORDER BY r.i) AS prev
  FROM refs r LEFT JOIN cn n ON r.node_id = n.node_id
),
stats AS (
  SELECT way_id,
         count(*) FILTER (WHERE NOT known) AS n_missing,
         count(*) FILTER (WHERE known AND NOT located) AS n_nocoord,
         count(*) FILTER (WHERE prev IS NULL OR prev <> node_id) AS n_kept
  FROM joined GROUP BY way_id
)
SELECT cw.way_id,
       CAST(coalesce(s.n_missing, 0) AS INTEGER) AS n_missing,
       CASE WHEN coalesce(s.n_missing, 0) > 0 THEN 'missing_node'
            WHEN coalesce(s.n_nocoord, 0) > 0 THEN 'no_coordinates'
            WHEN coalesce(s.n_kept, 0) < 2 THEN 'too_short' END AS reason
FROM cw LEFT JOIN stats s ON cw.way_id = s.way_id
"""

BROKEN_WAYS_SQL = f"""
SELECT way_id, reason, n_missing FROM ({WAY_HEALTH_SQL}) WHERE reason IS NOT NULL
"""

# Lines of current ways whose listed nodes all have coordinates (vertices compare
# with rounding: the JVM's tan and ln may differ from C libm in the last bit).
WAY_GEOMETRY_SQL = f"""
WITH cw AS ({CURRENT_WAYS_SQL}),
cn AS ({CURRENT_NODES_SQL}),
refs AS (
  SELECT way_id, generate_subscripts(node_ids, 1) AS i, unnest(node_ids) AS node_id FROM cw
),
joined AS (
  SELECT r.way_id, r.i, r.node_id, n.lon, n.lat,
         lag(r.node_id) OVER (PARTITION BY r.way_id ORDER BY r.i) AS prev
  FROM refs r LEFT JOIN cn n ON r.node_id = n.node_id
),
lines AS (
  SELECT way_id,
         list({{'x': 6378137 * lon * pi() / 180,
                'y': 6378137 * ln(tan(pi() / 4 + lat * pi() / 360))}} ORDER BY i)
           FILTER (WHERE prev IS NULL OR prev <> node_id) AS geometry,
         count(*) FILTER (WHERE lon IS NULL OR lat IS NULL) AS n_bad
  FROM joined GROUP BY way_id
)
SELECT way_id, geometry, CAST(len(geometry) AS INTEGER) AS n_vertices
FROM lines WHERE n_bad = 0 AND len(geometry) >= 2
"""
