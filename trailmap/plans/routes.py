"""Route relations, their members, and the best route per way and mode.

Route relations are few next to ways, so the member rows are small until the member
ways' lines are attached. Lines are only built for ways that some route relation
lists: the ways table is semi-joined with the member ids before node references are
resolved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmap.functions.geometry import line_length
from trailmap.functions.networks import (
    NETWORK_LEVELS,
    RANKED_ROLES,
    ROUTE_MODES,
    member_type_code,
    network_level,
)
from trailmap.functions.tags import tag
from trailmap.sources.elements import (
    CURRENT_RELATIONS_SQL,
    WAY_HEALTH_SQL,
    assemble_ways,
    duckdb_tag,
)
from trailmap.sources.schemas import ROUTE_ATTRIBUTES

ROUTE_MEMBER_COLUMNS = [
    "relation_id", "osm_id", "role", "type", "route", "network", "name", "ref", "geometry",
]


def _route_relation_rows(relations_current: DataFrame) -> DataFrame:
    """Current bicycle and hiking route relations with a recognised network code."""
    rows = relations_current.select(
        "relation_id",
        "members",
        tag("type").alias("_type"),
        tag("route").alias("route"),
        tag("network").alias("network"),
        tag("name").alias("name"),
        tag("ref").alias("ref"),
    )
    return rows.filter(
        (F.col("_type") == "route")
        & F.col("route").isin(ROUTE_MODES)
        & F.col("network").isin(list(NETWORK_LEVELS))
    ).drop("_type")


def route_relations(relations_current: DataFrame) -> DataFrame:
    return _route_relation_rows(relations_current).select(
        "relation_id", "route", "network", "name", "ref", F.size("members").alias("n_members")
    )


def network_levels(relations_current: DataFrame) -> DataFrame:
    """Level of every current ``type=route`` relation, whatever its mode."""
    rows = relations_current.select(
        "relation_id",
        tag("type").alias("_type"),
        tag("route").alias("route"),
        tag("network").alias("network"),
    )
    return rows.filter(F.col("_type") == "route").select(
        "relation_id", "route", "network", network_level("network").alias("level")
    )


def distinct_members(relations_current: DataFrame) -> DataFrame:
    """Distinct members of every route relation, with the relation's attributes."""
    rels = _route_relation_rows(relations_current)
    return (
        rels.select("relation_id", "route", "network", "name", "ref", F.inline("members"))
        .dropDuplicates(["relation_id", "member_type", "member_id", "role"])
        .select(
            "relation_id",
            F.col("member_id").alias("osm_id"),
            "role",
            member_type_code("member_type").alias("type"),
            "route",
            "network",
            "name",
            "ref",
        )
    )


def member_ids(relations_current: DataFrame) -> DataFrame:
    """``way_id`` of every way that a route relation lists, once for each time."""
    return (
        _route_relation_rows(relations_current)
        .select(F.inline("members"))
        .filter(F.col("member_type") == "way")
        .select(F.col("member_id").alias("way_id"))
    )


def member_ways(relations_current: DataFrame, ways_current: DataFrame) -> DataFrame:
    """Current ways that some route relation lists as a member."""
    return ways_current.join(member_ids(relations_current), "way_id", "left_semi")


def member_way_lines(
    relations_current: DataFrame, ways_current: DataFrame, nodes_current: DataFrame
) -> DataFrame:
    """Line and health (``assemble_ways`` columns) of the ways route relations list."""
    return assemble_ways(member_ways(relations_current, ways_current), nodes_current)


def route_members(
    relations_current: DataFrame, ways_current: DataFrame, nodes_current: DataFrame
) -> DataFrame:
    """One row per distinct member of a route relation, with the way's line if any."""
    return members_with_lines(relations_current, member_way_lines(relations_current, ways_current, nodes_current))


def members_with_lines(relations_current: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct members of the route relations with their ways' ``lines`` (``assemble_ways`` columns)."""
    members = distinct_members(relations_current)
    lines = lines.filter(F.col("reason").isNull())
    joined = members.join(
        lines.select("way_id", "geometry"),
        (members["osm_id"] == lines["way_id"]) & (members["type"] == 1),
        "left",
    )
    return joined.select(*ROUTE_MEMBER_COLUMNS)


def orphan_route_members(members: DataFrame, ways: DataFrame) -> DataFrame:
    """Way members without a usable line: ``absent`` from ways, else ``no_geometry``."""
    orphans = (
        members.filter((F.col("type") == 1) & F.col("geometry").isNull())
        .select("relation_id", "osm_id", "role")
        .distinct()
    )
    known = ways.select(F.col("way_id").alias("osm_id")).distinct().withColumn("_known", F.lit(True))
    return orphans.join(known, "osm_id", "left").select(
        "relation_id",
        "osm_id",
        "role",
        F.when(F.col("_known").isNull(), F.lit("absent")).otherwise(F.lit("no_geometry")).alias("reason"),
    )


def eligible_members(members: DataFrame) -> DataFrame:
    """Way members that count for ranking: a line, a known level and a ranked role."""
    return members.filter(
        (F.col("type") == 1)
        & F.col("geometry").isNotNull()
        & F.col("role").isin(RANKED_ROLES)
        & network_level("network").isNotNull()
    ).select(
        "relation_id",
        "osm_id",
        "role",
        "route",
        network_level("network").alias("level"),
        "name",
        "ref",
        "geometry",
    )


def best_network(eligible: DataFrame) -> DataFrame:
    """Most important relation per (way, mode): lowest level, then lowest relation id.

    Name and ref come from the chosen relation's row. The top-1 window is planned with
    a partial group limit, so each way contributes at most one row per mode to the
    shuffle.
    """
    w = Window.partitionBy("osm_id", "route").orderBy("level", "relation_id")
    return (
        eligible.withColumn("_rank", F.row_number().over(w))
        .filter("_rank = 1")
        .select(
            "osm_id",
            "route",
            F.col("level").alias("network"),
            "name",
            "ref",
            "geometry",
        )
    )


def way_routes(best: DataFrame) -> DataFrame:
    """One row per way: its best bicycle route and best hiking route side by side."""

    def mode(route: str) -> DataFrame:
        return best.filter(F.col("route") == route).select(
            "osm_id",
            F.col("geometry").alias(f"_{route}_geometry"),
            F.col("network").alias(f"{route}_network"),
            F.col("name").alias(f"{route}_name"),
            F.col("ref").alias(f"{route}_ref"),
        )

    paired = mode("bicycle").join(mode("hiking"), "osm_id", "full")
    return paired.select(
        "osm_id",
        F.coalesce("_bicycle_geometry", "_hiking_geometry").alias("geometry"),
        *ROUTE_ATTRIBUTES,
    )


def shared_mode_ways(routes: DataFrame) -> DataFrame:
    return routes.filter(
        F.col("bicycle_network").isNotNull() & F.col("hiking_network").isNotNull()
    ).select("osm_id", "bicycle_network", "bicycle_name", "hiking_network", "hiking_name")


def route_relation_lengths(relations_current: DataFrame, members: DataFrame) -> DataFrame:
    """Way-member count, members without a line and summed length per route relation."""
    per_way = (
        members.filter(F.col("type") == 1)
        .select("relation_id", "osm_id", "geometry")
        .dropDuplicates(["relation_id", "osm_id"])
    )
    stats = per_way.groupBy("relation_id").agg(
        F.count("*").alias("n_way_members"),
        F.sum(F.when(F.col("geometry").isNull(), 1).otherwise(0)).cast("long").alias("n_without_geometry"),
        F.sum(F.when(F.col("geometry").isNotNull(), line_length("geometry")).otherwise(0.0)).alias("length_m"),
    )
    rels = route_relations(relations_current)
    return rels.join(stats, "relation_id", "left").select(
        "relation_id",
        "route",
        "network",
        "name",
        F.coalesce("n_way_members", F.lit(0)).cast("long").alias("n_way_members"),
        F.coalesce("n_without_geometry", F.lit(0)).cast("long").alias("n_without_geometry"),
        F.coalesce("length_m", F.lit(0.0)).alias("length_m"),
    )


# ---------------------------------------------------------------- DuckDB oracles
# Reference SQL for DuckDB over the input tables registered as views under their
# names. Tests compare the Spark jobs with these statements.

_RELATION_TAGS_SQL = f"""
SELECT relation_id, members,
       {duckdb_tag("type")} AS type_tag,
       {duckdb_tag("route")} AS route,
       {duckdb_tag("network")} AS network,
       {duckdb_tag("name")} AS name,
       {duckdb_tag("ref")} AS ref
FROM ({CURRENT_RELATIONS_SQL})
"""

ROUTE_RELATIONS_SQL = f"""
SELECT relation_id, route, network, name, ref, CAST(len(members) AS INTEGER) AS n_members
FROM ({_RELATION_TAGS_SQL})
WHERE type_tag = 'route' AND route IN ('bicycle', 'hiking')
  AND network IN ('icn', 'ncn', 'rcn', 'lcn', 'iwn', 'nwn', 'rwn', 'lwn')
"""

NETWORK_LEVELS_SQL = f"""
SELECT relation_id, route, network,
       CAST(CASE WHEN network IN ('icn', 'iwn') THEN 1 WHEN network IN ('ncn', 'nwn') THEN 2
                 WHEN network IN ('rcn', 'rwn') THEN 3 WHEN network IN ('lcn', 'lwn') THEN 4
            END AS INTEGER) AS level
FROM ({_RELATION_TAGS_SQL})
WHERE type_tag = 'route'
"""

ORPHAN_ROUTE_MEMBERS_SQL = f"""
WITH rel AS (
  SELECT * FROM ({_RELATION_TAGS_SQL})
  WHERE type_tag = 'route' AND route IN ('bicycle', 'hiking')
    AND network IN ('icn', 'ncn', 'rcn', 'lcn', 'iwn', 'nwn', 'rwn', 'lwn')
),
m AS (
  SELECT DISTINCT relation_id, u.m.member_id AS osm_id, u.m.role AS role
  FROM rel, LATERAL (SELECT unnest(rel.members) AS m) u
  WHERE u.m.member_type = 'way'
),
health AS ({WAY_HEALTH_SQL})
SELECT m.relation_id, m.osm_id, m.role,
       CASE WHEN NOT EXISTS (SELECT 1 FROM ways w WHERE w.way_id = m.osm_id) THEN 'absent'
            ELSE 'no_geometry' END AS reason
FROM m LEFT JOIN health h ON h.way_id = m.osm_id
WHERE h.way_id IS NULL OR h.reason IS NOT NULL
"""
