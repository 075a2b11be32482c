"""Long-distance routes whose relation lists other route relations, its stages, instead of ways."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmap.functions.networks import ROUTE_MODES
from trailmap.functions.tags import tag
from trailmap.session import materialize


def superroute_ways(relations_current: DataFrame) -> DataFrame:
    """Every way that a super-route reaches through its stages, with the fewest steps to it.

    A stage must be a route of the same kind. Stages are followed step by step, and none
    twice for the same super-route, so relations may contain themselves.
    """
    tags = [tag(key).alias(key) for key in ("type", "route", "network", "name", "ref")]
    routes = relations_current.select("relation_id", "members", *tags)
    routes = routes.where(F.col("type").isin("route", "superroute") & F.col("route").isin(ROUTE_MODES))
    members = routes.select("relation_id", "route", F.inline("members")).where("member_id is not null")
    members = materialize(members.select("relation_id", "route", "member_type", "member_id").distinct())
    ways = members.where("member_type = 'way'").select(F.col("relation_id").alias("stage"), F.col("member_id").alias("osm_id"))
    listed = members.where("member_type = 'relation'")
    kinds = routes.select(F.col("relation_id").alias("member_id"), "route")
    steps = materialize(
        listed.join(kinds, ["member_id", "route"]).select(F.col("relation_id").alias("stage"), F.col("member_id").alias("next"))
    )

    newest = materialize(listed.select("relation_id", F.col("relation_id").alias("stage"), F.lit(0).alias("depth")).distinct())
    reached = [newest]
    while not newest.isEmpty():
        known = reduce(DataFrame.unionByName, reached).select("relation_id", "stage")
        onward = newest.join(steps, "stage").select("relation_id", F.col("next").alias("stage"), F.col("depth") + 1)
        newest = materialize(onward.toDF("relation_id", "stage", "depth").distinct().join(known, ["relation_id", "stage"], "left_anti"))
        reached.append(newest)
    found = reduce(DataFrame.unionByName, reached).join(ways, "stage")
    found = found.groupBy("relation_id", "osm_id").agg(F.min("depth").alias("depth"))
    return found.join(routes.select("relation_id", "route", "network", "name", "ref"), "relation_id")
