"""Full builds of both layers from an element state.

``RouteBuild`` and ``FacilityBuild`` hold the intermediate tables of one build as
lazy DataFrames, so a caller can take any stage (members, best routes, merged lines,
pyramid, highways, facility features) without recomputing the ones before it more
than Spark's own plan reuse does. The merged lines are materialised once, because
the line merge is iterative and checkpointed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmap.plans import facilities as fac
from trailmap.plans import route_lines as rl
from trailmap.plans import routes as rt
from trailmap.plans.state import ElementState
from trailmap.session import materialize
from trailmap.sources.elements import assemble_ways


@dataclass
class RouteBuild:
    """The route layer of one element state, stage by stage."""

    state: ElementState

    @cached_property
    def members(self) -> DataFrame:
        """Route members with the lines of their ways."""
        s = self.state
        return rt.route_members(s.relations, s.ways, s.nodes)

    @cached_property
    def eligible(self) -> DataFrame:
        return rt.eligible_members(self.members)

    @cached_property
    def best(self) -> DataFrame:
        return rt.best_network(self.eligible)

    @cached_property
    def routes(self) -> DataFrame:
        """Materialised once: the merge and any refresh read it several times."""
        return materialize(rt.way_routes(self.best))

    @cached_property
    def _merged(self) -> tuple[DataFrame, DataFrame]:
        lines, membership = rl.merged_route_lines(self.routes)
        return materialize(lines), membership

    @property
    def lines(self) -> DataFrame:
        return self._merged[0]

    @property
    def way_line_ids(self) -> DataFrame:
        return self._merged[1]

    @cached_property
    def pyramid(self) -> DataFrame:
        return rl.route_pyramid(self.lines)


@dataclass
class FacilityBuild:
    """The facility layer of one element state and the host road table.

    With ``narrow_nodes`` the node table is first semi-joined with the node ids the
    ways list, which pays off when the ways are a small part of the map (a refresh).
    """

    state: ElementState
    roads: DataFrame
    narrow_nodes: bool = False

    @cached_property
    def _rows(self) -> DataFrame:
        """Cyclable ways with tags and node list; every later stage reads this one plan,
        so Spark reuses its shuffle instead of resolving way versions again."""
        return fac.cyclable_ways(self.state.ways, keep=("node_ids",))

    @cached_property
    def cyclable(self) -> DataFrame:
        return self._rows.drop("node_ids")

    @cached_property
    def assembled(self) -> DataFrame:
        """Cyclable ways with their line and health, materialised once: the highways
        table and the quarantine are both parts of it. The tags join lines that are still
        dealt by way, so lines are not moved again."""
        ways = self._rows.select(F.col("osm_id").alias("way_id"), "node_ids")
        nodes = self.state.nodes
        if self.narrow_nodes:
            nodes = self.state.nodes_among(ways.select(F.explode("node_ids").alias("node_id")))
        lines = assemble_ways(ways, nodes).withColumnRenamed("way_id", "osm_id").drop("n_vertices")
        return materialize(self.cyclable.join(lines, "osm_id"))

    @cached_property
    def highways(self) -> DataFrame:
        return fac.import_highways(self.assembled)

    @cached_property
    def quarantine(self) -> DataFrame:
        """Cyclable ways that cannot get a line, with the reason."""
        return self.assembled.filter(F.col("reason").isNotNull()).select(F.col("osm_id").alias("way_id"), "reason", "n_missing")

    @cached_property
    def features(self) -> DataFrame:
        return fac.facility_features(self.highways, self.roads)


def share_lines(routes: RouteBuild, facilities: FacilityBuild) -> None:
    """Give two builds of one state the lines of all ways that either shows, worked out once."""
    state = facilities.state
    lines = assemble_ways(state.ways, state.nodes).withColumnRenamed("way_id", "osm_id").drop("n_vertices")
    cyclable = facilities.cyclable.withColumn("_cyclable", F.lit(True))
    members = rt.member_ids(state.relations).select(F.col("way_id").alias("osm_id"), F.lit(True).alias("_member")).distinct()
    # Tags and marks join lines that are still dealt by way, so lines are not moved again.
    drawn = materialize(lines.join(cyclable, "osm_id", "left").join(members, "osm_id", "left").where("_cyclable or _member"))
    facilities.__dict__["assembled"] = drawn.where("_cyclable").drop("_cyclable", "_member")
    of_members = drawn.where("_member").select(F.col("osm_id").alias("way_id"), "geometry", "reason")
    routes.__dict__["members"] = rt.members_with_lines(state.relations, of_members)
