"""Jobs against their DuckDB reference SQL, on the small extracts and the odd tables."""

from __future__ import annotations

import os

import pytest

from compare import duckdb_rows, spark_rows
from trailmap import jobs
from trailmap.plans import facilities, layers, routes, state
from trailmap.sources import elements

CASES = {
    "current_nodes": (jobs.current_nodes, elements.CURRENT_NODES_SQL),
    "current_ways": (jobs.current_ways, elements.CURRENT_WAYS_SQL),
    "current_relations": (jobs.current_relations, elements.CURRENT_RELATIONS_SQL),
    "broken_ways": (jobs.broken_ways, elements.BROKEN_WAYS_SQL),
    "route_relations": (jobs.route_relations, routes.ROUTE_RELATIONS_SQL),
    "network_levels": (jobs.network_levels, routes.NETWORK_LEVELS_SQL),
    "orphan_route_members": (jobs.orphan_route_members, routes.ORPHAN_ROUTE_MEMBERS_SQL),
    "cyclable_ways": (jobs.cyclable_ways, facilities.CYCLABLE_WAYS_SQL),
    "effective_cycleway": (jobs.effective_cycleway, facilities.EFFECTIVE_CYCLEWAY_SQL),
    "bicycle_oneway": (jobs.bicycle_oneway, facilities.BICYCLE_ONEWAY_SQL),
    "left_side_candidates": (jobs.left_side_candidates, facilities.LEFT_SIDE_CANDIDATES_SQL),
    "right_side_candidates": (jobs.right_side_candidates, facilities.RIGHT_SIDE_CANDIDATES_SQL),
    "generic_side_candidates": (jobs.generic_side_candidates, facilities.GENERIC_SIDE_CANDIDATES_SQL),
    "default_side_candidates": (jobs.default_side_candidates, facilities.DEFAULT_SIDE_CANDIDATES_SQL),
    "side_candidates": (jobs.side_candidates, facilities.SIDE_CANDIDATES_SQL),
    "resolved_sides": (jobs.resolved_sides, facilities.RESOLVED_SIDES_SQL),
    "way_facilities": (jobs.way_facilities, facilities.WAY_FACILITIES_SQL),
    "ways_with_facility": (jobs.ways_with_facility, facilities.WAYS_WITH_FACILITY_SQL),
    "unknown_tag_values": (jobs.unknown_tag_values, facilities.UNKNOWN_TAG_VALUES_SQL),
    "compacted_changes": (jobs.compacted_changes, state.COMPACTED_CHANGES_SQL),
    "apply_element_changes": (jobs.apply_element_changes, state.APPLY_ELEMENT_CHANGES_SQL),
    "snapshot_at_batch": (jobs.snapshot_at_batch, state.SNAPSHOT_AT_BATCH_SQL),
    "request_zooms": (jobs.request_zooms, layers.REQUEST_ZOOMS_SQL),
    "popular_tiles": (jobs.popular_tiles, layers.POPULAR_TILES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    job, sql = CASES[name]
    df = job(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols
    assert spark_rows(df) == expected
