"""Way lines and projection against DuckDB, compared to the micrometre."""

from __future__ import annotations

import os

import pytest
from compare import duckdb_rows, spark_rows
from trailmap import jobs
from trailmap.sources import elements


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_way_geometry_matches_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    df = jobs.way_geometry(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, elements.WAY_GEOMETRY_SQL, digits=6)
    assert df.columns == cols
    assert spark_rows(df, digits=6) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_projection_matches_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r.node_id: (r.x, r.y) for r in jobs.projected_nodes(spark, data_dir).collect()}
    _, expected = duckdb_rows(data_dir, elements.PROJECTED_NODES_SQL, digits=12)
    assert len(got) == len(expected)
    for node_id, x, y in expected:
        gx, gy = got[node_id]
        assert abs(gx - x) <= 1e-6 and abs(gy - y) <= 1e-6
