"""Order-free comparison of Spark results with plain Python or DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["nodes", "ways", "relations", "roads", "element_changes", "tile_requests"]


def normalise(value, digits: int = 6):
    """Hashable, comparable form of a result value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(normalise(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v, digits) for v in value)
    return value


def spark_rows(df, digits: int = 6) -> list:
    return sorted((normalise(tuple(r), digits) for r in df.collect()), key=repr)


def duckdb_rows(data_dir: str, sql: str, digits: int = 6) -> tuple[list[str], list]:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = sorted((normalise(tuple(r), digits) for r in rel.fetchall()), key=repr)
    con.close()
    return cols, rows
