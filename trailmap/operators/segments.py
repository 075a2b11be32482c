"""Containment of lines in lines by shared segments.

A part lies in a line when every undirected segment of the part (two consecutive
vertices, order ignored, exact coordinates) is also a segment of the line. That is
exact for lines stitched from the very ways being tested, and it turns a spatial
predicate into an equi-join on segments instead of a nested loop over boxes. A
collinear copy with extra vertices does not match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmap.functions.geometry import undirected_segments


def parts_in_lines(
    parts: DataFrame, part_keys: list[str], lines: DataFrame, line_key: str = "id"
) -> DataFrame:
    """``part_keys`` and ``line_id`` of every (part, line) with the part in the line.

    Parts without any segment lie in no line.
    """
    p = parts.select(
        *part_keys, undirected_segments("geometry").alias("_segs")
    ).filter(F.size("_segs") > 0)
    p = p.select(*part_keys, F.size("_segs").alias("_n"), F.explode("_segs").alias("seg"))
    ln = lines.select(
        F.col(line_key).alias("line_id"), F.explode(undirected_segments("geometry")).alias("seg")
    )
    matched = p.join(ln, "seg").groupBy(*part_keys, "_n", "line_id").agg(F.count("*").alias("_hits"))
    return matched.filter(F.col("_hits") == F.col("_n")).select(*part_keys, "line_id")


def geometry_key(geometry: str | Column) -> Column:
    """Direction-free identity of a line: its sorted set of undirected segments."""
    return F.array_sort(undirected_segments(geometry))


def drop_equal_lines(lines: DataFrame, removed: DataFrame) -> DataFrame:
    """Lines whose geometry equals none of ``removed``, ignoring direction and attributes."""
    keys = removed.select(geometry_key("geometry").alias("_gkey")).distinct()
    return (
        lines.withColumn("_gkey", geometry_key("geometry"))
        .join(keys, "_gkey", "left_anti")
        .drop("_gkey")
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """``id`` and ``geometry`` of each distinct geometry, with the smallest id that has it."""
    return lines.groupBy("geometry").agg(F.min("id").alias("id")).select("id", "geometry")
