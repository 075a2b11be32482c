"""Merged route lines and the zoom pyramid, with their reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmap.functions.geometry import is_closed, line_length
from trailmap.operators.linemerge import merge_lines
from trailmap.operators.simplify import build_pyramid, simplify_lines
from trailmap.sources.schemas import ROUTE_ATTRIBUTES

LINE_COLUMNS = ["id", "geometry", *ROUTE_ATTRIBUTES]
PYRAMID_COLUMNS = ["zoom", "id", "geometry", *ROUTE_ATTRIBUTES]
PYRAMID_ZOOMS = list(range(4, 14))


def merged_route_lines(routes: DataFrame, degrees: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Stitch ``way_routes`` rows with equal route attributes into maximal lines.

    Returns ``(lines, way_line_ids)``. ``degrees`` carries whole-group end counts when
    ``routes`` holds only part of some groups.
    """
    lines, membership = merge_lines(routes, "osm_id", "geometry", ROUTE_ATTRIBUTES, degrees)
    return lines.select(*LINE_COLUMNS), membership


def best_level_col() -> Column:
    """The better (smaller) of the two network levels; a NULL mode is ignored."""
    return F.least(F.col("bicycle_network"), F.col("hiking_network"))


def route_line_lengths(lines: DataFrame) -> DataFrame:
    return lines.select(
        "id",
        line_length("geometry").alias("length_m"),
        F.size("geometry").alias("n_vertices"),
        is_closed("geometry").alias("is_ring"),
    )


def long_route_lines(lines: DataFrame, metres: float = 20.0) -> DataFrame:
    return lines.filter(line_length("geometry") > F.lit(float(metres)))


def important_route_lines(lines: DataFrame, max_level: int) -> DataFrame:
    return lines.filter(best_level_col() <= F.lit(int(max_level)))


def simplified_route_lines(lines: DataFrame, tolerance: float) -> DataFrame:
    """Douglas-Peucker at ``tolerance``; attributes joined back from the lines."""
    simplified = simplify_lines(lines, tolerance)
    return simplified.join(lines.drop("geometry"), "id").select(
        "id", "geometry", F.size("geometry").alias("n_vertices"), *ROUTE_ATTRIBUTES
    )


def route_pyramid(lines: DataFrame) -> DataFrame:
    return build_pyramid(lines, ROUTE_ATTRIBUTES).select(*PYRAMID_COLUMNS)


def pyramid_zoom_counts(pyramid: DataFrame) -> DataFrame:
    """Lines, vertices and length per zoom 4-13; zooms without rows give zeros."""
    spark = pyramid.sparkSession
    zooms = spark.range(4, 14).select(F.col("id").cast("int").alias("zoom"))
    stats = pyramid.groupBy("zoom").agg(
        F.count("*").alias("n_lines"),
        F.sum(F.size("geometry")).cast("long").alias("n_vertices"),
        F.sum(line_length("geometry")).alias("length_m"),
    )
    return zooms.join(stats, "zoom", "left").select(
        "zoom",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("n_vertices", F.lit(0)).cast("long").alias("n_vertices"),
        F.coalesce("length_m", F.lit(0.0)).alias("length_m"),
    )


def route_length_by_level(lines: DataFrame) -> DataFrame:
    per_mode = lines.select(
        line_length("geometry").alias("_len"),
        F.inline(
            F.filter(
                F.array(
                    F.struct(F.lit("bicycle").alias("route"), F.col("bicycle_network").alias("level")),
                    F.struct(F.lit("hiking").alias("route"), F.col("hiking_network").alias("level")),
                ),
                lambda e: e["level"].isNotNull(),
            )
        ),
    )
    return per_mode.groupBy("route", "level").agg(
        F.count("*").alias("n_lines"), F.sum("_len").alias("length_m")
    )


def merge_group_sizes(routes: DataFrame, lines: DataFrame) -> DataFrame:
    """Ways, lines and rings per attribute group (NULL equal to NULL)."""
    ways = routes.groupBy(*ROUTE_ATTRIBUTES).agg(F.count("*").alias("n_ways"))
    merged = lines.groupBy(*ROUTE_ATTRIBUTES).agg(
        F.count("*").alias("n_lines"),
        F.sum(F.when(is_closed("geometry"), 1).otherwise(0)).cast("long").alias("n_rings"),
    )
    cond = None
    for c in ROUTE_ATTRIBUTES:
        e = ways[c].eqNullSafe(merged[c])
        cond = e if cond is None else cond & e
    joined = ways.join(merged, cond, "left")
    return joined.select(
        *[ways[c] for c in ROUTE_ATTRIBUTES],
        "n_ways",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("n_rings", F.lit(0)).cast("long").alias("n_rings"),
    )
