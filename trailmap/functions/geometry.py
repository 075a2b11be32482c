"""Geometry, projection, zoom and tile expressions over vertex arrays.

A line is ``array<struct<x:double,y:double>>`` in spherical Web Mercator metres. All
helpers here return Columns built from Spark built-ins and higher-order functions, so
they run inside the JVM and need no Python workers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Radius of the Web Mercator sphere in metres.
EARTH_RADIUS_M = 6378137.0
# Circumference of that sphere in metres: the width of the zoom-0 tile.
WORLD_WIDTH_M = 40075016.6855785
# Half the circumference: the tile grid starts at -ORIGIN_M (x) and +ORIGIN_M (y).
ORIGIN_M = 20037508.342789244
# Scale denominator of zoom 0 for 256-pixel tiles; zoom = round(log2(this / scale)).
ZOOM0_SCALE_DENOMINATOR = 559082264.028
# Larger scale denominators than this carry no usable zoom.
MAX_SCALE_DENOMINATOR = 600000000.0
TILE_PIXELS = 256


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def point(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def mercator_x(lon: str | Column) -> Column:
    """Web Mercator x in metres: R * lon * pi / 180."""
    return F.lit(EARTH_RADIUS_M) * _col(lon) * F.lit(math.pi) / F.lit(180.0)


def mercator_y(lat: str | Column) -> Column:
    """Web Mercator y in metres: R * ln(tan(pi/4 + lat * pi / 360)), unclamped."""
    return F.lit(EARTH_RADIUS_M) * F.ln(
        F.tan(F.lit(math.pi / 4) + _col(lat) * F.lit(math.pi) / F.lit(360.0))
    )


def segment_lengths(geometry: str | Column) -> Column:
    """Array of Euclidean lengths of consecutive vertex pairs."""
    g = _col(geometry)
    n = F.greatest(F.size(g) - 1, F.lit(0))
    return F.zip_with(
        F.slice(g, 1, n),
        F.slice(g, 2, n),
        lambda a, b: F.sqrt(
            (b["x"] - a["x"]) * (b["x"] - a["x"]) + (b["y"] - a["y"]) * (b["y"] - a["y"])
        ),
    )


def line_length(geometry: str | Column) -> Column:
    """Planar length in projected metres, summed from the first segment onwards."""
    return F.aggregate(segment_lengths(geometry), F.lit(0.0), lambda acc, d: acc + d)


def drop_repeated_vertices(geometry: str | Column) -> Column:
    """Remove vertices equal to the one right before them."""
    g = _col(geometry)
    return F.filter(g, lambda p, i: (i == 0) | (p != F.get(g, i - 1)))


def is_closed(geometry: str | Column) -> Column:
    g = _col(geometry)
    return (F.size(g) >= 2) & (F.get(g, 0) == F.get(g, F.size(g) - 1))


def envelope(geometry: str | Column) -> list[Column]:
    """``xmin, ymin, xmax, ymax`` of the vertices, as four named columns."""
    g = _col(geometry)
    xs = F.transform(g, lambda p: p["x"])
    ys = F.transform(g, lambda p: p["y"])
    return [
        F.array_min(xs).alias("env_xmin"),
        F.array_min(ys).alias("env_ymin"),
        F.array_max(xs).alias("env_xmax"),
        F.array_max(ys).alias("env_ymax"),
    ]


def box_overlaps(
    xmin: Column, ymin: Column, xmax: Column, ymax: Column,
    bxmin: Column, bymin: Column, bxmax: Column, bymax: Column,
) -> Column:
    """True when two boxes overlap or touch."""
    return (xmin <= bxmax) & (xmax >= bxmin) & (ymin <= bymax) & (ymax >= bymin)


def zoom_resolution_col(zoom: Column) -> Column:
    return F.lit(WORLD_WIDTH_M) / (F.lit(float(TILE_PIXELS)) * F.pow(F.lit(2.0), zoom))


def tile_width(zoom: int) -> float:
    """Width in metres of one XYZ tile at ``zoom``."""
    return WORLD_WIDTH_M / 2.0**zoom


def tile_width_col(zoom: Column) -> Column:
    return F.lit(WORLD_WIDTH_M) / F.pow(F.lit(2.0), zoom)


def zoom_from_scale(scale_denominator: str | Column) -> Column:
    """Zoom of a map scale: round(log2(559082264.028 / d)), halves rounded up.

    NULL when the scale is NULL, 0 (or negative) or above 600,000,000.
    """
    d = _col(scale_denominator)
    valid = d.isNotNull() & (d > 0) & (d <= F.lit(MAX_SCALE_DENOMINATOR))
    return F.when(
        valid, F.floor(F.log2(F.lit(ZOOM0_SCALE_DENOMINATOR) / d) + F.lit(0.5)).cast("int")
    )


def undirected_segments(geometry: str | Column) -> Column:
    """Distinct undirected segments of a line, each as (ax, ay, bx, by) with a <= b."""
    g = _col(geometry)
    n = F.greatest(F.size(g) - 1, F.lit(0))
    segs = F.zip_with(
        F.slice(g, 1, n),
        F.slice(g, 2, n),
        lambda a, b: F.when(
            a <= b, F.struct(a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by"))
        ).otherwise(
            F.struct(b["x"].alias("ax"), b["y"].alias("ay"), a["x"].alias("bx"), a["y"].alias("by"))
        ),
    )
    return F.array_distinct(segs)


def tile_range(
    lo: Column, hi: Column, zoom: Column, buffer_px: float, axis: str
) -> tuple[Column, Column]:
    """Candidate tile index range covering [lo, hi] on one axis, one tile of slack.

    The exact overlap test is applied after exploding, so the slack only costs a few
    extra candidates and keeps boundary cases exact.
    """
    w = tile_width_col(zoom)
    b = w * F.lit(buffer_px / TILE_PIXELS)
    last = F.pow(F.lit(2.0), zoom).cast("long") - 1
    if axis == "x":
        first_c = F.floor((lo - b + F.lit(ORIGIN_M)) / w) - 1
        last_c = F.floor((hi + b + F.lit(ORIGIN_M)) / w) + 1
    else:
        first_c = F.floor((F.lit(ORIGIN_M) - hi - b) / w) - 1
        last_c = F.floor((F.lit(ORIGIN_M) - lo + b) / w) + 1
    return (
        F.greatest(first_c.cast("long"), F.lit(0).cast("long")),
        F.least(last_c.cast("long"), last),
    )


def tile_box(tile_x: Column, tile_y: Column, zoom: Column, buffer_px: float) -> list[Column]:
    """``xmin, ymin, xmax, ymax`` of a tile widened by ``buffer_px`` pixels."""
    w = tile_width_col(zoom)
    b = w * F.lit(buffer_px / TILE_PIXELS)
    x0 = F.lit(-ORIGIN_M) + tile_x * w
    y1 = F.lit(ORIGIN_M) - tile_y * w
    return [x0 - b, (F.lit(ORIGIN_M) - (tile_y + 1) * w) - b, (x0 + w) + b, y1 + b]
