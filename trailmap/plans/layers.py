"""Layer queries: one box, every logged request, and every tile at chosen zooms.

A box query is a filter on the stored layer's envelope columns, which reach the
Parquet scan as pushed filters. Answering many boxes at once is a spatial join; Spark
would plan a pure range join as a nested loop, so boxes and features meet on grid
cells instead: features are exploded to the cells they cover, boxes to those of them that
they overlap; both are equi-joined on (level, cell), tested exactly, and each pair is kept only in the one cell that holds
the upper-left corner of the two boxes' overlap, which makes the result free of
duplicates without a distinct.

Many requests share one popular tile. Requests for one box go through the join as one list
of ids, which is written out only beside the features found: answers are many times larger
than requests and features, so they are never moved. Boxes and cells with very many
requests are counted first and split over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmap.functions.geometry import (
    ORIGIN_M,
    WORLD_WIDTH_M,
    box_overlaps,
    envelope,
    tile_box,
    tile_range,
    tile_width_col,
    zoom_from_scale,
    zoom_resolution_col,
)
from trailmap.session import materialize
from trailmap.sources.schemas import FACILITY_COLUMNS, ROUTE_ATTRIBUTES

ROUTE_MIN_ZOOM = 4
ROUTE_FULL_DETAIL_ZOOM = 13
FACILITY_MIN_ZOOM = 11
ROUTE_BUFFER_PX = 4.0
FACILITY_BUFFER_PX = 16.0
# Facility tiles omit the way's id.
FACILITY_TILE_COLUMNS = [c for c in FACILITY_COLUMNS if c != "osm_id"]
# Finest grid zoom of the many-box join.
MAX_GRID_ZOOM = 13
# Up to this grid zoom, the occupied cells of a level are few enough for every task.
COARSE_GRID_ZOOM = 6
# The projection puts the last latitude before the pole about six world widths away.
MOST_WORLDS = 8.0


def with_envelope(features: DataFrame) -> DataFrame:
    return features.select("*", *envelope("geometry"))


def _in_box(xmin: float, ymin: float, xmax: float, ymax: float) -> Column:
    return box_overlaps(
        F.col("env_xmin"), F.col("env_ymin"), F.col("env_xmax"), F.col("env_ymax"),
        F.lit(float(xmin)), F.lit(float(ymin)), F.lit(float(xmax)), F.lit(float(ymax)),
    )


def route_layer_box(
    pyramid: DataFrame, xmin: float, ymin: float, xmax: float, ymax: float, zoom: int
) -> DataFrame:
    """Route features of one box and zoom: geometry and the six attributes, no id."""
    cols = ["geometry", *ROUTE_ATTRIBUTES]
    if zoom < ROUTE_MIN_ZOOM:
        return pyramid.select(*cols).limit(0)
    level = min(int(zoom), ROUTE_FULL_DETAIL_ZOOM)
    rows = pyramid.filter(F.col("zoom") == level)
    if "env_xmin" not in rows.columns:
        rows = with_envelope(rows)
    return rows.filter(_in_box(xmin, ymin, xmax, ymax)).select(*cols)


def facility_layer_box(
    features: DataFrame, xmin: float, ymin: float, xmax: float, ymax: float, zoom: int
) -> DataFrame:
    """Facility features of one box from zoom 11 up, unsimplified."""
    if zoom < FACILITY_MIN_ZOOM:
        return features.select(*FACILITY_COLUMNS).limit(0)
    rows = features if "env_xmin" in features.columns else with_envelope(features)
    return rows.filter(_in_box(xmin, ymin, xmax, ymax)).select(*FACILITY_COLUMNS)


# ---------------------------------------------------------------- requests


REQUEST_BOX = ["xmin", "ymin", "xmax", "ymax"]


def _zoomed_requests(requests: DataFrame) -> DataFrame:
    """Every distinct request with its box, zoom and whether the box is valid."""
    zoom = zoom_from_scale("scale_denominator")
    valid = (
        F.col("xmin").isNotNull()
        & F.col("ymin").isNotNull()
        & F.col("xmax").isNotNull()
        & F.col("ymax").isNotNull()
        & (F.col("xmin") <= F.col("xmax"))
        & (F.col("ymin") <= F.col("ymax"))
    )
    return requests.dropDuplicates(["request_id"]).select(
        "request_id", "layer", zoom.alias("zoom"), F.coalesce(valid, F.lit(False)).alias("valid_box"), *REQUEST_BOX
    )


def request_zooms(requests: DataFrame) -> DataFrame:
    """Zoom, resolution and box validity of every distinct request."""
    return _zoomed_requests(requests).select(
        "request_id", "layer", "zoom", zoom_resolution_col(F.col("zoom")).alias("resolution_m"), "valid_box"
    )


def _valid_requests(requests: DataFrame, layer: str) -> DataFrame:
    usable = (F.col("layer") == layer) & F.col("valid_box") & F.col("zoom").isNotNull()
    return _zoomed_requests(requests).filter(usable).select("request_id", "zoom", *REQUEST_BOX)


def _cells(level: Column, xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Grid cells (tiles of zoom ``level``) that a box covers, as an array of structs."""
    w = tile_width_col(level)
    # No projected point is more than MOST_WORLDS world widths away, however large the box.
    most = F.lit(MOST_WORLDS) * F.pow(F.lit(2.0), level)
    x0, x1, y0, y1 = xmin + F.lit(ORIGIN_M), xmax + F.lit(ORIGIN_M), F.lit(ORIGIN_M) - ymax, F.lit(ORIGIN_M) - ymin
    cx0, cx1, cy0, cy1 = (F.floor(F.greatest(-most, F.least(most, c / w))) for c in (x0, x1, y0, y1))
    return F.flatten(
        F.transform(
            F.sequence(cx0, cx1),
            lambda cx: F.transform(
                F.sequence(cy0, cy1),
                lambda cy: F.struct(level.alias("g"), cx.alias("cx"), cy.alias("cy")),
            ),
        )
    )


def _owner_cell(level: Column, px: Column, py: Column) -> tuple[Column, Column]:
    w = tile_width_col(level)
    return F.floor((px + F.lit(ORIGIN_M)) / w), F.floor((F.lit(ORIGIN_M) - py) / w)


def _fit_level(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Finest grid zoom (at most MAX_GRID_ZOOM) whose cells are at least as large as
    the box, so the box touches at most 2 x 2 cells there."""
    extent = F.greatest(xmax - xmin, ymax - ymin, F.lit(1e-9))
    fit = F.floor(F.log2(F.lit(WORLD_WIDTH_M) / extent)).cast("int")
    return F.greatest(F.lit(0), F.least(fit, F.lit(MAX_GRID_ZOOM)))


def _occupied_visits(boxes: DataFrame, occupied: DataFrame) -> DataFrame:
    """Each box with every occupied cell (``level``, ``cell``) that it overlaps."""
    above = F.expr("struct(_a as g, shiftright(cell.cx, cell.g - _a) as cx, shiftright(cell.cy, cell.g - _a) as cy)")
    listed = occupied.select("level", "cell", F.explode(F.sequence(F.lit(0), F.col("cell.g"))).alias("_a"))
    listed = listed.select("level", "cell", above.alias("_above"), (F.col("_a") == F.col("cell.g")).alias("_own"))
    corners = [F.col(c) for c in ("bxmin", "bymin", "bxmax", "bymax")]
    probes = boxes.withColumn("_fit", _fit_level(*corners)).select("*", F.explode(F.sequence(F.lit(0), F.col("_fit"))).alias("_b"))
    probes = probes.select("*", F.explode(_cells(F.col("_b"), *corners)).alias("_above"))
    # Only the cells of the box's own size lead to finer ones.
    finer = F.when(F.col("_b") == F.col("_fit"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    probes = probes.withColumn("_own", F.explode(finer)).drop("_b", "_fit")
    # Cells of the coarsest zooms are at most a few thousand for each level, so every task knows which are occupied
    # and boxes leave the empty ones, in which they would all meet, before they move.
    coarse = listed.where("_own").where(F.col("cell.g") <= COARSE_GRID_ZOOM).select("level", "_above").distinct()
    coarse = F.broadcast(coarse.withColumn("_filled", F.lit(True)))
    probes = probes.join(coarse, ["level", "_above"], "left").where(
        ~F.col("_own") | (F.col("_above.g") > COARSE_GRID_ZOOM) | F.col("_filled")
    )
    found = probes.drop("_filled").join(listed, ["level", "_above", "_own"])
    w = tile_width_col(F.col("cell.g"))
    inside = (
        F.col("cell.cx").between(F.floor((corners[0] + F.lit(ORIGIN_M)) / w), F.floor((corners[2] + F.lit(ORIGIN_M)) / w))
        & F.col("cell.cy").between(F.floor((F.lit(ORIGIN_M) - corners[3]) / w), F.floor((F.lit(ORIGIN_M) - corners[1]) / w))
    )
    return found.where(inside).drop("_above", "_own")


# Requests per task where very many meet in one box or grid cell.
REQUESTS_PER_SPLIT = 200000


def _splits(counted: DataFrame, keys: list[str], n: Column) -> DataFrame:
    """Into how many parts to split each of the ``keys`` that sum up to more than ``REQUESTS_PER_SPLIT``.

    There is at most one for every ``REQUESTS_PER_SPLIT`` counted, so every task can know them all.
    """
    many = counted.groupBy(*keys).agg(F.sum(n).alias("_n")).filter(F.col("_n") > REQUESTS_PER_SPLIT)
    return many.select(*keys, F.ceil(F.col("_n") / F.lit(REQUESTS_PER_SPLIT)).cast("int").alias("_splits"))


def boxes_join_features(boxes: DataFrame, features: DataFrame, max_level: Column, weight: str | None = None) -> DataFrame:
    """Pairs of (box, feature) whose boxes overlap or touch, each pair once.

    ``boxes`` has ``level, bxmin, bymin, bxmax, bymax``; ``features`` has ``level``
    and envelope columns. Each feature goes to the cells of the one grid zoom whose cells
    are at least its size (at most ``max_level``), so it touches at most 2 x 2 cells. Boxes
    visit only cells that hold features: the occupied cells are listed under all cells
    above them, and a box looks up the at most 2 x 2 cells of its own size, which lead to
    all finer ones, and those above it. A box may therefore be as large as the world.
    A pair is kept only in the cell that holds the upper-left corner of the two boxes'
    overlap.

    The column ``weight`` of ``boxes``, if given, tells for how many requests a box stands, and
    ``_part`` tells rows of one box apart. Where boxes of very many requests meet in one cell,
    they are dealt to several tasks, each with a copy of the cell's features.
    """
    feats = features.withColumn(
        "_g",
        F.least(
            _fit_level(F.col("env_xmin"), F.col("env_ymin"), F.col("env_xmax"), F.col("env_ymax")),
            max_level,
        ),
    )
    f = feats.select(
        "*",
        F.explode(
            _cells(F.col("_g"), F.col("env_xmin"), F.col("env_ymin"), F.col("env_xmax"), F.col("env_ymax"))
        ).alias("cell"),
    )
    place = ["level", "bxmin", "bymin", "bxmax", "bymax"]
    probes = boxes.groupBy(*place).agg(F.sum(weight).alias("_weight")) if weight else boxes
    visits = _occupied_visits(probes, f.select("level", "cell").distinct())
    visits = materialize(visits) if weight else visits
    keys = ["level", "cell"]
    if weight:
        busy = F.broadcast(materialize(_splits(visits, keys, F.col("_weight"))))
        # What the boxes carry joins them only now, so it is not copied to every cell they look up.
        visits = visits.drop("_weight").join(boxes, place)
        parts = F.coalesce("_splits", F.lit(1))
        turn = F.pmod(F.xxhash64("bxmin", "bymin", "bxmax", "bymax", "_part"), parts.cast("long")).cast("int")
        visits = visits.join(busy, keys, "left").withColumn("_turn", turn).drop("_splits")
        f = f.join(busy, keys, "left").withColumn("_turn", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_splits")
        keys = [*keys, "_turn"]
    joined = visits.join(f, keys)
    overlap = box_overlaps(
        F.col("env_xmin"), F.col("env_ymin"), F.col("env_xmax"), F.col("env_ymax"),
        F.col("bxmin"), F.col("bymin"), F.col("bxmax"), F.col("bymax"),
    )
    ox, oy = _owner_cell(
        F.col("_g"),
        F.greatest(F.col("env_xmin"), F.col("bxmin")),
        F.least(F.col("env_ymax"), F.col("bymax")),
    )
    return joined.filter(overlap & (F.col("cell.cx") == ox) & (F.col("cell.cy") == oy)).drop("cell", "_g", "_turn")


def _answered(requests: DataFrame, features: DataFrame, max_level: Column) -> DataFrame:
    """Each of ``requests`` (``request_id, zoom, level`` and its box) with every feature in its box.

    Requests for one box travel together as a list of ids, and lists are written out only where
    their features are, so no answer is moved. One popular tile can draw a large share of all
    requests; its list is split.
    """
    box = ["level", "zoom", "bxmin", "bymin", "bxmax", "bymax"]
    keyed = requests.select("request_id", "level", "zoom", *[F.col(c).alias(f"b{c}") for c in REQUEST_BOX])
    parts = F.coalesce("_splits", F.lit(1)).cast("long")
    split = keyed.join(F.broadcast(_splits(keyed, box, F.lit(1))), box, "left")
    split = split.withColumn("_part", F.pmod(F.xxhash64("request_id"), parts))
    boxes = split.groupBy(*box, "_part").agg(F.collect_list("request_id").alias("_ids"), F.count("*").alias("_requests"))
    hits = boxes_join_features(boxes, features, max_level, "_requests")
    return hits.withColumn("request_id", F.explode("_ids"))


def viewport_route_features(requests: DataFrame, pyramid: DataFrame) -> DataFrame:
    """Route layer rows of every valid route request, one row per (request, feature)."""
    reqs = _valid_requests(requests, "routes").filter(F.col("zoom") >= ROUTE_MIN_ZOOM)
    reqs = reqs.withColumn("level", F.least(F.col("zoom"), F.lit(ROUTE_FULL_DETAIL_ZOOM)))
    feats = with_envelope(pyramid).withColumnRenamed("zoom", "level")
    hits = _answered(reqs, feats, F.least(F.col("level"), F.lit(MAX_GRID_ZOOM)))
    return hits.select("request_id", "zoom", "geometry", *ROUTE_ATTRIBUTES)


def viewport_facility_features(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Facility layer rows of every valid facility request from zoom 11 up."""
    reqs = _valid_requests(requests, "facilities").filter(F.col("zoom") >= FACILITY_MIN_ZOOM)
    feats = with_envelope(features).withColumn("level", F.lit(0))
    hits = _answered(reqs.withColumn("level", F.lit(0)), feats, F.lit(MAX_GRID_ZOOM))
    return hits.select("request_id", "zoom", *FACILITY_COLUMNS)


# ---------------------------------------------------------------- tiles


def tile_features(features: DataFrame, buffer_px: float) -> DataFrame:
    """Assign each feature row to every tile of its ``zoom`` whose buffered box it touches.

    The candidate tile range comes from the envelope with one tile of slack, and the
    exact overlap test decides. Rows are written out where they are, with no shuffle: most
    lines touch one or two tiles, and the tiles of a long one stream through its task.
    """
    rows = features if "env_xmin" in features.columns else with_envelope(features)
    z = F.col("zoom")
    x0, x1 = tile_range(F.col("env_xmin"), F.col("env_xmax"), z, buffer_px, "x")
    y0, y1 = tile_range(F.col("env_ymin"), F.col("env_ymax"), z, buffer_px, "y")
    tiles = rows.select("*", F.explode(F.sequence(x0, F.greatest(x1, x0 - 1))).alias("tile_x"))
    tiles = tiles.filter(F.col("tile_x") <= x1)
    tiles = tiles.select("*", F.explode(F.sequence(y0, F.greatest(y1, y0 - 1))).alias("tile_y"))
    tiles = tiles.filter(F.col("tile_y") <= y1)
    bx0, by0, bx1, by1 = tile_box(F.col("tile_x"), F.col("tile_y"), z, buffer_px)
    inside = box_overlaps(
        F.col("env_xmin"), F.col("env_ymin"), F.col("env_xmax"), F.col("env_ymax"), bx0, by0, bx1, by1
    )
    return tiles.filter(inside).withColumn("tile_x", F.col("tile_x").cast("int")).withColumn(
        "tile_y", F.col("tile_y").cast("int")
    )


def _at_tile_zooms(pyramid: DataFrame, zooms: list[int]) -> DataFrame:
    """Pyramid rows with their envelope, once for each tile zoom that reads them.

    A tile of zoom ``z`` reads pyramid zoom ``min(z, 13)``; each pyramid row is paired
    with the tile zooms that read it by exploding a literal list, with no join.
    """
    wanted = sorted({int(z) for z in zooms if int(z) >= ROUTE_MIN_ZOOM})
    rows = with_envelope(pyramid).withColumnRenamed("zoom", "level")
    readers = F.filter(
        F.array(*[F.lit(z) for z in wanted]) if wanted else F.array().cast("array<int>"),
        lambda z: F.least(z, F.lit(ROUTE_FULL_DETAIL_ZOOM)) == F.col("level"),
    )
    return rows.select("*", F.explode(readers).alias("zoom"))


def route_tile_features(pyramid: DataFrame, zooms: list[int]) -> DataFrame:
    """Route layer rows of every tile at the given zooms, with the 4 pixel buffer."""
    cols = ["zoom", "tile_x", "tile_y", "geometry", *ROUTE_ATTRIBUTES]
    return tile_features(_at_tile_zooms(pyramid, zooms), ROUTE_BUFFER_PX).select(*cols)


def _facilities_at_tile_zooms(features: DataFrame, zooms: list[int]) -> DataFrame:
    wanted = sorted({int(z) for z in zooms if int(z) >= FACILITY_MIN_ZOOM})
    tile_zooms = F.array(*[F.lit(z) for z in wanted]) if wanted else F.array().cast("array<int>")
    return with_envelope(features).select("*", F.explode(tile_zooms).alias("zoom"))


def facility_tile_features(features: DataFrame, zooms: list[int]) -> DataFrame:
    """Facility layer rows of every tile at the given zooms (11 and up), 16 px buffer."""
    cols = ["zoom", "tile_x", "tile_y", *FACILITY_TILE_COLUMNS]
    return tile_features(_facilities_at_tile_zooms(features, zooms), FACILITY_BUFFER_PX).select(*cols)


def tile_feature_counts(tile_rows: DataFrame) -> DataFrame:
    return tile_rows.groupBy("zoom", "tile_x", "tile_y").agg(
        F.count("*").alias("n_features"), F.sum(F.size("geometry")).cast("long").alias("n_vertices")
    )


def requested_tiles(requests: DataFrame) -> DataFrame:
    """How many requests of each layer have the centre of their box in each tile."""
    reqs = _zoomed_requests(requests).filter(F.col("valid_box") & F.col("zoom").isNotNull())
    w = tile_width_col(F.col("zoom"))
    cx = (F.col("xmin") + F.col("xmax")) / 2
    cy = (F.col("ymin") + F.col("ymax")) / 2
    return reqs.select(
        "layer",
        "zoom",
        F.floor((cx + F.lit(ORIGIN_M)) / w).cast("long").alias("tile_x"),
        F.floor((F.lit(ORIGIN_M) - cy) / w).cast("long").alias("tile_y"),
    ).groupBy("layer", "zoom", "tile_x", "tile_y").agg(F.count("*").alias("n_requests"))


def popular_tiles(requests: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most requested tiles per layer, by the tile holding each box centre."""
    rank_w = Window.partitionBy("layer").orderBy(
        F.col("n_requests").desc(), "zoom", "tile_x", "tile_y"
    )
    return (
        requested_tiles(requests).withColumn("rank", F.row_number().over(rank_w))
        .filter(F.col("rank") <= k)
        .select("layer", F.col("rank").cast("int"), "zoom", "tile_x", "tile_y", "n_requests")
    )


def _touched_range(lo: Column, hi: Column, zoom: Column, buffer_px: float, axis: str) -> tuple[Column, Column]:
    """First and last tile index on one axis whose buffered box overlaps or touches [lo, hi]; null if there is none."""
    first, last = tile_range(lo, hi, zoom, buffer_px, axis)

    def touches(index: Column) -> Column:
        x0, y0, x1, y1 = tile_box(index, index, zoom, buffer_px)
        return (lo <= x1) & (hi >= x0) if axis == "x" else (lo <= y1) & (hi >= y0)

    # Only the slack at both ends of the candidates can miss.
    some = first <= last
    head = F.filter(F.sequence(first, F.least(last, first + 3)), touches)
    tail = F.filter(F.sequence(last, F.greatest(first, last - 3)), touches)
    return F.when(some, F.get(head, 0)), F.when(some, F.get(tail, 0))


def covered_tiles(rows: DataFrame, buffer_px: float) -> DataFrame:
    """Each tile that some row with a ``zoom`` and an envelope touches, once.

    One line with a misplaced vertex can touch millions of tiles, and many such lines the
    same ones. Envelopes are therefore cut into columns of tiles, and a column's overlaps are
    removed while it is still a list of ranges, so only tiles of the result are ever written out.
    """
    z = F.col("zoom")
    x0, x1 = _touched_range(F.col("env_xmin"), F.col("env_xmax"), z, buffer_px, "x")
    y0, y1 = _touched_range(F.col("env_ymin"), F.col("env_ymax"), z, buffer_px, "y")
    ends = [c.cast("int").alias(name) for c, name in ((x0, "_x0"), (x1, "_x1"), (y0, "_y0"), (y1, "_y1"))]
    ranges = rows.select("zoom", *ends).distinct().where("_x0 <= _x1 and _y0 <= _y1")
    columns = ranges.select("zoom", F.explode(F.sequence("_x0", "_x1")).alias("tile_x"), "_y0", "_y1")
    # A few bytes here become many tiles, so the partitions must not be put together by their size.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = columns.groupBy("zoom", "tile_x", "_y0").agg(F.max("_y1").alias("_y1")).repartition(parts, "zoom", "tile_x")
    earlier = Window.partitionBy("zoom", "tile_x").orderBy("_y0").rowsBetween(Window.unboundedPreceding, -1)
    columns = columns.withColumn("_y0", F.greatest("_y0", F.max("_y1").over(earlier) + 1)).where("_y0 <= _y1")
    return columns.select("zoom", "tile_x", F.explode(F.sequence("_y0", "_y1")).alias("tile_y"))


def changed_rows(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the rows that one of two tables holds more often than the other."""
    rows = old.select(*columns, F.lit(-1).alias("_w")).unionByName(new.select(*columns, F.lit(1).alias("_w")))
    return rows.groupBy(*columns).agg(F.sum("_w").alias("_net")).where("_net != 0").drop("_net")


def changed_route_tiles(old: DataFrame, new: DataFrame, zooms: list[int]) -> DataFrame:
    """Tiles whose multiset of ``route_tile_features`` rows differs between two pyramids.

    Which tiles a row belongs to follows from its geometry alone, so a tile differs exactly
    if it has one of the changed rows.
    """
    changed = changed_rows(old, new, ["zoom", "geometry", *ROUTE_ATTRIBUTES])
    return covered_tiles(_at_tile_zooms(changed, zooms), ROUTE_BUFFER_PX)


def changed_facility_tiles(old: DataFrame, new: DataFrame, zooms: list[int]) -> DataFrame:
    """Tiles whose multiset of ``facility_tile_features`` rows differs between two tables of features."""
    changed = changed_rows(old, new, FACILITY_TILE_COLUMNS)
    return covered_tiles(_facilities_at_tile_zooms(changed, zooms), FACILITY_BUFFER_PX)


def rerender_plan(routes: DataFrame, facilities: DataFrame, requests: DataFrame) -> DataFrame:
    """Expired tiles of both layers with the number of requests for each, 0 for those nobody asked for."""
    expired = routes.withColumn("layer", F.lit("routes")).unionByName(facilities.withColumn("layer", F.lit("facilities")))
    counted = expired.join(requested_tiles(requests), ["layer", "zoom", "tile_x", "tile_y"], "left")
    return counted.select("layer", "zoom", "tile_x", "tile_y", F.coalesce("n_requests", F.lit(0)).alias("n_requests"))


# ---------------------------------------------------------------- DuckDB oracles
# Reference SQL for DuckDB over the input tables registered as views under their
# names. Tests compare the Spark jobs with these statements.

REQUEST_ZOOMS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM tile_requests),
z AS (
  SELECT request_id, layer,
         CASE WHEN scale_denominator > 0 AND scale_denominator <= 600000000
              THEN CAST(floor(log2(559082264.028 / scale_denominator) + 0.5) AS INTEGER) END AS zoom,
         coalesce(xmin IS NOT NULL AND ymin IS NOT NULL AND xmax IS NOT NULL AND ymax IS NOT NULL
                  AND xmin <= xmax AND ymin <= ymax, false) AS valid_box
  FROM r
)
SELECT request_id, layer, zoom, 40075016.6855785 / (256 * pow(2, zoom)) AS resolution_m, valid_box
FROM z
"""

POPULAR_TILES_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM tile_requests),
z AS (
  SELECT layer, xmin, ymin, xmax, ymax,
         CAST(floor(log2(559082264.028 / scale_denominator) + 0.5) AS INTEGER) AS zoom
  FROM r
  WHERE scale_denominator > 0 AND scale_denominator <= 600000000
    AND xmin IS NOT NULL AND ymin IS NOT NULL AND xmax IS NOT NULL AND ymax IS NOT NULL
    AND xmin <= xmax AND ymin <= ymax
),
t AS (
  SELECT layer, zoom,
         CAST(floor(((xmin + xmax) / 2 + 20037508.342789244) / (40075016.6855785 / pow(2, zoom))) AS BIGINT) AS tile_x,
         CAST(floor((20037508.342789244 - (ymin + ymax) / 2) / (40075016.6855785 / pow(2, zoom))) AS BIGINT) AS tile_y
  FROM z
),
c AS (SELECT layer, zoom, tile_x, tile_y, count(*) AS n_requests FROM t GROUP BY ALL)
SELECT layer, CAST(rank AS INTEGER) AS rank, zoom, tile_x, tile_y, n_requests FROM (
  SELECT *, row_number() OVER (PARTITION BY layer ORDER BY n_requests DESC, zoom, tile_x, tile_y) AS rank
  FROM c
) WHERE rank <= 100
"""


# ---------------------------------------------------------------- stored layers and SQL

ROUTE_LAYER_COLUMNS = ["geometry", *ROUTE_ATTRIBUTES]


def register_layer_functions(spark, pyramid_view: str, features_view: str) -> None:
    """Register SQL table functions ``route_layer`` and ``facility_layer``.

    ``route_layer(xmin, ymin, xmax, ymax, zoom)`` and ``facility_layer(...)`` answer one
    box from the named views (a stored pyramid and stored facility features with
    envelope columns), so map servers can query the layers in SQL. The zoom guard and
    the envelope comparisons are plain predicates, so they reach the Parquet scan.
    """
    attrs = ", ".join(
        f"{c} {'INT' if c.endswith('network') else 'STRING'}" for c in ROUTE_ATTRIBUTES
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION route_layer(
            bxmin DOUBLE, bymin DOUBLE, bxmax DOUBLE, bymax DOUBLE, z INT)
        RETURNS TABLE (geometry ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>, {attrs})
        RETURN SELECT geometry, {", ".join(ROUTE_ATTRIBUTES)} FROM {pyramid_view}
        WHERE z >= {ROUTE_MIN_ZOOM} AND zoom = least(z, {ROUTE_FULL_DETAIL_ZOOM})
          AND env_xmin <= bxmax AND env_xmax >= bxmin
          AND env_ymin <= bymax AND env_ymax >= bymin
        """
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION facility_layer(
            bxmin DOUBLE, bymin DOUBLE, bxmax DOUBLE, bymax DOUBLE, z INT)
        RETURNS TABLE (osm_id BIGINT, geometry ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>,
                       highway STRING, facility STRING, access SMALLINT,
                       facility_left STRING, access_left SMALLINT,
                       facility_right STRING, access_right SMALLINT)
        RETURN SELECT {", ".join(FACILITY_COLUMNS)} FROM {features_view}
        WHERE z >= {FACILITY_MIN_ZOOM}
          AND env_xmin <= bxmax AND env_xmax >= bxmin
          AND env_ymin <= bymax AND env_ymax >= bymin
        """
    )
