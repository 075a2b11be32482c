"""Douglas-Peucker generalisation and the zoom pyramid cascade.

Generalising a line is recursive per line and has no Spark built-in, so it runs in
``mapInArrow``: each Arrow batch of lines is simplified with NumPy in the Python
worker, with no shuffle. The attributes ride along as Arrow columns and are copied
by row index, so no join is needed afterwards.

The cascade (zoom 12 down to 4) measures and simplifies the previous zoom's output,
never the original line, so each step is applied in turn within one pass.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmap.functions.geometry import WORLD_WIDTH_M
from trailmap.sources.schemas import LINE

# Ship these functions to Python workers by value, so workers need not import the
# package from their own path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The cascade: (zoom, minimum length in metres of the input line (strict), best
# network level at most (None: any)). The tolerance of zoom z is the pixel size of
# zoom z + 2: 40075016.6855785 / (256 * 2^(z + 2)).
PYRAMID_STEPS = [
    (12, 20.0, None),
    (11, 75.0, None),
    (10, 125.0, None),
    (9, 250.0, 4),
    (8, 500.0, None),
    (7, 1000.0, 3),
    (6, 2000.0, None),
    (5, 2000.0, 2),
    (4, 2000.0, 1),
]
FULL_DETAIL_ZOOM = 13


def step_tolerance(zoom: int) -> float:
    return WORLD_WIDTH_M / (256 * 2 ** (zoom + 2))


def line_lengths(x: np.ndarray, y: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Planar length of every line of a batch (``offsets`` delimit the lines)."""
    n_lines = len(offsets) - 1
    out = np.zeros(n_lines)
    if len(x) < 2:
        return out
    dx = np.diff(x)
    dy = np.diff(y)
    seg = np.sqrt(dx * dx + dy * dy)
    # A segment i joins vertex i and i+1; it belongs to a line unless i+1 starts one.
    joints = offsets[1:-1]
    joints = joints[(joints > 0) & (joints < len(x))]
    seg[joints - 1] = 0.0
    counts = np.diff(offsets)
    has_seg = counts >= 2
    if has_seg.any():
        # Each sum runs to the next start; joint segments in between are zero.
        out[has_seg] = np.add.reduceat(seg, offsets[:-1][has_seg])
    return out


def douglas_peucker_lines(x: np.ndarray, y: np.ndarray, offsets: np.ndarray, tolerance: float) -> np.ndarray:
    """Keep-mask of Douglas-Peucker at ``tolerance`` for every line of a batch.

    Both ends of every line stay. For each pending span the interior vertex farthest
    from the segment (not the infinite line) between its ends is kept, and both
    halves handled the same way, when that distance is strictly above the
    tolerance; the first of equally far vertices wins. All pending spans of all lines
    are processed together, one NumPy pass per recursion depth.
    """
    keep = np.zeros(len(x), dtype=bool)
    counts = np.diff(offsets)
    nonempty = counts > 0
    keep[offsets[:-1][nonempty]] = True
    keep[offsets[1:][nonempty] - 1] = True
    starts = offsets[:-1][counts >= 3]
    ends = offsets[1:][counts >= 3] - 1
    tol2 = tolerance * tolerance
    while len(starts):
        m = ends - starts - 1
        live = m > 0
        starts, ends, m = starts[live], ends[live], m[live]
        if not len(starts):
            break
        first_pos = np.cumsum(m) - m
        seg_of = np.repeat(np.arange(len(starts)), m)
        idx = np.repeat(starts, m) + 1 + (np.arange(int(m.sum())) - np.repeat(first_pos, m))
        ax = x[starts][seg_of]
        ay = y[starts][seg_of]
        bx = x[ends][seg_of]
        by = y[ends][seg_of]
        px = x[idx]
        py = y[idx]
        dx = bx - ax
        dy = by - ay
        len2 = dx * dx + dy * dy
        degenerate = len2 == 0.0
        t = np.where(degenerate, 0.0, ((px - ax) * dx + (py - ay) * dy) / np.where(degenerate, 1.0, len2))
        t = np.clip(t, 0.0, 1.0)
        ex = px - (ax + t * dx)
        ey = py - (ay + t * dy)
        d2 = ex * ex + ey * ey
        span_max = np.maximum.reduceat(d2, first_pos)
        at_max = np.flatnonzero(d2 == span_max[seg_of])
        first_hit = at_max[np.r_[True, seg_of[at_max][1:] != seg_of[at_max][:-1]]]
        split = span_max > tol2
        k = idx[first_hit][split]
        keep[k] = True
        starts, ends = np.concatenate([starts[split], k]), np.concatenate([k, ends[split]])
    return keep


def douglas_peucker(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """Indices of the vertices Douglas-Peucker keeps on one line."""
    offsets = np.array([0, len(x)])
    return np.nonzero(douglas_peucker_lines(x, y, offsets, tolerance))[0]


def _compact(x, y, offsets, keep):
    """Vertices and offsets after dropping the vertices ``keep`` rejects."""
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    return x[keep], y[keep], kept_before[offsets]


def _line_columns(batch: pa.RecordBatch, name: str):
    geom = batch.column(batch.schema.get_field_index(name))
    offsets = geom.offsets.to_numpy()
    offsets = offsets - offsets[0]
    x_col, y_col = geom.flatten().flatten()
    xs = x_col.to_numpy(zero_copy_only=False)
    ys = y_col.to_numpy(zero_copy_only=False)
    return offsets.astype(np.int64), xs, ys


def _line_array(x: np.ndarray, y: np.ndarray, offsets: np.ndarray) -> pa.Array:
    points = pa.StructArray.from_arrays([pa.array(x, pa.float64()), pa.array(y, pa.float64())], names=["x", "y"])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32), pa.int32()), points)


def _select_lines(x, y, offsets, rows):
    """Sub-batch of the lines at positions ``rows``."""
    counts = np.diff(offsets)[rows]
    new_off = np.concatenate([[0], np.cumsum(counts)])
    if len(rows) == 0:
        return x[:0], y[:0], new_off
    idx = np.repeat(offsets[:-1][rows], counts) + (np.arange(int(counts.sum())) - np.repeat(new_off[:-1], counts))
    return x[idx], y[idx], new_off


def _collapsed_rings(x, y, offsets) -> np.ndarray:
    """Lines reduced to two identical points."""
    counts = np.diff(offsets)
    out = np.zeros(len(counts), dtype=bool)
    two = np.flatnonzero(counts == 2)
    a = offsets[:-1][two]
    out[two] = (x[a] == x[a + 1]) & (y[a] == y[a + 1])
    return out


def _simplify_batches(tolerance: float):
    def run(batches):
        for batch in batches:
            offsets, xs, ys = _line_columns(batch, "geometry")
            keep = douglas_peucker_lines(xs, ys, offsets, tolerance)
            sx, sy, soff = _compact(xs, ys, offsets, keep)
            rows = np.flatnonzero(~_collapsed_rings(sx, sy, soff))
            ox, oy, ooff = _select_lines(sx, sy, soff, rows)
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [taken.column(taken.schema.get_field_index("id")), _line_array(ox, oy, ooff)],
                names=["id", "geometry"],
            )

    return run


def _best_levels(batch: pa.RecordBatch) -> np.ndarray:
    """Better of the two network levels per line; a NULL mode is ignored (NaN: none)."""
    levels = []
    for name in ("bicycle_network", "hiking_network"):
        col = batch.column(batch.schema.get_field_index(name))
        levels.append(np.asarray(col.to_numpy(zero_copy_only=False), dtype=float))
    return np.fmin(levels[0], levels[1])


def _cascade_batches(steps, attribute_cols):
    def run(batches):
        for batch in batches:
            offsets, xs, ys = _line_columns(batch, "geometry")
            best = _best_levels(batch)
            rows = np.arange(batch.num_rows)
            out_zoom, out_rows, out_parts = [], [], []
            for zoom, min_length, max_level, tolerance in steps:
                ok = line_lengths(xs, ys, offsets) > min_length
                if max_level is not None:
                    ok &= best[rows] <= max_level
                picked = np.flatnonzero(ok)
                xs, ys, offsets = _select_lines(xs, ys, offsets, picked)
                rows = rows[picked]
                keep = douglas_peucker_lines(xs, ys, offsets, tolerance)
                xs, ys, offsets = _compact(xs, ys, offsets, keep)
                alive = np.flatnonzero(~_collapsed_rings(xs, ys, offsets))
                xs, ys, offsets = _select_lines(xs, ys, offsets, alive)
                rows = rows[alive]
                if len(rows) == 0:
                    break
                out_zoom.append(np.full(len(rows), zoom, dtype=np.int32))
                out_rows.append(rows)
                out_parts.append((xs, ys, offsets))
            if out_rows:
                all_rows = np.concatenate(out_rows)
                all_zoom = np.concatenate(out_zoom)
                all_x = np.concatenate([p[0] for p in out_parts])
                all_y = np.concatenate([p[1] for p in out_parts])
                shift = np.cumsum([0] + [p[2][-1] for p in out_parts[:-1]])
                all_off = np.concatenate(
                    [[0]] + [p[2][1:] + s for p, s in zip(out_parts, shift)]
                )
            else:
                all_rows = np.zeros(0, dtype=np.int64)
                all_zoom = np.zeros(0, dtype=np.int32)
                all_x = all_y = np.zeros(0)
                all_off = np.zeros(1, dtype=np.int64)
            taken = batch.take(pa.array(all_rows, pa.int64()))
            columns = [
                pa.array(all_zoom, pa.int32()),
                taken.column(taken.schema.get_field_index("id")),
                _line_array(all_x, all_y, all_off),
            ] + [taken.column(taken.schema.get_field_index(c)) for c in attribute_cols]
            yield pa.RecordBatch.from_arrays(columns, names=["zoom", "id", "geometry", *attribute_cols])

    return run


def _spread(df: DataFrame) -> DataFrame:
    """Give the Python stage at least one partition per core of the cluster."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def simplify_lines(lines: DataFrame, tolerance: float) -> DataFrame:
    """``id, geometry`` of every line of ``lines`` generalised at ``tolerance``.

    Rings reduced to two identical points are dropped.
    """
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("geometry", LINE)])
    return _spread(lines.select("id", "geometry")).mapInArrow(_simplify_batches(float(tolerance)), schema)


def full_detail(lines: DataFrame, attribute_cols: list[str]) -> DataFrame:
    """The pyramid's zoom 13, which holds every line unchanged."""
    return lines.select(F.lit(FULL_DETAIL_ZOOM).alias("zoom"), "id", "geometry", *attribute_cols)


def build_pyramid(lines: DataFrame, attribute_cols: list[str]) -> DataFrame:
    """The zoom 4-13 pyramid of ``lines`` (``id, geometry`` and the attributes).

    Zoom 13 holds every line unchanged; zooms 12 to 4 come from one Python pass that
    carries the attributes through Arrow, so no join or shuffle is needed.
    """
    steps = [(z, length, level, step_tolerance(z)) for z, length, level in PYRAMID_STEPS]
    src = lines.select("id", "geometry", *attribute_cols)
    fields = {f.name: f for f in src.schema.fields}
    schema = T.StructType(
        [T.StructField("zoom", T.IntegerType()), fields["id"], fields["geometry"]]
        + [fields[c] for c in attribute_cols]
    )
    generalised = _spread(src).mapInArrow(_cascade_batches(steps, list(attribute_cols)), schema)
    return full_detail(src, attribute_cols).unionByName(generalised)
