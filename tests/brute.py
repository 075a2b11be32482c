"""Plain-Python versions of the layer rules, used as test oracles.

They walk small inputs one row or one line at a time, the obvious way, so that the
distributed Spark plans can be checked against them.
"""

from __future__ import annotations

import math
from collections import defaultdict


def clean(coords):
    out = []
    for p in coords:
        if not out or out[-1] != p:
            out.append(p)
    return out


def canonical(coords, ring):
    if ring and len(coords) >= 3:
        core = coords[:-1]
        i = core.index(min(core))
        coords = core[i:] + core[:i] + [core[i]]
    rev = list(reversed(coords))
    return min(coords, rev)


def merge_lines(ways):
    """``ways``: iterable of (id, [(x, y), ...], group). Returns {id: (coords, group)}."""
    by_group = defaultdict(list)
    for wid, coords, group in ways:
        c = clean([tuple(p) for p in coords])
        if len(c) >= 2:
            by_group[group].append((wid, c))
    out = {}
    for group, items in by_group.items():
        geom = dict(items)
        ends = defaultdict(list)
        for wid, c in items:
            ends[c[0]].append((wid, 0))
            ends[c[-1]].append((wid, 1))
        link = {}
        for p, lst in ends.items():
            if len(lst) == 2:
                a, b = lst
                link[a] = b
                link[b] = a
        used = set()

        def walk(start_wid, entry_end):
            coords = []
            ids = []
            wid, end_in = start_wid, entry_end
            while True:
                used.add(wid)
                ids.append(wid)
                c = geom[wid] if end_in == 0 else list(reversed(geom[wid]))
                coords.extend(c if not coords else c[1:])
                exit_end = 1 - end_in
                nxt = link.get((wid, exit_end))
                if nxt is None or nxt[0] in used:
                    return coords, ids
                wid, end_in = nxt

        for wid, c in sorted(items):
            if wid in used:
                continue
            if (wid, 0) not in link:
                coords, ids = walk(wid, 0)
                out[min(ids)] = (canonical(coords, False), group)
            elif (wid, 1) not in link:
                coords, ids = walk(wid, 1)
                out[min(ids)] = (canonical(coords, False), group)
        for wid, c in sorted(items):
            if wid in used:
                continue
            coords, ids = walk(wid, 0)
            out[min(ids)] = (canonical(coords, True), group)
    return out


def seg_distance2(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    l2 = dx * dx + dy * dy
    if l2 == 0:
        ex, ey = p[0] - a[0], p[1] - a[1]
    else:
        t = ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / l2
        t = min(1.0, max(0.0, t))
        ex, ey = p[0] - (a[0] + t * dx), p[1] - (a[1] + t * dy)
    return ex * ex + ey * ey


def douglas_peucker(coords, tol):
    if len(coords) <= 2:
        return list(coords)
    best, k = -1.0, None
    for i in range(1, len(coords) - 1):
        d = seg_distance2(coords[i], coords[0], coords[-1])
        if d > best:
            best, k = d, i
    if best > tol * tol:
        left = douglas_peucker(coords[: k + 1], tol)
        right = douglas_peucker(coords[k:], tol)
        return left[:-1] + right
    return [coords[0], coords[-1]]


def length(coords):
    total = 0.0
    for a, b in zip(coords, coords[1:]):
        total += math.sqrt((b[0] - a[0]) ** 2 + (b[1] - a[1]) ** 2)
    return total


PYRAMID = [
    (12, 20.0, None), (11, 75.0, None), (10, 125.0, None), (9, 250.0, 4), (8, 500.0, None),
    (7, 1000.0, 3), (6, 2000.0, None), (5, 2000.0, 2), (4, 2000.0, 1),
]


def pyramid(coords, bicycle_level, hiking_level):
    """{zoom: coords} for zooms 12 to 4 of one line."""
    levels = [v for v in (bicycle_level, hiking_level) if v is not None]
    best = min(levels) if levels else None
    out = {}
    cur = list(coords)
    for zoom, min_len, max_level in PYRAMID:
        if length(cur) <= min_len:
            break
        if max_level is not None and (best is None or best > max_level):
            break
        tol = 40075016.6855785 / (256 * 2 ** (zoom + 2))
        cur = douglas_peucker(cur, tol)
        if len(cur) == 2 and cur[0] == cur[1]:
            break
        out[zoom] = cur
    return out


# ---- facility rules, one highway at a time

_EXPLICIT = {
    "lane": ("lane", 1), "shared_lane": ("lane", 1),
    "track": ("track", 1), "separate": ("track", 1), "sidepath": ("track", 1), "shoulder": ("track", 1),
    "share_busway": ("busway", 1),
    "opposite_lane": ("lane", -1), "opposite_track": ("track", -1),
    "opposite_share_busway": ("busway", -1), "opposite": (None, -1),
}
_OPPOSITE = {k: v for k, v in _EXPLICIT.items() if k.startswith("opposite")}


def classify(h):
    """Candidates [(side, priority, facility, access)] of one highway row (a dict)."""
    out = []
    if h["highway"] == "cycleway":
        return out
    for side in ("left", "right"):
        v = h[f"cycleway_{side}"]
        if v not in ("", "no", "none"):
            out.append((side, 0) + _EXPLICIT.get(v, (None, None)))
    e = h["cycleway_both"] if h["cycleway_both"] != "" else h["cycleway"]
    oneway = (h["oneway"] == "yes" or h["junction"] == "roundabout") and h["oneway_bicycle"] != "no"
    if e not in ("", "no", "none"):
        if oneway:
            left = _OPPOSITE.get(e, (None, None))
        else:
            left = _EXPLICIT.get(e, (None, None))
            if left[1] == 1:
                left = (left[0], -1)
        right = _EXPLICIT.get(e, (None, None)) if not e.startswith("opposite") else (None, None)
        out.append(("left", 3) + left)
        out.append(("right", 3) + right)
    ped = h["highway"] in ("pedestrian", "path", "footway")
    skip = (ped and h["bicycle"] not in ("yes", "designated")) or (
        h["highway"] == "steps" and h["ramp_bicycle"] != "yes"
    )
    if not skip:
        f = "pedestrian" if ped else None
        out.append(("left", 4, None, 0) if oneway else ("left", 4, f, -1))
        out.append(("right", 4, f, 1))
    return out


def resolve(cands):
    """{side: (facility, access)} by priority, facility and access independently."""
    sides = {}
    for side in ("left", "right"):
        rows = sorted((c for c in cands if c[0] == side), key=lambda c: c[1])
        if not rows:
            continue
        fac = next((c[2] for c in rows if c[2] is not None), None)
        acc = next((c[3] for c in rows if c[3] is not None), None)
        sides[side] = (fac, acc)
    return sides


# ---- route members, ranking and pairing from raw rows

NETWORK_LEVEL = {"icn": 1, "ncn": 2, "rcn": 3, "lcn": 4, "iwn": 1, "nwn": 2, "rwn": 3, "lwn": 4}


def latest(rows, key):
    best = {}
    for r in rows:
        k = r[key]
        if k not in best or r["version"] > best[k]["version"]:
            best[k] = r
    return best


def tags_of(r):
    return {t["key"]: t["value"] for t in (r["tags"] or [])}


def mercator(lon, lat):
    r = 6378137.0
    return r * lon * math.pi / 180, r * math.log(math.tan(math.pi / 4 + lat * math.pi / 360))


def way_lines(ways, nodes):
    """{way_id: [(x, y), ...]} for current ways whose nodes all have coordinates."""
    out = {}
    for wid, w in ways.items():
        ids = []
        for n in w["node_ids"]:
            if not ids or ids[-1] != n:
                ids.append(n)
        pts = []
        ok = len(ids) >= 2
        for n in w["node_ids"]:
            node = nodes.get(n)
            if node is None or node["lon"] is None or node["lat"] is None:
                ok = False
        if not ok:
            continue
        for n in ids:
            pts.append(mercator(nodes[n]["lon"], nodes[n]["lat"]))
        out[wid] = pts
    return out


def route_members(relations, ways, nodes):
    rels = {}
    for rid, r in relations.items():
        t = tags_of(r)
        if t.get("type", "") == "route" and t.get("route", "") in ("bicycle", "hiking") and t.get("network", "") in NETWORK_LEVEL:
            rels[rid] = (t["route"], t["network"], t.get("name", ""), t.get("ref", ""), r["members"])
    lines = way_lines(ways, nodes)
    out = set()
    for rid, (route, network, name, ref, members) in rels.items():
        for m in members:
            typ = {"node": 0, "way": 1, "relation": 2}.get(m["member_type"])
            geom = tuple(lines[m["member_id"]]) if typ == 1 and m["member_id"] in lines else None
            out.add((rid, m["member_id"], m["role"], typ, route, network, name, ref, geom))
    return out, rels


def best_and_pairs(members):
    best = {}
    for rid, osm, role, typ, route, network, name, ref, geom in members:
        if typ != 1 or geom is None or role not in ("", "forward", "backward", "reverse"):
            continue
        key = (osm, route)
        cand = (NETWORK_LEVEL[network], rid, name, ref, geom)
        if key not in best or cand[:2] < best[key][:2]:
            best[key] = cand
    pairs = {}
    for (osm, route), (level, rid, name, ref, geom) in best.items():
        row = pairs.setdefault(osm, {"geometry": geom})
        row[route] = (level, name, ref)
    return best, pairs
