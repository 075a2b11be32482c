"""Distributed line merge: stitch ways with equal attributes into maximal lines.

Two ways of one attribute group join where exactly two way ends of the group share
identical coordinates. A point holding three or more ends stops every line, interior
crossings never join, direction is ignored, and a closed chain becomes a ring.

No attribute group is ever gathered into one task: a single group (for example all
unnamed local routes) may hold a large share of the ways. Instead the merge works on
way *ends*:

1. Ends are grouped by (group attributes, point). A point with exactly two ends is a
   joint and links those two ends. Only this step looks at the attributes.
2. Every way becomes two directed states, ``2*id`` (walked first to last vertex) and
   ``2*id + 1`` (walked backwards). The successor of a state is the state entered
   through the joint at its exit end. Chains become directed paths and rings directed
   cycles, each present twice, once per direction.
3. Pointer doubling (list ranking, Wyllie 1979) follows successors in logarithmic
   rounds of self-joins on state ids, carrying the distance to the path's tail and
   the smallest state id seen together with the offsets of its first two
   occurrences. A path state is done when its pointer runs off the tail; a cycle
   state is done when the smallest id has been seen twice, which gives the cycle
   length. Each round is checkpointed to cut the lineage.
4. One direction of each chain is kept, every way gets its position and walking
   direction, and each line is assembled from its own ways only.

The result is canonical: a free-standing ring is rotated to start at its smallest
(x, y) vertex, and every line is the lexicographically smaller of its vertex list and
its reverse. The line id is the smallest way id in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmap.functions.geometry import drop_repeated_vertices
from trailmap.session import materialize

_MAX_ROUNDS = 64


def _way(state: Column) -> Column:
    return F.shiftright(state, 1)


def _dir(state: Column) -> Column:
    return state.bitwiseAND(F.lit(1))


def _flip(state: Column) -> Column:
    return state.bitwiseXOR(F.lit(1))


def prepare_ways(ways: DataFrame, id_col: str, geom_col: str, group_cols: list[str]) -> DataFrame:
    """``wid, g`` and the group columns, with repeated vertices and empty ways dropped."""
    return (
        ways.select(
            F.col(id_col).alias("wid"),
            drop_repeated_vertices(geom_col).alias("g"),
            *group_cols,
        ).filter(F.size("g") >= 2)
    )


def way_ends(prepared: DataFrame, group_cols: list[str]) -> DataFrame:
    """Both ends of every prepared way: the group columns, point ``p`` and end state
    ``e`` (``2*id`` for the first vertex, ``2*id + 1`` for the last)."""
    return prepared.select(
        "wid",
        *group_cols,
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("end"), F.get("g", 0).alias("p")),
                F.struct(F.lit(1).alias("end"), F.get("g", F.size("g") - 1).alias("p")),
            )
        ),
    ).select(*group_cols, "p", (F.col("wid") * 2 + F.col("end")).alias("e"))


def _links(prepared: DataFrame, group_cols: list[str], degrees: DataFrame | None = None) -> DataFrame:
    """Directed links ``u -> v`` between end states that meet at a joint.

    A point is a joint when exactly two way ends of the group lie on it. ``degrees``
    (group columns, ``p``, ``deg``), when given, holds that count over a larger set of
    ways than ``prepared`` (a whole group while only part of it is merged again).
    """
    joints = way_ends(prepared, group_cols).groupBy(*group_cols, "p").agg(
        F.count("*").alias("deg"), F.min("e").alias("a"), F.max("e").alias("b")
    )
    if degrees is not None:
        keys = [*group_cols, "p"]
        full = degrees.select(*[F.col(c).alias(f"_full_{c}") for c in keys], F.col("deg").alias("_full_deg"))
        cond = None
        for c in keys:
            e = joints[c].eqNullSafe(full[f"_full_{c}"])
            cond = e if cond is None else cond & e
        joints = joints.join(full, cond, "left").filter(
            F.col("_full_deg").isNull() | (F.col("_full_deg") == 2)
        ).select(*[joints[c] for c in joints.columns])
    joints = joints.filter(F.col("deg") == 2)
    return joints.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        joints.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _initial_states(prepared: DataFrame, links: DataFrame) -> DataFrame:
    """Directed states with their successor and whether anything leads into them."""
    # Both links of a way travel together: a state leaves through one and is entered through the other.
    ends = links.groupBy(_way(F.col("u")).alias("wid")).agg(
        F.max(F.when(_dir(F.col("u")) == 0, F.col("v"))).alias("first"),
        F.max(F.when(_dir(F.col("u")) == 1, F.col("v"))).alias("last"),
    )
    states = prepared.select("wid").join(ends, "wid", "left").select(
        F.inline(
            F.array(
                F.struct((F.col("wid") * 2).alias("d"), F.col("last").alias("nxt"), F.col("first").isNotNull().alias("has_pred")),
                F.struct((F.col("wid") * 2 + 1).alias("d"), F.col("first").alias("nxt"), F.col("last").isNotNull().alias("has_pred")),
            )
        )
    )
    return states.select(
        "d",
        "nxt",
        "has_pred",
        F.lit(1).cast("long").alias("hops"),
        F.when(F.col("nxt").isNull(), F.col("d")).alias("tail"),
        F.col("d").alias("m"),
        F.lit(0).cast("long").alias("f"),
        F.lit(None).cast("long").alias("s"),
    )


def _double(cur: DataFrame) -> DataFrame:
    """One round of pointer doubling over every active state; finished ones stay where they are."""
    active = F.col("nxt").isNotNull() & F.col("s").isNull()
    # Only states that something leads into can be pointed at.
    b = cur.where("has_pred").select(
        F.col("d").alias("b_d"),
        F.col("nxt").alias("b_nxt"),
        F.col("hops").alias("b_hops"),
        F.col("tail").alias("b_tail"),
        F.col("m").alias("b_m"),
        F.col("f").alias("b_f"),
        F.col("s").alias("b_s"),
    )
    j = cur.where(active).join(b, F.col("nxt") == F.col("b_d"))
    m_new = F.least(F.col("m"), F.col("b_m"))
    shifted_f = F.col("hops") + F.col("b_f")
    shifted_s = F.col("hops") + F.col("b_s")
    f_new = F.when(F.col("m") <= F.col("b_m"), F.col("f")).otherwise(shifted_f)
    s_new = (
        F.when(F.col("m") < F.col("b_m"), F.col("s"))
        .when(F.col("m") > F.col("b_m"), shifted_s)
        .otherwise(F.coalesce(F.col("s"), shifted_f))
    )
    moved = j.select(
        "d",
        F.col("b_nxt").alias("nxt"),
        "has_pred",
        (F.col("hops") + F.col("b_hops")).alias("hops"),
        F.col("b_tail").alias("tail"),
        m_new.alias("m"),
        f_new.alias("f"),
        s_new.alias("s"),
    )
    return moved.unionByName(cur.where(~active))


def rank_chains(prepared: DataFrame, group_cols: list[str], degrees: DataFrame | None = None) -> DataFrame:
    """Position of every way in its merged line.

    Returns ``wid, line_id, pos, reverse, ring``: the way, the smallest way id of its
    line, its 0-based place along the line, whether it is walked backwards, and
    whether the line is a free-standing ring.
    """
    links = _links(prepared, group_cols, degrees)
    cur = materialize(_initial_states(prepared, links))
    for _ in range(_MAX_ROUNDS):
        if cur.filter(F.col("nxt").isNotNull() & F.col("s").isNull()).limit(1).count() == 0:
            break
        cur = materialize(_double(cur))
    else:
        raise RuntimeError("line merge did not converge")

    # Paths: the head (nothing leads into it) has seen the whole path.
    paths = cur.filter(F.col("s").isNull())
    heads = paths.filter(~F.col("has_pred")).select(
        F.col("tail").alias("h_tail"),
        F.col("d").alias("h_d"),
        F.col("hops").alias("h_hops"),
        F.col("m").alias("h_m"),
    )
    path_states = (
        paths.join(heads, paths["tail"] == heads["h_tail"])
        .filter(F.col("h_d") < _flip(F.col("tail")))
        .select(
            "d",
            _way(F.col("h_m")).alias("line_id"),
            (F.col("h_hops") - F.col("hops")).alias("pos"),
            F.lit(False).alias("ring"),
        )
    )
    # Cycles: keep the direction in which the smallest way is walked forwards and
    # number the states from that way on.
    length = F.col("s") - F.col("f")
    cycle_states = (
        cur.filter(F.col("s").isNotNull())
        .filter(_dir(F.col("m")) == 0)
        .select(
            "d",
            _way(F.col("m")).alias("line_id"),
            F.pmod(length - F.col("f"), length).alias("pos"),
            F.lit(True).alias("ring"),
        )
    )
    return path_states.unionByName(cycle_states).select(
        _way(F.col("d")).alias("wid"),
        "line_id",
        "pos",
        (_dir(F.col("d")) == 1).alias("reverse"),
        "ring",
    )


def canonical_line(geometry: Column, ring: Column) -> Column:
    """Rotate a ring to its smallest vertex, then keep the smaller of line and reverse."""
    n = F.size(geometry)
    core = F.slice(geometry, 1, F.greatest(n - 1, F.lit(1)))
    i = F.array_position(core, F.array_min(core)).cast("int")
    rotated = F.concat(
        F.slice(core, i, F.greatest(n - i, F.lit(1))),
        F.slice(core, 1, F.greatest(i - 1, F.lit(0))),
        F.array(F.get(core, i - 1)),
    )
    oriented = F.when(ring & (n >= 3), rotated).otherwise(geometry)
    return F.least(oriented, F.reverse(oriented))


def merge_lines(
    ways: DataFrame,
    id_col: str = "osm_id",
    geom_col: str = "geometry",
    group_cols: list[str] | None = None,
    degrees: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Merge ``ways`` into maximal lines per group.

    Returns ``(lines, membership)``: ``lines`` has ``id, geometry`` and the group
    columns; ``membership`` maps every used way (``osm_id``) to its ``line_id``.
    Ways without length are ignored. ``degrees`` gives end counts over the whole
    group when ``ways`` is only part of it (see ``_links``).
    """
    group_cols = list(group_cols or [])
    prepared = materialize(prepare_ways(ways, id_col, geom_col, group_cols))
    ranks = rank_chains(prepared, group_cols, degrees)
    placed = ranks.join(prepared, "wid")
    piece = F.when(F.col("reverse"), F.reverse("g")).otherwise(F.col("g"))
    piece = F.when(F.col("pos") == 0, piece).otherwise(F.slice(piece, 2, F.size(piece) - 1))
    lines = placed.groupBy("line_id", *group_cols).agg(
        F.array_sort(F.collect_list(F.struct(F.col("pos"), piece.alias("piece")))).alias("_pieces"),
        F.max("ring").alias("_ring"),
    )
    geometry = F.flatten(F.transform("_pieces", lambda p: p["piece"]))
    merged = lines.select(
        F.col("line_id").alias("id"),
        canonical_line(geometry, F.col("_ring")).alias("geometry"),
        *group_cols,
    )
    membership = ranks.select(F.col("wid").alias("osm_id"), "line_id")
    return merged, membership
