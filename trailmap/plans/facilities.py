"""The cycling facility layer.

For every cyclable road the layer states which facility (lane, track, busway,
pedestrian) runs on its left and right side and which travel direction a bicycle may
use there (access 1 with the way, -1 against it, 0 none), resolved from conflicting
tags by priority: an explicit ``cycleway:left``/``cycleway:right`` tag (priority 0), the
generic ``cycleway:both``/``cycleway`` value (priority 3) and the defaults of the road
(priority 4). Dedicated ``highway=cycleway`` ways become features of their own.

All candidates of a road come from that road's own row, so classification is a
projection: no shuffle, no window. Only attaching the road class from the host's
``roads`` table is a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmap.functions.geometry import line_length
from trailmap.functions.tags import tag
from trailmap.sources.elements import CURRENT_WAYS_SQL, WAY_HEALTH_SQL, duckdb_tag
from trailmap.sources.schemas import FACILITY_COLUMNS

# Highway classes the importer accepts (a roundabout junction is accepted too).
CYCLABLE_HIGHWAYS = [
    "cycleway", "residential", "service", "track", "unclassified", "footway", "path",
    "tertiary", "secondary", "primary", "living_street", "steps", "pedestrian",
    "primary_link", "secondary_link", "tertiary_link", "road", "bridleway",
]
# Highway classes the importer rejects.
REJECTED_HIGHWAYS = ["motorway", "motorway_link"]

# Imported tags: (tag key, column name).
HIGHWAY_TAGS = [
    ("highway", "highway"),
    ("bicycle", "bicycle"),
    ("oneway", "oneway"),
    ("oneway:bicycle", "oneway_bicycle"),
    ("cycleway", "cycleway"),
    ("cycleway:left", "cycleway_left"),
    ("cycleway:right", "cycleway_right"),
    ("cycleway:both", "cycleway_both"),
    ("ramp:bicycle", "ramp_bicycle"),
    ("junction", "junction"),
]
HIGHWAY_TAG_COLUMNS = [c for _, c in HIGHWAY_TAGS]
CYCLEWAY_COLUMNS = ["cycleway", "cycleway_left", "cycleway_right", "cycleway_both"]

# Cycleway values that mean "no facility here": such a tag emits no candidate.
NO_FACILITY_VALUES = ["", "no", "none"]

# Priority 0, either side: explicit cycleway:left / cycleway:right value -> (facility, access).
EXPLICIT_SIDE_RULES = {
    "lane": ("lane", 1),
    "shared_lane": ("lane", 1),
    "track": ("track", 1),
    "separate": ("track", 1),
    "sidepath": ("track", 1),
    "shoulder": ("track", 1),
    "share_busway": ("busway", 1),
    "opposite_lane": ("lane", -1),
    "opposite_track": ("track", -1),
    "opposite_share_busway": ("busway", -1),
    "opposite": (None, -1),
}
# Priority 3, right side: generic cycleway value -> (facility, access).
GENERIC_RIGHT_RULES = {
    "lane": ("lane", 1),
    "shared_lane": ("lane", 1),
    "track": ("track", 1),
    "separate": ("track", 1),
    "sidepath": ("track", 1),
    "shoulder": ("track", 1),
    "share_busway": ("busway", 1),
}
# Priority 3, left side of a two-way road: generic cycleway value -> (facility, access).
GENERIC_LEFT_TWO_WAY_RULES = {
    "lane": ("lane", -1),
    "shared_lane": ("lane", -1),
    "track": ("track", -1),
    "separate": ("track", -1),
    "sidepath": ("track", -1),
    "shoulder": ("track", -1),
    "share_busway": ("busway", -1),
    "opposite_lane": ("lane", -1),
    "opposite_track": ("track", -1),
    "opposite_share_busway": ("busway", -1),
    "opposite": (None, -1),
}
# Priority 3, left side of a road one-way for bicycles: only contraflow values count.
GENERIC_LEFT_ONE_WAY_RULES = {
    "opposite_lane": ("lane", -1),
    "opposite_track": ("track", -1),
    "opposite_share_busway": ("busway", -1),
    "opposite": (None, -1),
}
# Every cycleway value some rule recognises, besides ''.
KNOWN_CYCLEWAY_VALUES = [
    "lane", "shared_lane", "opposite_lane", "track", "separate", "sidepath", "opposite_track",
    "shoulder", "share_busway", "opposite_share_busway", "opposite", "no", "none",
]

# Highway classes that are pedestrian ways; bicycles share them only when allowed.
PEDESTRIAN_HIGHWAYS = ["pedestrian", "path", "footway"]
BICYCLE_ALLOWED = ["yes", "designated"]

SIDE_PRIORITIES = [("left", 0), ("right", 0), ("left", 3), ("right", 3), ("left", 4), ("right", 4)]


def _candidate(facility: Column, access: Column) -> Column:
    return F.struct(facility.cast("string").alias("facility"), access.cast("smallint").alias("access"))


def _lookup(value: Column, rules: dict[str, tuple[str | None, int]]) -> Column:
    """(facility, access) for ``value`` by ``rules``; unknown values give (NULL, NULL)."""
    by_result: dict[tuple[str | None, int], list[str]] = {}
    for key, result in rules.items():
        by_result.setdefault(result, []).append(key)
    facility = None
    access = None
    for (fac, acc), keys in by_result.items():
        cond = value.isin(keys)
        facility = (F.when(cond, F.lit(fac)) if facility is None else facility.when(cond, F.lit(fac)))
        access = (F.when(cond, F.lit(acc)) if access is None else access.when(cond, F.lit(acc)))
    return _candidate(facility, access)


# ---------------------------------------------------------------- import


def cyclable_ways(ways_current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Current ways that may carry bicycles, with their ten imported tags.

    Accepted: a roundabout or an accepted highway class, with a highway tag. Rejected:
    bicycle no/none, any cycleway tag ``separate``, a motorway, or a parking aisle.
    ``keep`` names further way columns to carry along (such as ``node_ids``).
    """
    projected = ways_current.select(
        F.col("way_id").alias("osm_id"),
        *[tag(key).alias(col) for key, col in HIGHWAY_TAGS],
        tag("service").alias("_service"),
        *keep,
    )
    hw = F.col("highway")
    accept = (F.col("junction") == "roundabout") | hw.isin(CYCLABLE_HIGHWAYS)
    reject = (
        F.col("bicycle").isin("no", "none")
        | F.array_contains(F.array(*[F.col(c) for c in CYCLEWAY_COLUMNS]), "separate")
        | hw.isin(REJECTED_HIGHWAYS)
        | (F.col("_service") == "parking_aisle")
    )
    return projected.filter(accept & (hw != "") & ~reject).drop("_service")


def import_highways(assembled: DataFrame) -> DataFrame:
    """The highways table: cyclable ways with their line; those with a ``reason`` for having none are left out."""
    return assembled.filter(F.col("reason").isNull()).select("osm_id", "geometry", *HIGHWAY_TAG_COLUMNS)


# ---------------------------------------------------------------- per-row rules


def effective_cycleway_col() -> Column:
    """``cycleway:both`` when set, else ``cycleway``."""
    return F.when(F.col("cycleway_both") != "", F.col("cycleway_both")).otherwise(F.col("cycleway"))


def oneway_for_bicycles_col() -> Column:
    """One-way street (literal ``yes``) or roundabout, unless ``oneway:bicycle=no``."""
    return (
        (F.col("oneway") == "yes") | (F.col("junction") == "roundabout")
    ) & (F.col("oneway_bicycle") != "no")


def with_side_candidates(highways: DataFrame) -> DataFrame:
    """Add one candidate struct per (side, priority); NULL when the rule emits no row."""
    not_cycleway = F.col("highway") != "cycleway"
    eff = effective_cycleway_col()
    oneway = oneway_for_bicycles_col()
    generic = not_cycleway & ~eff.isin(NO_FACILITY_VALUES)
    pedestrian_way = F.col("highway").isin(PEDESTRIAN_HIGHWAYS)
    default = (
        not_cycleway
        & ~(pedestrian_way & ~F.col("bicycle").isin(BICYCLE_ALLOWED))
        & ~((F.col("highway") == "steps") & (F.col("ramp_bicycle") != "yes"))
    )
    shared = F.when(pedestrian_way, F.lit("pedestrian"))
    cands = {
        ("left", 0): F.when(
            not_cycleway & ~F.col("cycleway_left").isin(NO_FACILITY_VALUES),
            _lookup(F.col("cycleway_left"), EXPLICIT_SIDE_RULES),
        ),
        ("right", 0): F.when(
            not_cycleway & ~F.col("cycleway_right").isin(NO_FACILITY_VALUES),
            _lookup(F.col("cycleway_right"), EXPLICIT_SIDE_RULES),
        ),
        ("left", 3): F.when(
            generic,
            F.when(oneway, _lookup(eff, GENERIC_LEFT_ONE_WAY_RULES)).otherwise(
                _lookup(eff, GENERIC_LEFT_TWO_WAY_RULES)
            ),
        ),
        ("right", 3): F.when(generic, _lookup(eff, GENERIC_RIGHT_RULES)),
        ("left", 4): F.when(
            default,
            F.when(oneway, _candidate(F.lit(None), F.lit(0))).otherwise(_candidate(shared, F.lit(-1))),
        ),
        ("right", 4): F.when(default, _candidate(shared, F.lit(1))),
    }
    return highways.select(
        "*", *[cands[k].alias(f"_c_{k[0]}_{k[1]}") for k in SIDE_PRIORITIES]
    )


def _candidate_rows(classified: DataFrame, keys: list[tuple[str, int]]) -> DataFrame:
    entries = [
        F.when(
            F.col(f"_c_{side}_{prio}").isNotNull(),
            F.struct(
                F.lit(side).alias("side"),
                F.lit(prio).cast("smallint").alias("priority"),
                F.col(f"_c_{side}_{prio}.facility").alias("facility"),
                F.col(f"_c_{side}_{prio}.access").alias("access"),
            ),
        )
        for side, prio in keys
    ]
    present = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return classified.select("osm_id", "highway", F.inline(present)).select(
        "osm_id", "highway", "side", "priority", "facility", "access"
    )


def left_side_candidates(highways: DataFrame) -> DataFrame:
    return _candidate_rows(with_side_candidates(highways), [("left", 0)])


def right_side_candidates(highways: DataFrame) -> DataFrame:
    return _candidate_rows(with_side_candidates(highways), [("right", 0)])


def generic_side_candidates(highways: DataFrame) -> DataFrame:
    return _candidate_rows(with_side_candidates(highways), [("left", 3), ("right", 3)])


def default_side_candidates(highways: DataFrame) -> DataFrame:
    return _candidate_rows(with_side_candidates(highways), [("left", 4), ("right", 4)])


def side_candidates(highways: DataFrame) -> DataFrame:
    """All candidates of every side, in priority order within a way."""
    return _candidate_rows(with_side_candidates(highways), SIDE_PRIORITIES)


def _resolved(side: str) -> tuple[Column, Column, Column]:
    """(present, facility, access) of one side: first non-NULL value by priority."""
    cols = [F.col(f"_c_{side}_{p}") for p in (0, 3, 4)]
    present = cols[0].isNotNull() | cols[1].isNotNull() | cols[2].isNotNull()
    facility = F.coalesce(*[c["facility"] for c in cols])
    access = F.coalesce(*[c["access"] for c in cols])
    return present, facility, access


def resolved_sides(highways: DataFrame) -> DataFrame:
    """One row per (way, side) with a candidate; facility and access resolved apart."""
    classified = with_side_candidates(highways)
    rows = []
    for side in ("left", "right"):
        present, facility, access = _resolved(side)
        rows.append(
            F.when(
                present,
                F.struct(F.lit(side).alias("side"), facility.alias("facility"), access.alias("access")),
            )
        )
    return classified.select(
        "osm_id", F.inline(F.filter(F.array(*rows), lambda e: e.isNotNull()))
    )


def _with_way_facilities(highways: DataFrame) -> DataFrame:
    classified = with_side_candidates(highways)
    lp, lf, la = _resolved("left")
    rp, rf, ra = _resolved("right")
    return classified.filter(lp | rp).select(
        *highways.columns,
        lf.alias("facility_left"),
        la.alias("access_left"),
        rf.alias("facility_right"),
        ra.alias("access_right"),
    )


WAY_FACILITY_COLUMNS = ["osm_id", "facility_left", "access_left", "facility_right", "access_right"]


def way_facilities(highways: DataFrame) -> DataFrame:
    """One row per way with any candidate: left and right facility and access."""
    return _with_way_facilities(highways).select(*WAY_FACILITY_COLUMNS)


def _with_facility_filter(df: DataFrame) -> DataFrame:
    return df.filter(F.col("facility_left").isNotNull() | F.col("facility_right").isNotNull())


def ways_with_facility(highways: DataFrame) -> DataFrame:
    """Ways with a cycling facility on at least one side."""
    return _with_facility_filter(_with_way_facilities(highways)).select(*WAY_FACILITY_COLUMNS)


def effective_cycleway(highways: DataFrame) -> DataFrame:
    return highways.select("osm_id", effective_cycleway_col().alias("effective_cycleway"))


def bicycle_oneway(highways: DataFrame) -> DataFrame:
    return highways.select("osm_id", oneway_for_bicycles_col().alias("oneway_for_bicycles"))


# ---------------------------------------------------------------- features


def dedicated_cycleways(highways: DataFrame) -> DataFrame:
    """``highway=cycleway`` ways as features; access 1 when one-way or a roundabout."""
    one_way = (F.col("oneway") == "yes") | (F.col("junction") == "roundabout")
    return highways.filter(F.col("highway") == "cycleway").select(
        "osm_id",
        "geometry",
        F.lit("cycleway").alias("highway"),
        F.lit("cycleway").alias("facility"),
        F.when(one_way, F.lit(1)).cast("smallint").alias("access"),
        F.lit(None).cast("string").alias("facility_left"),
        F.lit(None).cast("smallint").alias("access_left"),
        F.lit(None).cast("string").alias("facility_right"),
        F.lit(None).cast("smallint").alias("access_right"),
    )


def road_classes(roads: DataFrame) -> DataFrame:
    """Distinct (osm_id, highway) pairs of the host road table, grouped by osm_id.

    Grouping on the id alone (with the classes in a set) leaves the result hash
    partitioned on ``osm_id``, which the following join reuses.
    """
    return (
        roads.groupBy("osm_id")
        .agg(F.collect_set("highway").alias("_classes"))
        .select("osm_id", F.explode("_classes").alias("highway"))
    )


def sided_facility_features(highways: DataFrame, roads: DataFrame) -> DataFrame:
    """Ways with a side facility, with the road class and line attached."""
    sided = _with_facility_filter(_with_way_facilities(highways)).select(
        "osm_id", "geometry", *WAY_FACILITY_COLUMNS[1:]
    )
    return sided.join(road_classes(roads), "osm_id").select(
        "osm_id",
        "geometry",
        "highway",
        F.lit(None).cast("string").alias("facility"),
        F.lit(None).cast("smallint").alias("access"),
        *WAY_FACILITY_COLUMNS[1:],
    )


def facility_features(highways: DataFrame, roads: DataFrame) -> DataFrame:
    """Every feature of the facility layer: sided highways and dedicated cycleways."""
    return sided_facility_features(highways, roads).select(*FACILITY_COLUMNS).unionByName(
        dedicated_cycleways(highways).select(*FACILITY_COLUMNS)
    )


# ---------------------------------------------------------------- reports


def facility_length_by_class(features: DataFrame) -> DataFrame:
    """Length and distinct ways per (side, facility) of the facility features."""
    per_row = features.select(
        "osm_id",
        line_length("geometry").alias("_len"),
        F.inline(
            F.filter(
                F.array(
                    F.struct(F.lit("left").alias("side"), F.col("facility_left").alias("facility")),
                    F.struct(F.lit("right").alias("side"), F.col("facility_right").alias("facility")),
                    F.struct(F.lit("both").alias("side"), F.col("facility").alias("facility")),
                ),
                lambda e: e["facility"].isNotNull(),
            )
        ),
    )
    return per_row.groupBy("side", "facility").agg(
        F.countDistinct("osm_id").alias("n_ways"), F.sum("_len").alias("length_m")
    )


def facility_conflicts(highways: DataFrame) -> DataFrame:
    """Sides whose own tag names another facility than the generic cycleway tag does.

    ``no`` and ``none`` say that there is none. Values without a meaning conflict with nothing.
    """
    classified = with_side_candidates(highways.filter(F.col("highway") != "cycleway"))
    generic = effective_cycleway_col()

    def meaning(value: Column, candidate: str) -> Column:
        return F.when(value.isin("no", "none"), F.lit("none")).otherwise(F.col(candidate)["facility"])

    sides = [
        F.struct(
            F.lit(side).alias("side"),
            F.col(f"cycleway_{side}").alias("side_value"),
            generic.alias("generic_value"),
            meaning(F.col(f"cycleway_{side}"), f"_c_{side}_0").alias("side_facility"),
            meaning(generic, f"_c_{side}_3").alias("generic_facility"),
        )
        for side in ("left", "right")
    ]
    return classified.select("osm_id", F.inline(F.array(*sides))).filter("side_facility != generic_facility")


def unknown_tag_values(cyclable: DataFrame) -> DataFrame:
    """Cycleway tag values no facility rule recognises, with the number of ways."""
    known = KNOWN_CYCLEWAY_VALUES + [""]
    entries = F.array(
        *[F.struct(F.lit(c).alias("tag"), F.col(c).alias("value")) for c in CYCLEWAY_COLUMNS]
    )
    return (
        cyclable.select("osm_id", F.inline(entries))
        .filter(~F.col("value").isin(known))
        .groupBy("tag", "value")
        .agg(F.countDistinct("osm_id").alias("n_ways"))
    )


# ---------------------------------------------------------------- DuckDB oracles
# Reference SQL for DuckDB over the input tables registered as views under their
# names. Tests compare the Spark jobs with these statements.

_TAG_SELECT = ",\n       ".join(
    f"{duckdb_tag(key)} AS {col}" for key, col in HIGHWAY_TAGS
)

CYCLABLE_WAYS_SQL = f"""
SELECT osm_id, {", ".join(HIGHWAY_TAG_COLUMNS)}
FROM (
  SELECT way_id AS osm_id,
       {_TAG_SELECT},
       {duckdb_tag("service")} AS service
  FROM ({CURRENT_WAYS_SQL})
)
WHERE (junction = 'roundabout' OR highway IN ('cycleway', 'residential', 'service', 'track',
         'unclassified', 'footway', 'path', 'tertiary', 'secondary', 'primary', 'living_street',
         'steps', 'pedestrian', 'primary_link', 'secondary_link', 'tertiary_link', 'road',
         'bridleway'))
  AND highway <> ''
  AND NOT (bicycle IN ('no', 'none')
           OR cycleway = 'separate' OR cycleway_left = 'separate'
           OR cycleway_right = 'separate' OR cycleway_both = 'separate'
           OR highway IN ('motorway', 'motorway_link')
           OR service = 'parking_aisle')
"""

# Cyclable ways that get a line (no geometry values, so results compare exactly).
HIGHWAY_ROWS_SQL = f"""
SELECT c.* FROM ({CYCLABLE_WAYS_SQL}) c
JOIN ({WAY_HEALTH_SQL}) h ON h.way_id = c.osm_id
WHERE h.reason IS NULL
"""

EFFECTIVE_CYCLEWAY_SQL = f"""
SELECT osm_id, CASE WHEN cycleway_both <> '' THEN cycleway_both ELSE cycleway END AS effective_cycleway
FROM ({HIGHWAY_ROWS_SQL})
"""

BICYCLE_ONEWAY_SQL = f"""
SELECT osm_id, (oneway = 'yes' OR junction = 'roundabout') AND oneway_bicycle <> 'no' AS oneway_for_bicycles
FROM ({HIGHWAY_ROWS_SQL})
"""


def _explicit_sql(side: str) -> str:
    v = f"cycleway_{side}"
    return f"""
SELECT osm_id, highway, '{side}' AS side, CAST(0 AS SMALLINT) AS priority,
  CASE WHEN {v} IN ('lane', 'shared_lane', 'opposite_lane') THEN 'lane'
       WHEN {v} IN ('track', 'separate', 'sidepath', 'shoulder', 'opposite_track') THEN 'track'
       WHEN {v} IN ('share_busway', 'opposite_share_busway') THEN 'busway' END AS facility,
  CAST(CASE WHEN {v} IN ('lane', 'shared_lane', 'track', 'separate', 'sidepath', 'shoulder',
                         'share_busway') THEN 1
            WHEN {v} IN ('opposite_lane', 'opposite_track', 'opposite_share_busway', 'opposite')
            THEN -1 END AS SMALLINT) AS access
FROM ({HIGHWAY_ROWS_SQL})
WHERE highway <> 'cycleway' AND {v} NOT IN ('', 'no', 'none')
"""


LEFT_SIDE_CANDIDATES_SQL = _explicit_sql("left")
RIGHT_SIDE_CANDIDATES_SQL = _explicit_sql("right")

GENERIC_SIDE_CANDIDATES_SQL = f"""
WITH h AS (
  SELECT osm_id, highway,
         CASE WHEN cycleway_both <> '' THEN cycleway_both ELSE cycleway END AS e,
         (oneway = 'yes' OR junction = 'roundabout') AND oneway_bicycle <> 'no' AS ow
  FROM ({HIGHWAY_ROWS_SQL})
  WHERE highway <> 'cycleway'
)
SELECT osm_id, highway, 'right' AS side, CAST(3 AS SMALLINT) AS priority,
  CASE WHEN e IN ('lane', 'shared_lane') THEN 'lane'
       WHEN e IN ('track', 'separate', 'sidepath', 'shoulder') THEN 'track'
       WHEN e = 'share_busway' THEN 'busway' END AS facility,
  CAST(CASE WHEN e IN ('lane', 'shared_lane', 'track', 'separate', 'sidepath', 'shoulder',
                       'share_busway') THEN 1 END AS SMALLINT) AS access
FROM h WHERE e NOT IN ('', 'no', 'none')
UNION ALL
SELECT osm_id, highway, 'left' AS side, CAST(3 AS SMALLINT) AS priority,
  CASE WHEN e = 'opposite_lane' OR (NOT ow AND e IN ('lane', 'shared_lane')) THEN 'lane'
       WHEN e = 'opposite_track' OR (NOT ow AND e IN ('track', 'separate', 'sidepath', 'shoulder'))
       THEN 'track'
       WHEN e = 'opposite_share_busway' OR (NOT ow AND e = 'share_busway') THEN 'busway' END,
  CAST(CASE WHEN e IN ('opposite_lane', 'opposite_track', 'opposite_share_busway', 'opposite') THEN -1
            WHEN NOT ow AND e IN ('lane', 'shared_lane', 'track', 'separate', 'sidepath', 'shoulder',
                                  'share_busway') THEN -1 END AS SMALLINT)
FROM h WHERE e NOT IN ('', 'no', 'none')
"""

DEFAULT_SIDE_CANDIDATES_SQL = f"""
WITH h AS (
  SELECT osm_id, highway,
         CASE WHEN highway IN ('pedestrian', 'path', 'footway') THEN 'pedestrian' END AS f,
         (oneway = 'yes' OR junction = 'roundabout') AND oneway_bicycle <> 'no' AS ow
  FROM ({HIGHWAY_ROWS_SQL})
  WHERE highway <> 'cycleway'
    AND NOT (highway IN ('pedestrian', 'path', 'footway') AND bicycle NOT IN ('yes', 'designated'))
    AND NOT (highway = 'steps' AND ramp_bicycle <> 'yes')
)
SELECT osm_id, highway, 'right' AS side, CAST(4 AS SMALLINT) AS priority, f AS facility,
       CAST(1 AS SMALLINT) AS access FROM h
UNION ALL
SELECT osm_id, highway, 'left', CAST(4 AS SMALLINT), CASE WHEN ow THEN NULL ELSE f END,
       CAST(CASE WHEN ow THEN 0 ELSE -1 END AS SMALLINT) FROM h
"""

SIDE_CANDIDATES_SQL = f"""
SELECT * FROM ({LEFT_SIDE_CANDIDATES_SQL})
UNION ALL SELECT * FROM ({RIGHT_SIDE_CANDIDATES_SQL})
UNION ALL SELECT * FROM ({GENERIC_SIDE_CANDIDATES_SQL})
UNION ALL SELECT * FROM ({DEFAULT_SIDE_CANDIDATES_SQL})
"""

RESOLVED_SIDES_SQL = f"""
SELECT osm_id, side,
       arg_min(facility, priority) FILTER (WHERE facility IS NOT NULL) AS facility,
       arg_min(access, priority) FILTER (WHERE access IS NOT NULL) AS access
FROM ({SIDE_CANDIDATES_SQL})
GROUP BY osm_id, side
"""

WAY_FACILITIES_SQL = f"""
SELECT osm_id,
       max(facility) FILTER (WHERE side = 'left') AS facility_left,
       max(access) FILTER (WHERE side = 'left') AS access_left,
       max(facility) FILTER (WHERE side = 'right') AS facility_right,
       max(access) FILTER (WHERE side = 'right') AS access_right
FROM ({RESOLVED_SIDES_SQL})
GROUP BY osm_id
"""

WAYS_WITH_FACILITY_SQL = f"""
SELECT * FROM ({WAY_FACILITIES_SQL})
WHERE facility_left IS NOT NULL OR facility_right IS NOT NULL
"""

UNKNOWN_TAG_VALUES_SQL = f"""
SELECT tag, value, count(DISTINCT osm_id) AS n_ways
FROM (
  SELECT osm_id, 'cycleway' AS tag, cycleway AS value FROM ({CYCLABLE_WAYS_SQL})
  UNION ALL SELECT osm_id, 'cycleway_left', cycleway_left FROM ({CYCLABLE_WAYS_SQL})
  UNION ALL SELECT osm_id, 'cycleway_right', cycleway_right FROM ({CYCLABLE_WAYS_SQL})
  UNION ALL SELECT osm_id, 'cycleway_both', cycleway_both FROM ({CYCLABLE_WAYS_SQL})
)
WHERE value NOT IN ('', 'lane', 'shared_lane', 'opposite_lane', 'track', 'separate', 'sidepath',
                    'opposite_track', 'shoulder', 'share_busway', 'opposite_share_busway',
                    'opposite', 'no', 'none')
GROUP BY tag, value
"""
