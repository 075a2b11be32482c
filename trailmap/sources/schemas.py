"""Declared schemas of the input tables and of the layer geometry.

Nothing is inferred from the data: every reader passes one of these schemas.
"""

from __future__ import annotations

from pyspark.sql import types as T

TAGS = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
)
MEMBERS = T.ArrayType(
    T.StructType(
        [
            T.StructField("member_type", T.StringType()),
            T.StructField("member_id", T.LongType()),
            T.StructField("role", T.StringType()),
        ]
    )
)
POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
LINE = T.ArrayType(POINT)

NODES = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("changeset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("tags", TAGS),
    ]
)
WAYS = T.StructType(
    [
        T.StructField("way_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("changeset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("node_ids", T.ArrayType(T.LongType())),
        T.StructField("tags", TAGS),
    ]
)
RELATIONS = T.StructType(
    [
        T.StructField("relation_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("changeset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("members", MEMBERS),
        T.StructField("tags", TAGS),
    ]
)
ROADS = T.StructType(
    [
        T.StructField("osm_id", T.LongType()),
        T.StructField("highway", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
ELEMENT_CHANGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch", T.LongType()),
        T.StructField("element_type", T.StringType()),
        T.StructField("element_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("node_ids", T.ArrayType(T.LongType())),
        T.StructField("members", MEMBERS),
        T.StructField("tags", TAGS),
    ]
)
TILE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("layer", T.StringType()),
        T.StructField("xmin", T.DoubleType()),
        T.StructField("ymin", T.DoubleType()),
        T.StructField("xmax", T.DoubleType()),
        T.StructField("ymax", T.DoubleType()),
        T.StructField("scale_denominator", T.DoubleType()),
    ]
)

TABLES = {
    "nodes": NODES,
    "ways": WAYS,
    "relations": RELATIONS,
    "roads": ROADS,
    "element_changes": ELEMENT_CHANGES,
    "tile_requests": TILE_REQUESTS,
    "trail_nodes": NODES,
    "trail_ways": WAYS,
    "trail_relations": RELATIONS,
}

# The six route attributes that identify a merge group, bicycle first.
ROUTE_ATTRIBUTES = [
    "bicycle_network",
    "bicycle_name",
    "bicycle_ref",
    "hiking_network",
    "hiking_name",
    "hiking_ref",
]

# Output columns of the facility layer.
FACILITY_COLUMNS = [
    "osm_id",
    "geometry",
    "highway",
    "facility",
    "access",
    "facility_left",
    "access_left",
    "facility_right",
    "access_right",
]
