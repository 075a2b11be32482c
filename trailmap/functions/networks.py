"""Route network codes and their importance levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Network code -> importance level, 1 international to 4 local. Bicycle codes first,
# then hiking codes. A level does not depend on the mode of the route.
NETWORK_LEVELS = {
    "icn": 1,
    "ncn": 2,
    "rcn": 3,
    "lcn": 4,
    "iwn": 1,
    "nwn": 2,
    "rwn": 3,
    "lwn": 4,
}
ROUTE_MODES = ["bicycle", "hiking"]
# Member roles that count for ranking.
RANKED_ROLES = ["", "forward", "backward", "reverse"]
# OSM member types and their numeric codes.
MEMBER_TYPES = {"node": 0, "way": 1, "relation": 2}


def network_level(network: str | Column) -> Column:
    """Importance level of a network code; NULL for any other (exact) value."""
    c = F.col(network) if isinstance(network, str) else network
    expr = None
    for level in sorted(set(NETWORK_LEVELS.values())):
        codes = [k for k, v in NETWORK_LEVELS.items() if v == level]
        expr = F.when(c.isin(codes), F.lit(level)) if expr is None else expr.when(c.isin(codes), F.lit(level))
    return expr.cast("int")


def member_type_code(member_type: str | Column) -> Column:
    c = F.col(member_type) if isinstance(member_type, str) else member_type
    expr = None
    for name, code in MEMBER_TYPES.items():
        expr = F.when(c == name, F.lit(code)) if expr is None else expr.when(c == name, F.lit(code))
    return expr.cast("smallint")
