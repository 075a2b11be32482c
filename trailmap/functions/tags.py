"""Tag lookups on ``list<struct<key,value>>`` tag columns.

A missing tag reads as ``''``, never NULL: the facility and route rules compare tag
values with ``=`` and ``IN`` and rely on that convention.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag(key: str, tags: str | Column = "tags") -> Column:
    """Value of tag ``key``, or ``''`` when the element has no such tag.

    The lookup filters the tag list on the JVM side; the first entry wins should a
    key ever repeat, so a malformed element cannot fail the job.
    """
    tags_col = F.col(tags) if isinstance(tags, str) else tags
    found = F.filter(tags_col, lambda t: t["key"] == F.lit(key))
    return F.coalesce(F.get(found, 0)["value"], F.lit(""))
