"""Global order without a global task: neighbours and running totals over range partitions.

Rows are range-partitioned by the order columns, so partition numbers follow the order.
Windows then work inside one range, and only one summary row for each range is ordered
as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmap.llm.tables import stored

_RANGE = "_range"
EARLIER = (Window.unboundedPreceding, -1)


def _range_sorted(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` with the number of the range that holds each row; stored, so that numbers stay."""
    return stored(df.repartitionByRange(*order).withColumn(_RANGE, F.spark_partition_id()))


def running_totals(df: DataFrame, order: list[Column], totals: dict[str, str]) -> DataFrame:
    """Add, for each ``new column: value column``, the sum over all earlier rows.

    ``order`` must tell rows apart; rows equal in it are taken in any order. Null values
    count as 0 and the first row gets 0.
    """
    ranged = _range_sorted(df, order)
    inside = Window.partitionBy(_RANGE).orderBy(*order).rowsBetween(*EARLIER)
    before = Window.orderBy(_RANGE).rowsBetween(*EARLIER)
    starts = ranged.groupBy(_RANGE).agg(*[F.sum(v).alias(f"_{k}") for k, v in totals.items()])
    starts = starts.select(
        _RANGE, *[F.coalesce(F.sum(f"_{k}").over(before), F.lit(0)).alias(f"_{k}") for k in totals]
    )
    return (
        ranged.withColumns({k: F.coalesce(F.sum(v).over(inside), F.lit(0)) for k, v in totals.items()})
        .join(starts, _RANGE)
        .withColumns({k: F.col(k) + F.col(f"_{k}") for k in totals})
        .drop(_RANGE, *[f"_{k}" for k in totals])
    )


def with_next(df: DataFrame, key: str, next_key: str) -> DataFrame:
    """Add the ``key`` of the next row in ascending order; the last row gets the first one's.

    Keys are taken once each: rows that repeat a key are dropped.
    """
    ranged = _range_sorted(df.dropDuplicates([key]), [F.col(key)])
    firsts = ranged.groupBy(_RANGE).agg(F.min(key).alias("_first"))
    every = Window.orderBy(_RANGE)
    whole = every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    follows = firsts.select(
        _RANGE, F.coalesce(F.lead("_first").over(every), F.first("_first").over(whole)).alias("_follows")
    )
    inside = Window.partitionBy(_RANGE).orderBy(key)
    return (
        ranged.withColumn(next_key, F.lead(key).over(inside))
        .join(follows, _RANGE)
        .withColumn(next_key, F.coalesce(next_key, "_follows"))
        .drop(_RANGE, "_follows")
    )
