"""Comparing the rows that share a key, with bounded groups and without listing pairs.

A similarity index sends rows to keys at which similar rows meet. ``bounded_groups`` splits
large keys into blocks, so that no task ever holds more than two blocks of a key although
every two rows still meet. Tasks then compare the rows of each key in Arrow batches and
return what they need of the links found, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmap.llm.tables import stored


def bounded_groups(rows: DataFrame, key: str, member: str, size: int = 1024) -> DataFrame:
    """``rows`` partitioned and sorted by ``_group``, with the row's ``_block`` in its key.

    Rows of one ``key`` have one group, unless there are more than ``size``. Then ``member``
    deals them to blocks of about that size, and each two blocks, as well as each block by
    itself, form a group. Two rows of different blocks thus meet once, and two of the same
    block meet in every group of it. ``_alone`` marks a group with a single block.
    """
    large = stored(
        rows.groupBy(key)
        .count()
        .where(F.col("count") > size)
        .select(key, F.ceil(F.col("count") / size).cast("int").alias("_blocks"))
    )
    blocks = F.coalesce("_blocks", F.lit(1))
    mine = F.pmod(F.hash(member), F.col("_blocks"))
    return (
        rows.join(large, key, "left")
        .withColumn("_blocks", blocks)
        .withColumn("_block", mine)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn(
            "_group", F.xxhash64(key, F.least("_block", "_other"), F.greatest("_block", "_other"))
        )
        .withColumn("_alone", F.col("_block") == F.col("_other"))
        .drop(key, "_blocks", "_other")
        .repartition("_group")
        .sortWithinPartitions("_group")
    )


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that each ``_group`` is in one table; with the group column."""
    held = None
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held else table
            groups = table["_group"].to_numpy()
            cut = int(np.searchsorted(groups, groups[-1]))
            if cut:
                yield table.slice(0, cut), groups[:cut]
            held = table.slice(cut)
    if held:
        yield held, held["_group"].to_numpy()


def pairs(groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of positions with equal groups, as one array pair for each distance."""
    first, apart = np.arange(len(groups)), 0
    while len(first):
        apart += 1
        first = first[first + apart < len(groups)]
        first = first[groups[first] == groups[first + apart]]
        yield first, first + apart


def unite(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of ``a[i]`` and ``b[i]``; ``roots`` names the set of each position."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return roots
        np.minimum.at(roots, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (roots[roots] != roots).any():
            roots = roots[roots]
