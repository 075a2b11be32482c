"""Reading the input tables and writing layer tables.

Tables are Parquet files named ``<table>.parquet`` inside one folder. Readers always
pass the declared schema, so column pruning and filters reach the Parquet scan.
Writers replace their target folder as a whole, so re-running a build leaves the same
table and never appends duplicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trailmap.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
) -> None:
    """Write ``df`` to ``path``, replacing whatever the folder held before.

    ``sort_by`` orders rows inside each file so that Parquet row-group statistics can
    skip data for range filters (for example envelope columns of a layer).
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
