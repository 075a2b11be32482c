"""Reading the corpus tables and keeping intermediate tables.

Intermediate results that several later steps read are written once as Parquet under the
shared checkpoint folder. That cuts their lineage, survives lost executors, and gives
Spark the true size of a table when it picks a join.
"""

from __future__ import annotations

import io
import uuid
from functools import lru_cache
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.session import checkpoint_dir


@lru_cache(maxsize=1)
def _shipped(application: str) -> str:
    """Send the library to the Python workers of a running application, as an archive in the checkpoint folder."""
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    package, archive = Path(__file__).resolve().parents[1], io.BytesIO()
    with ZipFile(archive, "w") as file:
        for module in sorted(package.rglob("*.py")):
            file.writestr(module.relative_to(package.parent).as_posix(), module.read_bytes())
    path = f"{checkpoint_dir(spark)}/{package.name}-{uuid.uuid4().hex}.zip"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    out.write(bytearray(archive.getvalue()))
    out.close()
    spark.sparkContext.addPyFile(path)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make sure that Python workers can import this library, which they need for most operators."""
    _shipped(spark.sparkContext.applicationId)


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint folder and return that table."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hashed_sample(df: DataFrame, column: str, size: int, seed: int = 0) -> DataFrame:
    """At most ``size`` rows of ``df``, those whose hashed ``column`` comes first.

    Rows beyond about the needed share of hash values are dropped before the sort, so the
    sorting task gets little more than the sample, however large the table is. The result
    does not depend on how the table is stored, except for rows that repeat a value.
    """
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), column), 33)
    share = min(1.0, (1.2 * size + 100) / max(1, df.count()))
    return df.where(order < int(share * 2**31)).orderBy(order, column).limit(size)
