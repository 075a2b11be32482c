"""Spark session helpers: a configured session and the checkpoint folder.

Iterative operators (the line merge) cut their lineage with reliable checkpoints, which
live in the folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode
session without that setting gets a private scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "trailmap",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for the layer jobs.

    Adaptive execution stays on so that shuffle partitions coalesce and skewed joins
    split at run time. The web UI is off: batch jobs need no server.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, making sure the context uses it.

    The folder comes from ``spark.checkpoint.dir``. Only when that is unset and the
    session runs in local mode is a private folder created; on a cluster an unset
    setting is an error, because a machine-local folder would not survive a lost
    executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for the line merge"
            )
        configured = tempfile.mkdtemp(prefix="trailmap-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_dir(spark: SparkSession) -> str:
    """The folder for tables that outlive a session: the one ``spark.checkpoint.dir`` names.

    Checkpoints of a session lie in a folder of their own inside it.
    """
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return (named or checkpoint_dir(spark)).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the checkpoint folder for job outputs."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Reliably checkpoint ``df`` (cutting its lineage) in the checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
