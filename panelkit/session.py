"""Spark session settings the jobs are written for.

Adaptive query execution re-plans joins at run time (broadcasting small
sides, splitting skewed partitions, coalescing small ones); timestamps are
kept in UTC.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "panelkit", **conf: str) -> SparkSession:
    """A session with the settings above plus ``conf`` (keys with dots as usual)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**SETTINGS, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for reliable checkpoints, if any."""
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def shared_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write: the cluster's shared checkpoint folder.

    When the session names none and runs in local mode (tests, a laptop), a
    fresh local folder is set as the checkpoint folder; on a cluster an unset
    folder is an error rather than a silent write to one machine's disk.
    """
    root = checkpoint_dir(spark)
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="panelkit-")
    spark.sparkContext.setCheckpointDir(root)
    return checkpoint_dir(spark) or root
