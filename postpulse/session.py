"""Session settings every job relies on."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session clock to UTC and make sure a checkpoint folder exists.

    Event times are UTC instants; calendar hours and days are UTC buckets, so
    the session time zone must not follow the host.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only when none is set.

    On a cluster the folder comes from ``spark.checkpoint.dir`` (a shared file
    system).  Only a local session without that setting gets a private
    temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="postpulse-checkpoint-")
    sc.setCheckpointDir(folder)
    return folder
