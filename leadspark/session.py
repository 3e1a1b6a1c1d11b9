"""Spark session settings and the shared working folder.

Jobs that cut lineage or write side outputs use the folder the cluster names
in ``spark.checkpoint.dir``.  Only when no such folder is configured (a local
session, as in tests) does :func:`work_dir` create one of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "leadspark") -> SparkSession:
    """Session tuned for these jobs: UTC, AQE with skew handling, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    return None


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset, which
    happens only in local sessions, a fresh local folder is created and
    registered as the checkpoint folder.
    """
    found = _checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="leadspark-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set(CHECKPOINT_CONF, local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the working folder for one run of job ``name``."""
    base = work_dir(spark)
    path = os.path.join(base, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
    return path
