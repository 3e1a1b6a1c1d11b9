"""The nightly run: clean, apply the day's commands, recount loads, publish the dashboard.

Every run writes a version of its own.  A version counts once the last small
write names it, so a run that stops on the way leaves the version before it
in force, and nothing is ever half published.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import assignment, reports
from ..sources import tables as src
from ..streaming.progress import exists
from .batch import apply_command_batch, write
from .ingest import ingest_snapshot

CLOSE = dt.datetime(2026, 7, 29, tzinfo=dt.timezone.utc)


def published(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest version in force, or None before the first."""
    marks = os.path.join(root, "published")
    if not exists(spark, marks):
        return None
    return spark.read.parquet(marks).orderBy(F.desc("at")).first()["folder"]


def nightly_close(spark: SparkSession, input_folder: str, root: str, as_of=CLOSE) -> DataFrame:
    """Run all stages into a new version under ``root`` and publish it.

    The version holds the next ``stored`` tables, the ``quarantine`` of rows
    that break a constraint, the ``dashboard`` for ``as_of``, the notification
    outbox and the rejected commands.  Returns rows read, set aside and left
    per stored table.
    """
    version = os.path.join(root, "versions", uuid.uuid4().hex)
    stored = os.path.join(version, "stored")
    read = write(ingest_snapshot(spark, input_folder, version), version, "ingest_counts")
    apply_command_batch(spark, input_folder, stored, os.path.join(version, "clean"))
    t = src.Tables(spark, stored)
    counted = write(assignment.resync_tracker(t.tracker, t.leads, t.users), version, "recounted")
    write(counted, stored, "agent_assignment_tracker")
    write(reports.dashboard_long(t.leads, t.users, as_of), version, "dashboard")
    left = reduce(DataFrame.unionByName, [src.read_table(spark, stored, name).agg(F.count("*").alias("rows_after")).select(
        F.lit(name).alias("table_name"), "rows_after") for name in schemas.STORED])
    counts = write(read.join(left, "table_name").select("table_name", "rows_read", "rows_quarantined", "rows_after"),
                   version, "counts")
    spark.range(1).select(F.lit(version).alias("folder"), F.current_timestamp().alias("at")).coalesce(1).write.mode(
        "append").parquet(os.path.join(root, "published"))
    return counts
