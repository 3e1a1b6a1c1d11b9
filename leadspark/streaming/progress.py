"""What a command stream has received and applied, micro-batch by micro-batch.

Every micro-batch stores the rows it received, its outputs and a progress row
that names the micro-batch it continued from.  Files can arrive in another order
than their commands.  A command with a lower ``seq`` than those applied then
takes the stream back to the last state before it, and the later commands are
applied again.  Outputs count if their micro-batch is among those that the
latest one continued from, so nothing is lost or doubled.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import tables as src

#: Below any seq: nothing is applied yet.
NOTHING = -(1 << 63)


def located(spark: SparkSession, path: str):
    """The path and its own file system, whatever its scheme."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    place, files = located(spark, path)
    return files.exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    place, files = located(spark, path)
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def write(df: DataFrame, root: str, part: str, batch_id: int) -> None:
    """The micro-batch's own part of an output; a repeated micro-batch replaces it."""
    df.write.mode("overwrite").parquet(os.path.join(root, part, f"batch_id={batch_id}"))


def steps(spark: SparkSession, root: str, before: int | None = None) -> dict:
    """Progress rows (one per micro-batch) by batch id."""
    path = os.path.join(root, "state", "progress")
    if not is_folder(spark, path):
        return {}
    return {r["batch_id"]: r for r in spark.read.parquet(path).collect() if before is None or r["batch_id"] < before}


def chain(found: dict) -> list[int]:
    """The latest micro-batch and those it continued from, latest first."""
    at, valid = max(found), []
    while at is not None:
        valid.append(at)
        at = found[at]["parent"]
    return valid


def result(spark: SparkSession, root: str, part: str, batches: list[int] | None = None) -> DataFrame:
    """All rows of an output that count, or those of the given micro-batches."""
    batches = chain(steps(spark, root)) if batches is None else batches
    return spark.read.parquet(os.path.join(root, part)).where(F.col("batch_id").isin(batches)).drop("batch_id")


class Step:
    """One micro-batch: the ``rows`` to apply, and the state to apply them to.

    Rows of earlier micro-batches are read again only where they overlap this
    one's, still wait, or have to be applied anew.
    """

    def __init__(self, spark: SparkSession, root: str, batch: DataFrame, batch_id: int):
        self.spark, self.root, self.batch_id = spark, root, batch_id
        write(src.distinct_seq(batch), root, "received", batch_id)
        received = spark.read.parquet(os.path.join(root, "received"))
        own = received.where(F.col("batch_id") == batch_id).drop("batch_id")
        lowest, highest = own.agg(F.min("seq"), F.max("seq")).first()
        past = steps(spark, root, batch_id)
        self.last = base = past[max(past)] if past else None
        waiting = base is not None and base["received"] > base["applied"]
        if base is not None and lowest is not None and lowest <= base["applied"]:
            known = received.where((F.col("batch_id") < batch_id) & F.col("seq").between(lowest, min(highest, base["applied"])))
            late = (own.where(F.col("seq") <= base["applied"]).select("seq").join(known.select("seq"), "seq", "left_anti")
                    .agg(F.min("seq")).first()[0])
            while base is not None and late is not None and base["applied"] >= late:
                base, waiting = past.get(base["parent"]), True
        self.parent = None if base is None else base["batch_id"]
        self.applied = NOTHING if base is None else base["applied"]
        self.received = max(NOTHING if highest is None else highest, NOTHING if self.last is None else self.last["received"])
        if waiting:
            own = src.distinct_seq(received.where(F.col("batch_id") <= batch_id).drop("batch_id")
                                   .where(F.col("seq") > self.applied))
        self.rows = own.where(F.col("seq") > self.applied)

    def state(self, part: str) -> DataFrame | None:
        """The state to continue from, or None at the start."""
        if self.parent is None:
            return None
        return self.spark.read.parquet(os.path.join(self.root, "state", part, f"batch_id={self.parent}"))

    def write(self, df: DataFrame, part: str) -> None:
        write(df, self.root, part, self.batch_id)

    def done(self, applied: int | None = None, **more: int) -> None:
        """Record the highest applied seq, by default the highest received; the
        micro-batch's outputs count from here on."""
        applied = max(self.received if applied is None else applied, self.applied)
        row = {"parent": self.parent, "applied": applied, "received": self.received, **more}
        # From a Python list, the row would cost a Python worker for each core.
        self.write(self.spark.range(0, 1, 1, 1).select(*[F.lit(value).cast("long").alias(name) for name, value in row.items()]),
                   os.path.join("state", "progress"))
