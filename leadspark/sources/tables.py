"""Typed reads of the stored tables and command logs.

Every stored table is read by its declared column names and cast to its
declared types; a declared column missing from the files fails the read.
Command logs are delivered at least once, so :func:`read_commands` keeps one
row per ``seq`` (copies of one seq are identical).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def conform(df: DataFrame, schema, name: str = "table") -> DataFrame:
    """Select exactly the declared columns in declared order and types."""
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"{name}: declared columns missing: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored table or command log from ``folder`` with its schema."""
    schema = schemas.STORED.get(name) or schemas.COMMANDS.get(name)
    if schema is None:
        raise ValueError(f"unknown table {name!r}")
    return conform(spark.read.parquet(table_path(folder, name)), schema, name)


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, every row as stored, exactly its declared columns."""
    if name not in schemas.STORED:
        raise ValueError(f"{name!r} is not a stored table")
    return read_table(spark, folder, name)


def distinct_seq(df: DataFrame) -> DataFrame:
    """One row per seq; copies delivered more than once are identical."""
    return df.dropDuplicates(["seq"])


def read_commands(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A command log with repeated deliveries removed."""
    return distinct_seq(read_table(spark, folder, name))


class Tables:
    """Lazy access to every table of one snapshot folder.

    The stored tables may lie in a folder of their own, ``stored``.
    """

    def __init__(self, spark: SparkSession, folder: str, stored: str | None = None):
        self.spark = spark
        self.folder = folder
        self.stored = stored or folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.STORED:
            return read_table(self.spark, self.stored, name)
        if name in schemas.COMMANDS:
            return read_commands(self.spark, self.folder, name)
        if name == "tracker":
            return read_table(self.spark, self.stored,
                              "agent_assignment_tracker")
        raise AttributeError(name)
