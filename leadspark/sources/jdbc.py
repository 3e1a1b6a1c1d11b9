"""Copy the stored tables between a relational database and Spark.

Reads split on a timestamp column (``created_at`` where the table has one)
so that a large table is read by many tasks in parallel; every table is then
conformed to its declared schema, which covers both column-type variants a
database may hold (text ids, integer or text flags, text JSON).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from .tables import conform

SPLIT_COLUMNS = {
    "users": "created_at",
    "leads": "created_at",
    "activity_logs": "created_at",
    "refresh_tokens": "created_at",
}


def _flag(c):
    """Booleans stored as BOOLEAN, integers 0/1 or text."""
    return (F.when(F.lower(c.cast("string")).isin("true", "t", "1"), F.lit(True))
            .when(F.lower(c.cast("string")).isin("false", "f", "0"), F.lit(False)))


def read_jdbc(spark: SparkSession, url: str, name: str, properties: dict | None = None,
              bounds: tuple[str, str] | None = None, partitions: int = 1) -> DataFrame:
    """Read one stored table and conform it to its declared types."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    split = SPLIT_COLUMNS.get(name)
    if split and bounds and partitions > 1:
        reader = (reader.option("partitionColumn", split)
                  .option("lowerBound", bounds[0]).option("upperBound", bounds[1])
                  .option("numPartitions", str(partitions)))
    df = reader.load()
    df = df.select(*[F.col(c).alias(c.lower()) for c in df.columns])
    if "is_active" in df.columns:
        df = df.withColumn("is_active", _flag(F.col("is_active")))
    return conform(df, schemas.STORED[name], name)


def write_jdbc(df: DataFrame, url: str, name: str, properties: dict | None = None,
               mode: str = "append") -> None:
    """Write a conformed table to the database."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", name).mode(mode)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
