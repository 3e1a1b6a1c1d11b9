"""The audit log as a folder partitioned by UTC day.

Feeds and timelines that filter on ``day`` read only the matching
partitions (partition pruning), instead of scanning the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.display import utc_date


def archive_activity(logs: DataFrame, folder: str) -> DataFrame:
    """Write every row once, unchanged, under ``day=<UTC date>``.

    Rerunning it replaces the whole folder, days that no longer have rows
    included.  Returns one row per day with the number of rows written for
    it, read back from the folder.
    """
    spark = logs.sparkSession
    out = logs.withColumn("day", utc_date(F.col("created_at")))
    # Ranges of (day, time) put each day into few files, spread a busy day over
    # several tasks, and let min/max statistics skip files for time-range reads.
    out = out.repartitionByRange("day", "created_at", "id").sortWithinPartitions("day", "created_at", "id")
    (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("day").parquet(folder))
    back = spark.read.parquet(folder)
    return (back.groupBy(F.col("day").cast("date").alias("day"))
            .agg(F.count(F.lit(1)).cast("long").alias("rows")))


def read_days(spark, folder: str, first_day: str, last_day: str) -> DataFrame:
    """Rows of the archived log between two UTC days (inclusive); only those
    partitions are read."""
    return (spark.read.parquet(folder)
            .where(F.col("day").between(F.lit(first_day).cast("date"),
                                        F.lit(last_day).cast("date"))))
