"""Snapshot ingest: typed reads, quarantine of rows breaking a declared
constraint, and clean typed copies.

A row is quarantined when any constraint rule reports it; rows that share a
key (or repeat whole) are all quarantined.  Findings are keyed by the row's
first column, so quarantine is a semi join of each table with its findings
on that key (plus, for rows whose key is NULL, the NULL-key findings).
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import quality
from ..sources import tables as src


def ingest_snapshot(spark: SparkSession, input_folder: str,
                    output_folder: str) -> DataFrame:
    summary = []
    for name in schemas.STORED:
        df = src.read_table(spark, input_folder, name)
        key = df.columns[0]
        findings = quality.constraint_findings(name, df)
        rules = (findings.groupBy("row_key")
                 .agg(F.array_sort(F.collect_set(F.concat_ws(":", "rule", "column_name")))
                      .alias("rules")))
        # Read back, the findings have a known size: while they are few, Spark
        # joins them to the table without moving its rows.
        rules_path = os.path.join(output_folder, "findings", f"{name}.parquet")
        rules.write.mode("overwrite").parquet(rules_path)
        rules = spark.read.parquet(rules_path)
        tagged = df.join(rules, df[key].cast("string").eqNullSafe(rules["row_key"]), "left")
        clean = tagged.where(F.col("rules").isNull()).select(*df.columns)
        bad = tagged.where(F.col("rules").isNotNull()).drop("row_key")
        clean_path = os.path.join(output_folder, "clean", f"{name}.parquet")
        bad_path = os.path.join(output_folder, "quarantine", f"{name}.parquet")
        clean.write.mode("overwrite").parquet(clean_path)
        bad.write.mode("overwrite").parquet(bad_path)
        summary.append((name, df, spark.read.parquet(clean_path), spark.read.parquet(bad_path)))
    parts = []
    for name, df, clean, bad in summary:
        a = df.agg(F.count(F.lit(1)).alias("rows_read"))
        c = clean.agg(F.count(F.lit(1)).alias("rows_clean"))
        b = bad.agg(F.count(F.lit(1)).alias("rows_quarantined"))
        # One-row counts side by side.
        parts.append(a.crossJoin(c).crossJoin(b).select(
            F.lit(name).alias("table_name"),
            F.col("rows_read").cast("long"),
            F.col("rows_clean").cast("long"), F.col("rows_quarantined").cast("long")))
    return reduce(DataFrame.unionByName, parts)
