"""A lead's detail page for one viewer: the lead, its owner and its latest
events rendered for display.

The lead's events are read with an equality filter on ``lead_id`` (pushed to
the scan), ranked, rendered and joined to the one-row look-up on the lead id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import details as det
from ..functions import display
from .search import lookup_leads


def lead_detail_view(leads: DataFrame, users: DataFrame, logs: DataFrame,
                     viewer_id: str, lead_id: str, n: int = 20) -> DataFrame:
    spark = leads.sparkSession
    pair = spark.createDataFrame([(viewer_id, lead_id)], "viewer_id string, lead_id string")
    look = lookup_leads(leads, users, pair)
    w = Window.partitionBy("lead_id").orderBy(F.col("created_at").desc_nulls_last(),
                                             F.col("id").asc())
    names = (users.select(F.col("id").alias("_uid"), F.col("name").alias("_uname")))
    ev = (logs.where(F.col("lead_id") == F.lit(lead_id))
          .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
          .join(names, F.col("user_id") == F.col("_uid"), "left")
          .select(F.col("lead_id").alias("_elid"), F.col("rank").cast("int"),
                  F.col("id").alias("event_id"), "created_at",
                  display.label(F.col("action"), display.ACTION_LABELS).alias("label"),
                  F.when(F.coalesce(F.col("_uname"), F.lit("")) == F.lit(""),
                         F.lit(display.DASH)).otherwise(F.col("_uname")).alias("actor"),
                  det.timeline(F.col("action"), det.object_map(F.col("details")))
                  .alias("timeline")))
    ok = F.col("outcome") == F.lit("ok")
    return (look.join(ev, (F.col("lead_id") == F.col("_elid")) & ok, "left")
            .select("outcome", "rank", "event_id", "created_at", "label", "actor",
                    "timeline", "name", "status", "assigned_to_name"))
