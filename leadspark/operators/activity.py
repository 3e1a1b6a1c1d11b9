"""Audit-log reads: enrichment, feeds, per-lead timelines and rendering.

``activity_logs`` is the largest table.  Enrichment joins the staff table by
broadcast (size-checked) and the leads table by a shuffled equi-join on the
lead id, which AQE splits when one lead is hot and which deals out the events
without a lead.  Timelines keep the latest
events per lead with a ranked window that Spark plans as a
``WindowGroupLimit``, so each task drops all but the top rows of each lead
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import details as det
from ..functions import display
from .joins import join_named
from .search import check_page, take_page

ACTIVITY_COLS = ["id", "lead_id", "user_id", "action", "details", "created_at"]


def enrich_activity(logs: DataFrame, users: DataFrame, leads: DataFrame) -> DataFrame:
    u = (users.select(F.col("id").alias("_uid"),
                                 F.col("name").alias("user_name"),
                                 F.col("role").alias("user_role")))
    ld = leads.select(F.col("id").alias("_lid"), F.col("name").alias("lead_name"))
    return (join_named(join_named(logs, u, "user_id", "_uid", "id"), ld, "lead_id", "_lid", "id")
            .select(*ACTIVITY_COLS, "user_name", "user_role", "lead_name"))


def activity_feed(logs: DataFrame, users: DataFrame, leads: DataFrame,
                  lead_id: str | None = None, page: int = 1,
                  limit: int = 20) -> DataFrame:
    """One page of events, newest first; names are joined onto the page only."""
    check_page(page, limit)
    rows = logs if lead_id is None else logs.where(F.col("lead_id") == F.lit(lead_id))
    order = [F.col("created_at").desc_nulls_first(), F.col("id").asc()]
    paged = take_page(rows.select(*ACTIVITY_COLS), order, page, limit)
    u = (users.select(F.col("id").alias("_uid"),
                                 F.col("name").alias("user_name"),
                                 F.col("role").alias("user_role")))
    ld = leads.select(F.col("id").alias("_lid"), F.col("name").alias("lead_name"))
    return (paged.join(u, F.col("user_id") == F.col("_uid"), "left")
            .join(ld, F.col("lead_id") == F.col("_lid"), "left")
            .select("position", *ACTIVITY_COLS, "user_name", "user_role", "lead_name"))


def lead_timelines(logs: DataFrame, n: int = 20) -> DataFrame:
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy("lead_id").orderBy(F.col("created_at").desc_nulls_last(),
                                             F.col("id").asc())
    return (logs.where(F.col("lead_id").isNotNull())
            .select("lead_id", "id", "action", "created_at")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("lead_id", F.col("rank").cast("int"), "id", "action",
                    "created_at"))


def parse_details(logs: DataFrame) -> DataFrame:
    # Parse once per row, then read every field from the parsed map.
    parsed = logs.select("id", "action", "details",
                         det.object_map(F.col("details")).alias("_m"))
    m = F.col("_m")
    ok = det.parse_ok(F.col("details"), m)
    fields = [F.when(ok, det.field(m, key)).alias(out)
              for key, out in det.PAYLOAD_FIELDS]
    return parsed.select("id", "action", ok.alias("parse_ok"), *fields)


def _actor_names(users: DataFrame) -> DataFrame:
    return (users.select(F.col("id").alias("_uid"),
                                    F.col("name").alias("_uname")))


def activity_report(logs: DataFrame, users: DataFrame) -> DataFrame:
    j = (logs.join(_actor_names(users), F.col("user_id") == F.col("_uid"), "left")
         .select("id", "action", "_uname",
                 det.object_map(F.col("details")).alias("_m")))
    actor = F.when(F.coalesce(F.col("_uname"), F.lit("")) == F.lit(""),
                   F.lit(display.DASH)).otherwise(F.col("_uname"))
    return j.select(
        "id",
        display.label(F.col("action"), display.ACTION_LABELS).alias("label"),
        actor.alias("actor"),
        det.summary(F.col("action"), F.col("_m")).alias("summary"),
        det.timeline(F.col("action"), F.col("_m")).alias("timeline"))


def lead_report(leads: DataFrame, users: DataFrame) -> DataFrame:
    j = leads.join(_actor_names(users), F.col("assigned_to") == F.col("_uid"), "left")
    return j.select(
        "id",
        display.label(F.col("status"), display.STATUS_LABELS).alias("status_label"),
        F.coalesce(display.label(F.col("source"), display.SOURCE_LABELS),
                   F.lit(display.DASH)).alias("source_label"),
        F.coalesce(F.col("_uname"), F.lit("Unassigned")).alias("owner"),
        display.format_utc(F.col("created_at"), display.DATE_TIME).alias("created"),
        display.format_utc(F.col("updated_at"), display.DATE_TIME).alias("updated"))


def user_report(users: DataFrame) -> DataFrame:
    first = F.upper(F.substring(F.col("name"), 1, 1))
    return users.select(
        "id",
        F.coalesce(first, F.lit("")).alias("initial"),
        display.label(F.col("role"), display.ROLE_LABELS).alias("role_label"),
        F.when(F.col("is_active"), F.lit("Active")).otherwise(F.lit("Inactive"))
        .alias("state"),
        display.format_utc(F.col("created_at"), display.DATE).alias("joined"))
