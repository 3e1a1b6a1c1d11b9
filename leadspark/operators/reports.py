"""Pipeline, source and agent reports over the leads and users tables.

Each report aggregates the fact table first (partial aggregation on the
executors, one shuffle of per-key partial counts) and only then joins the
small staff table, so no join runs over raw lead rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _ts(value) -> F.Column:
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value).cast("timestamp")


def as_of_literal(as_of=None) -> F.Column:
    return _ts(as_of if as_of is not None else DEFAULT_AS_OF)


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("long")


def dashboard_summary(leads: DataFrame, users: DataFrame, as_of=None) -> DataFrame:
    """Headline counts: one conditional aggregate per table, then one row."""
    since = as_of_literal(as_of) - F.expr("INTERVAL 7 DAYS")
    st = F.col("status")
    lead_counts = leads.agg(
        F.count(F.lit(1)).cast("long").alias("total_leads"),
        _count_if(st == "new").alias("new_leads"),
        _count_if(st == "won").alias("won_leads"),
        _count_if(st == "lost").alias("lost_leads"),
        _count_if(st.isin(schemas.ACTIVE_STATUSES)).alias("active_leads"),
        _count_if(F.col("created_at") >= since).alias("leads_this_week"),
    )
    staff = users.agg(
        _count_if(F.col("role") == "agent").alias("total_agents"),
        _count_if(F.col("role") == "manager").alias("total_managers"),
    )
    return lead_counts.crossJoin(staff).select(
        "total_leads", "new_leads", "won_leads", "lost_leads", "active_leads",
        "total_agents", "total_managers", "leads_this_week")


def leads_by_status(leads: DataFrame) -> DataFrame:
    counts = leads.groupBy("status").agg(F.count(F.lit(1)).alias("leads"))
    w = Window.orderBy(F.desc("leads"), F.asc("status"))
    # One row per distinct status: a handful of rows, so the global window is
    # over the aggregate, never over raw leads.
    return counts.withColumn("position", F.row_number().over(w).cast("int"))


def top_sources(leads: DataFrame, k: int = 5) -> DataFrame:
    counts = (leads.where(F.col("source").isNotNull())
              .groupBy("source").agg(F.count(F.lit(1)).alias("leads")))
    top = counts.orderBy(F.desc("leads"), F.asc("source")).limit(k)
    w = Window.orderBy(F.desc("leads"), F.asc("source"))
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def _agents(users: DataFrame, active_only: bool = False) -> DataFrame:
    a = users.where(F.col("role") == "agent")
    if active_only:
        a = a.where(F.col("is_active") == F.lit(True))
    return a


def lead_counts_by_owner(leads: DataFrame) -> DataFrame:
    """Per owner: total, won and lost leads (aggregated before any join)."""
    st = F.col("status")
    return (leads.where(F.col("assigned_to").isNotNull())
            .groupBy(F.col("assigned_to").alias("agent_id"))
            .agg(F.count(F.lit(1)).cast("long").alias("total_leads"),
                 _count_if(st == "won").alias("won_leads"),
                 _count_if(st == "lost").alias("lost_leads")))


def agent_performance(leads: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    agents = _agents(users).select(F.col("id").alias("agent_id"), "name")
    per = lead_counts_by_owner(leads)
    joined = agents.join(per, "agent_id", "left").select(
        "agent_id", "name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("total_leads", "won_leads", "lost_leads")])
    order = [F.desc("total_leads"), F.asc("agent_id")]
    top = joined.orderBy(*order).limit(k)
    return top.withColumn("position",
                          F.row_number().over(Window.orderBy(*order)).cast("int"))


def stage_overview(leads: DataFrame) -> DataFrame:
    spark = leads.sparkSession
    stages = spark.createDataFrame(
        [(i + 1, s) for i, s in enumerate(schemas.STATUSES)],
        "position int, status string")
    counts = (leads.where(F.col("status").isin(schemas.STATUSES))
              .groupBy("status").agg(F.count(F.lit(1)).alias("leads")))
    out = (F.broadcast(stages).join(counts, "status", "left")
           .withColumn("leads", F.coalesce("leads", F.lit(0)).cast("long")))
    # Seven rows: the window over them is trivially small.
    top = F.greatest(F.max("leads").over(Window.partitionBy()), F.lit(1))
    return out.select(
        "position", "status", "leads",
        (F.lit(100.0) * F.col("leads") / top).cast("double").alias("bar"))


def open_load(leads: DataFrame, users: DataFrame) -> DataFrame:
    """Per agent (active or not): open leads and their latest creation time."""
    open_leads = (leads.where(F.col("assigned_to").isNotNull()
                              & ~F.coalesce(F.col("status").isin(
                                  schemas.OPEN_STATUSES_EXCLUDED), F.lit(False)))
                  .groupBy(F.col("assigned_to").alias("agent_id"))
                  .agg(F.count(F.lit(1)).alias("open_leads"),
                       F.max("created_at").alias("latest_created_at")))
    agents = _agents(users).select(F.col("id").alias("agent_id"))
    return (agents.join(open_leads, "agent_id", "left")
            .select("agent_id",
                    F.coalesce("open_leads", F.lit(0)).cast("long").alias("open_leads"),
                    "latest_created_at"))


def agent_loads(users: DataFrame, tracker: DataFrame) -> DataFrame:
    agents = _agents(users, active_only=True).select(
        F.col("id").alias("agent_id"), "name", "email")
    t = tracker.select("agent_id", "lead_count", "last_assigned_at")
    return (agents.join(t, "agent_id", "left")
            .select("agent_id", "name", "email",
                    F.coalesce("lead_count", F.lit(0)).cast("int").alias("load"),
                    "last_assigned_at"))


EPOCH = "1970-01-01 00:00:00"


def next_agent(users: DataFrame, tracker: DataFrame) -> DataFrame:
    loads = agent_loads(users, tracker)
    return loads.orderBy(
        F.asc("load"),
        F.asc(F.coalesce("last_assigned_at", F.to_timestamp(F.lit(EPOCH)))),
        F.asc("agent_id")).limit(1)


def tracker_drift(leads: DataFrame, users: DataFrame, tracker: DataFrame) -> DataFrame:
    ol = open_load(leads, users)
    t = tracker.select("agent_id", "lead_count", "last_assigned_at",
                       F.lit(True).alias("_has"))
    return (ol.join(t, "agent_id", "left").select(
        "agent_id",
        F.coalesce("_has", F.lit(False)).alias("has_row"),
        F.coalesce("lead_count", F.lit(0)).cast("int").alias("stored_count"),
        "open_leads",
        (F.coalesce("lead_count", F.lit(0)).cast("long") - F.col("open_leads"))
        .alias("difference"),
        F.col("last_assigned_at").alias("stored_last"),
        "latest_created_at"))


def dashboard_long(leads: DataFrame, users: DataFrame, as_of=None) -> DataFrame:
    """The manager dashboard as one long (section, item, metric, value) table."""
    summary = dashboard_summary(leads, users, as_of)
    metrics = summary.columns
    stack = "stack({n}, {pairs}) as (metric, value)".format(
        n=len(metrics), pairs=", ".join(f"'{m}', {m}" for m in metrics))
    s = summary.selectExpr("'summary' as section", "'' as item", stack)
    st = leads_by_status(leads).select(
        F.lit("status").alias("section"), F.col("status").alias("item"),
        F.lit("leads").alias("metric"), F.col("leads").cast("long").alias("value"))
    so = top_sources(leads).select(
        F.lit("source").alias("section"), F.col("source").alias("item"),
        F.lit("leads").alias("metric"), F.col("leads").cast("long").alias("value"))
    ag = agent_performance(leads, users).selectExpr(
        "'agent' as section", "agent_id as item",
        "stack(3, 'total_leads', total_leads, 'won_leads', won_leads,"
        " 'lost_leads', lost_leads) as (metric, value)")
    return s.unionByName(st).unionByName(so).unionByName(ag).select(
        "section", "item", "metric", F.col("value").cast("long"))


__all__ = ["dashboard_summary", "leads_by_status", "top_sources",
           "agent_performance", "stage_overview", "open_load", "agent_loads",
           "next_agent", "tracker_drift", "dashboard_long"]
