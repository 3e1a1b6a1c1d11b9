"""Ready-to-run jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds one snapshot of the stored tables and command logs as
``<table>.parquet``.  Parameters that a caller would normally pass (a viewer,
a search term, a page) are given defaults here; where a parameter names
rows (a viewer, a list of keys), it is derived from the tables with Spark so
that the job's work grows with the data.  Jobs that write outputs write them
under a fresh folder inside the session's working folder (see
:mod:`leadspark.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity, duplicates, history, quality, quota, reports, search, trends
from ..sources import tables as src

DEFAULT_TERM = "an"


def _t(spark: SparkSession, folder: str) -> src.Tables:
    return src.Tables(spark, folder)


def first_active(spark: SparkSession, folder: str, role: str) -> str:
    """Smallest id among active users of ``role`` (a deterministic viewer)."""
    row = (_t(spark, folder).users
           .where((F.col("role") == F.lit(role)) & F.col("is_active"))
           .agg(F.min("id").alias("id")).first())
    return row["id"] if row and row["id"] else ""


def scan_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored lead with exactly the declared columns and types."""
    return src.scan_table(spark, folder, "leads")


def dashboard_summary(spark, folder):
    t = _t(spark, folder)
    return reports.dashboard_summary(t.leads, t.users)


def leads_by_status(spark, folder):
    return reports.leads_by_status(_t(spark, folder).leads).select(
        "status", F.col("leads").cast("long"), "position")


def top_sources(spark, folder):
    return reports.top_sources(_t(spark, folder).leads).select(
        "source", F.col("leads").cast("long"), "position")


def agent_performance(spark, folder):
    t = _t(spark, folder)
    return reports.agent_performance(t.leads, t.users)


def stage_overview(spark, folder):
    return reports.stage_overview(_t(spark, folder).leads)


def open_load(spark, folder):
    t = _t(spark, folder)
    return reports.open_load(t.leads, t.users)


def agent_loads(spark, folder):
    t = _t(spark, folder)
    return reports.agent_loads(t.users, t.tracker)


def next_agent(spark, folder):
    t = _t(spark, folder)
    return reports.next_agent(t.users, t.tracker)


def tracker_drift(spark, folder):
    t = _t(spark, folder)
    return reports.tracker_drift(t.leads, t.users, t.tracker)


def scope_leads(spark, folder):
    """Leads visible to the first active agent."""
    t = _t(spark, folder)
    viewer = first_active(spark, folder, "agent")
    return search.scope_leads(t.leads, t.users, viewer).select(
        "id", "assigned_to", "status")


def search_leads(spark, folder):
    return search.search_leads(_t(spark, folder).leads, DEFAULT_TERM).select("id", "name")


def filter_leads(spark, folder):
    """The first active manager's open-pipeline view: term and status."""
    t = _t(spark, folder)
    viewer = first_active(spark, folder, "manager")
    return search.filter_leads(t.leads, t.users, viewer, term=DEFAULT_TERM,
                               status="new").select("id", "status", "source")


def list_leads(spark, folder):
    t = _t(spark, folder)
    viewer = first_active(spark, folder, "admin")
    return search.list_leads(t.leads, t.users, viewer, sort_by="name",
                             sort_order="ASC", page=2, limit=25)


def page_info(spark, folder):
    t = _t(spark, folder)
    viewer = first_active(spark, folder, "admin")
    return search.page_info(t.leads, t.users, viewer, page=2, limit=25)


def recent_leads(spark, folder):
    t = _t(spark, folder)
    viewer = first_active(spark, folder, "agent")
    return search.recent_leads(t.leads, t.users, viewer)


def enrich_leads(spark, folder):
    t = _t(spark, folder)
    return search.enrich_leads(t.leads, t.users)


def lookup_leads(spark, folder):
    """Every (actor, lead) pair of the audit log, as lead look-ups."""
    t = _t(spark, folder)
    pairs = (t.activity_logs.where(F.col("user_id").isNotNull()
                                   & F.col("lead_id").isNotNull())
             .select(F.col("user_id").alias("viewer_id"), "lead_id"))
    return search.lookup_leads(t.leads, t.users, pairs)


def lookup_users(spark, folder):
    """Look-ups by every user id, every user email and every session actor."""
    t = _t(spark, folder)
    keys = (t.users.select(F.col("id").alias("lookup_key"))
            .unionByName(t.users.select(F.col("email").alias("lookup_key")))
            .unionByName(t.session_events.select(F.col("actor_id").alias("lookup_key")))
            .where(F.col("lookup_key").isNotNull()))
    return search.lookup_users(t.users, keys)


def search_users(spark, folder):
    return search.search_users(_t(spark, folder).users, role="agent", term="ar")


def list_users(spark, folder):
    return search.list_users(_t(spark, folder).users, page=1, limit=20)


def enrich_activity(spark, folder):
    t = _t(spark, folder)
    return activity.enrich_activity(t.activity_logs, t.users, t.leads)


def activity_feed(spark, folder):
    t = _t(spark, folder)
    return activity.activity_feed(t.activity_logs, t.users, t.leads, page=2, limit=20)


def lead_timelines(spark, folder):
    return activity.lead_timelines(_t(spark, folder).activity_logs, 20)


def parse_details(spark, folder):
    return activity.parse_details(_t(spark, folder).activity_logs)


def activity_report(spark, folder):
    t = _t(spark, folder)
    return activity.activity_report(t.activity_logs, t.users)


def lead_report(spark, folder):
    t = _t(spark, folder)
    return activity.lead_report(t.leads, t.users)


def user_report(spark, folder):
    return activity.user_report(_t(spark, folder).users)


def validate_leads(spark, folder):
    t = _t(spark, folder)
    return quality.validate_leads(t.lead_intake, t.lead_patches)


def validate_users(spark, folder):
    t = _t(spark, folder)
    return quality.validate_users(t.user_intake, t.user_patches)


def normalize_contacts(spark, folder):
    return quality.normalize_contacts(_t(spark, folder).leads)


def check_contact_formats(spark, folder):
    return quality.check_contact_formats(_t(spark, folder).leads)


def _stored(spark, folder) -> dict[str, DataFrame]:
    from .. import schemas
    return {n: src.read_table(spark, folder, n) for n in schemas.STORED}


def check_constraints(spark, folder):
    return quality.check_constraints(_stored(spark, folder))


def find_orphans(spark, folder):
    return quality.find_orphans(_stored(spark, folder))


def duplicate_leads(spark, folder):
    return duplicates.duplicate_leads(_t(spark, folder).leads)


def status_history(spark, folder):
    t = _t(spark, folder)
    return history.status_history(t.leads, t.activity_logs)


def conversion_report(spark, folder):
    t = _t(spark, folder)
    return history.conversion_report(t.leads, t.activity_logs)


def stale_leads(spark, folder):
    t = _t(spark, folder)
    return history.stale_leads(t.leads, t.activity_logs, t.users)


def audit_drift(spark, folder):
    t = _t(spark, folder)
    return history.audit_drift(t.leads, t.activity_logs)


def agent_activity_summary(spark, folder):
    t = _t(spark, folder)
    return history.agent_activity_summary(t.activity_logs, t.users)


def page_headers(spark, folder):
    t = _t(spark, folder)
    return history.page_headers(t.users, t.activity_logs)


def quota_offenders(spark, folder):
    requests = _t(spark, folder).requests
    return history.quota_offenders(requests, quota.request_quota(requests))


def endpoint_traffic(spark, folder):
    requests = _t(spark, folder).requests
    return trends.endpoint_traffic(requests, quota.request_quota(requests))


def pipeline_trend(spark, folder):
    return trends.pipeline_trend(status_history(spark, folder))


def response_times(spark, folder):
    t = _t(spark, folder)
    return trends.response_times(t.activity_logs, t.users)
