"""``(spark, folder)`` entry points of the command, tracker and session jobs.

Jobs whose contract includes writing a table write it under a fresh folder
inside the session's working folder and return the written result read
back.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ..operators import (access, assignment, detail, handover, leads, quota, reports, sessions,
                         users)
from ..plans import batch, ingest, nightly
from ..session import run_dir
from ..sources import archive
from ..sources import tables as src
from ..streaming import jobs as stream_jobs
from .queries import first_active


def _t(spark, folder) -> src.Tables:
    return src.Tables(spark, folder)


def _created(spark, folder):
    t = _t(spark, folder)
    return leads.create_leads(t.lead_intake, t.leads, t.users, t.tracker)


def assign_leads(spark, folder):
    """Least-loaded agent for every lead the intake log creates."""
    r = _created(spark, folder)
    created = r.outcomes.where(F.col("outcome") == F.lit("created")).select("seq")
    return created.join(r.extra["assignments"], "seq", "left").select(
        "seq", "agent_id", "load_after")


def create_leads(spark, folder):
    r = _created(spark, folder)
    out = run_dir(spark, "create_leads")
    batch.write(r.leads, out, "leads")
    batch.write(r.events, out, "events")
    batch.write(r.extra["outbox"], out, "notification_outbox")
    batch.write(r.tracker, out, "agent_assignment_tracker")
    batch.write(r.rejects, out, "rejects")
    return batch.write(r.outcomes, out, "outcomes")


def append_rows(spark, folder):
    r = _created(spark, folder)
    out = run_dir(spark, "append_rows")
    batch.write(r.leads, out, "leads")
    return r.extra["new_leads"]


def bump_tracker(spark, folder):
    r = _created(spark, folder)
    return batch.write(r.tracker, run_dir(spark, "bump_tracker"), "agent_assignment_tracker")


def _patched(spark, folder):
    t = _t(spark, folder)
    return leads.patch_leads(t.lead_patches, t.leads, t.users, t.tracker)


def patch_leads(spark, folder):
    r = _patched(spark, folder)
    out = run_dir(spark, "patch_leads")
    batch.write(r.leads, out, "leads")
    batch.write(r.events, out, "events")
    batch.write(r.tracker, out, "agent_assignment_tracker")
    batch.write(r.rejects, out, "rejects")
    return batch.write(r.outcomes, out, "outcomes")


def detect_changes(spark, folder):
    return _patched(spark, folder).extra["changes"]


def delete_leads(spark, folder):
    t = _t(spark, folder)
    r = leads.delete_leads(t.lead_deletes, t.leads, t.users, t.activity_logs, t.tracker)
    out = run_dir(spark, "delete_leads")
    batch.write(r.leads, out, "leads")
    batch.write(r.extra["remaining_logs"].unionByName(
        r.events.select(*batch.EVENT_COLS)), out, "activity_logs")
    batch.write(r.tracker, out, "agent_assignment_tracker")
    batch.write(r.rejects, out, "rejects")
    return batch.write(r.outcomes, out, "outcomes")


def running_load(spark, folder):
    """Load changes of the three lead phases of one command batch."""
    t = _t(spark, folder)
    cr = leads.create_leads(t.lead_intake, t.leads, t.users, t.tracker)
    tmp = run_dir(spark, "running_load")
    leads2 = batch.write(cr.leads, tmp, "leads_created")
    tracker2 = batch.write(cr.tracker, tmp, "tracker_created")
    pr = leads.patch_leads(t.lead_patches, leads2, t.users, tracker2)
    leads3 = batch.write(pr.leads, tmp, "leads_patched")
    dr = leads.delete_leads(t.lead_deletes, leads3, t.users, t.activity_logs, pr.tracker)
    return assignment.running_load(
        t.tracker, cr.extra["assignments"].select("seq", "agent_id"),
        pr.extra["decrements"], dr.extra["decrements"])


def touch_updated_at(spark, folder):
    t = _t(spark, folder)
    pr = leads.patch_leads(t.lead_patches, t.leads, t.users, t.tracker)
    ur = users.user_phase(t.users, None, t.user_patches)
    lead_rows = pr.leads.select(F.lit("lead").alias("entity"), "id", "updated_at")
    user_rows = ur.users.select(F.lit("user").alias("entity"), "id", "updated_at")
    return lead_rows.unionByName(user_rows)


def register_users(spark, folder):
    t = _t(spark, folder)
    r = users.user_phase(t.users, t.user_intake, None)
    out = run_dir(spark, "register_users")
    batch.write(r.users, out, "users")
    batch.write(r.events, out, "events")
    batch.write(r.outbox, out, "notification_outbox")
    batch.write(r.rejects["user_intake"], out, "rejects")
    return users.register_outcomes(r)


def patch_users(spark, folder):
    t = _t(spark, folder)
    r = users.user_phase(t.users, None, t.user_patches)
    out = run_dir(spark, "patch_users")
    batch.write(r.users, out, "users")
    batch.write(r.rejects["user_patches"], out, "rejects")
    return users.patch_outcomes(r)


def delete_users(spark, folder):
    """Delete every inactive user and every user named by an edit request."""
    t = _t(spark, folder)
    wanted = (t.users.where(~F.col("is_active")).select(F.col("id").alias("user_id"))
              .unionByName(t.user_patches.select("user_id")))
    r = users.delete_users(wanted, t.users, t.leads, t.activity_logs, t.refresh_tokens,
                           t.tracker)
    out = run_dir(spark, "delete_users")
    for name in ("users", "leads", "activity_logs", "refresh_tokens",
                 "agent_assignment_tracker"):
        batch.write(r[name], out, name)
    return r["outcomes"]


def apply_sessions(spark, folder):
    t = _t(spark, folder)
    r = sessions.apply_sessions(t.session_events, t.refresh_tokens, t.users)
    out = run_dir(spark, "apply_sessions")
    batch.write(r["refresh_tokens"], out, "refresh_tokens")
    batch.write(r["events"], out, "events")
    batch.write(r["rejects"], out, "rejects")
    return r["sessions"]


def valid_sessions(spark, folder):
    t = _t(spark, folder)
    presented = (t.refresh_tokens.select("token")
                 .unionByName(t.session_events.select("token")))
    return sessions.valid_sessions(t.refresh_tokens, t.users, presented)


def request_quota(spark, folder):
    return quota.request_quota(_t(spark, folder).requests)


def resync_tracker(spark, folder):
    t = _t(spark, folder)
    return batch.write(assignment.resync_tracker(t.tracker, t.leads, t.users),
                       run_dir(spark, "resync_tracker"), "agent_assignment_tracker")


def insert_if_absent(spark, folder):
    t = _t(spark, folder)
    return batch.write(assignment.insert_if_absent(t.tracker, t.leads, t.users),
                       run_dir(spark, "insert_if_absent"), "agent_assignment_tracker")


def dashboard_snapshot(spark, folder):
    t = _t(spark, folder)
    return batch.write(reports.dashboard_long(t.leads, t.users),
                       run_dir(spark, "dashboard_snapshot"), "dashboard")


def hand_over_leads(spark, folder):
    t = _t(spark, folder)
    r = handover.hand_over_leads(t.leads, t.users, t.tracker)
    out = run_dir(spark, "hand_over_leads")
    batch.write(r.leads, out, "leads")
    batch.write(r.tracker, out, "agent_assignment_tracker")
    batch.write(t.activity_logs.unionByName(r.events.select(*t.activity_logs.columns)), out, "activity_logs")
    return r.moves


def nightly_close(spark, folder):
    return nightly.nightly_close(spark, folder, run_dir(spark, "nightly_close"))


def archive_activity(spark, folder):
    logs = _t(spark, folder).activity_logs
    return archive.archive_activity(logs, os.path.join(run_dir(spark, "archive"),
                                                       "activity_logs"))


def apply_command_batch(spark, folder):
    return batch.apply_command_batch(spark, folder, run_dir(spark, "batch")).outcomes


def audit_events(spark, folder):
    return batch.apply_command_batch(spark, folder, run_dir(spark, "batch")).events


def notification_outbox(spark, folder):
    return batch.apply_command_batch(spark, folder, run_dir(spark, "batch")).outbox


def ingest_snapshot(spark, folder):
    return ingest.ingest_snapshot(spark, folder, run_dir(spark, "ingest"))


def lead_detail_view(spark, folder):
    """Detail page of the lead with the most events, for the first admin."""
    t = _t(spark, folder)
    top = (t.activity_logs.where(F.col("lead_id").isNotNull()).groupBy("lead_id")
           .agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("lead_id")).limit(1).first())
    lead_id = top["lead_id"] if top else ""
    viewer = first_active(spark, folder, "admin")
    return detail.lead_detail_view(t.leads, t.users, t.activity_logs, viewer, lead_id)


def authorize_commands(spark, folder):
    t = _t(spark, folder)
    logs = {name: getattr(t, name) for name in ("lead_intake", "lead_patches",
                                                 "lead_deletes", "user_intake",
                                                 "user_patches", "session_events")}
    return access.authorize_commands(t.users, logs)


def stream_intake(spark, folder):
    return stream_jobs.stream_intake(spark, folder, run_dir(spark, "stream_intake"))


def stream_changes(spark, folder):
    return stream_jobs.stream_changes(spark, folder, run_dir(spark, "stream_changes"))


def stream_sessions(spark, folder):
    return stream_jobs.stream_sessions(spark, folder, run_dir(spark, "stream_sessions"))


def stream_request_quota(spark, folder):
    return stream_jobs.stream_request_quota(spark, folder,
                                            run_dir(spark, "stream_request_quota"))
