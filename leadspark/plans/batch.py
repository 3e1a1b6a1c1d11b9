"""Apply every command log to a snapshot as one batch, in fixed phases.

Phases, each in ``seq`` order and each seeing the effects of the earlier
ones: user registrations and edits (merged by seq), lead creation, lead
patches, lead deletions, then logins and logouts.  Each phase's tables are
written to the output folder and read back before the next phase, so a lost
executor recomputes at most one phase and the plans stay short.

Output folder layout: ``users``, ``leads``, ``activity_logs``,
``agent_assignment_tracker``, ``refresh_tokens`` (the next snapshot, as
``<name>.parquet``), ``notification_outbox``, ``audit_events``,
``outcomes`` and ``rejects/<command table>``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import leads as lead_ops
from ..operators import sessions as session_ops
from ..operators import users as user_ops
from ..sources import tables as src

OUTCOME_COLS = ["source", "seq", "outcome"]
EVENT_COLS = ["id", "lead_id", "user_id", "action", "details", "created_at"]


def write(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as ``<folder>/<name>.parquet`` (replacing it) and read it
    back, which materializes the result and cuts its lineage."""
    path = os.path.join(folder, f"{name}.parquet")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class BatchResult:
    outcomes: DataFrame
    events: DataFrame
    outbox: DataFrame
    folder: str
    phases: dict


def _tag(df: DataFrame, source: str) -> DataFrame:
    return df.select(F.lit(source).alias("source"), "seq", "outcome")


def apply_command_batch(spark: SparkSession, input_folder: str,
                        output_folder: str, stored_folder: str | None = None) -> BatchResult:
    """Apply the command logs of ``input_folder`` to its stored tables, or to
    those of ``stored_folder``; the next tables go to ``output_folder``."""
    t = src.Tables(spark, input_folder, stored_folder)
    tmp = os.path.join(output_folder, "_phases")

    # Phase 1: users.
    ur = user_ops.user_phase(t.users, t.user_intake, t.user_patches)
    users1 = write(ur.users, output_folder, "users")
    user_events = ur.events

    # Phase 2: lead creation, assigned with the users of phase 1.
    cr = lead_ops.create_leads(t.lead_intake, t.leads, users1, t.tracker)
    create_events = cr.events
    tracker2 = write(cr.tracker, tmp, "tracker_created")
    create_out = write(cr.outcomes, tmp, "create_outcomes")
    outbox_leads = cr.extra["outbox"]

    # Phase 3: patches.
    pr = lead_ops.patch_leads(t.lead_patches, cr.leads, users1, tracker2)
    patch_events = pr.events
    tracker3 = write(pr.tracker, tmp, "tracker_patched")
    patch_out = write(pr.outcomes, tmp, "patch_outcomes")

    # Phase 4: deletions remove the lead's whole history, including events
    # written by the earlier phases of this batch.
    logs_so_far = (t.activity_logs.select(*EVENT_COLS)
                   .unionByName(user_events.select(*EVENT_COLS))
                   .unionByName(create_events.select(*EVENT_COLS))
                   .unionByName(patch_events.select(*EVENT_COLS)))
    dr = lead_ops.delete_leads(t.lead_deletes, pr.leads, users1, logs_so_far, tracker3)
    delete_out = write(dr.outcomes, tmp, "delete_outcomes")
    delete_events = dr.events
    write(dr.leads, output_folder, "leads")
    write(dr.tracker.select("agent_id", "lead_count", "last_assigned_at"),
          output_folder, "agent_assignment_tracker")

    # Phase 5: sessions.
    sr = session_ops.apply_sessions(t.session_events, t.refresh_tokens, users1)
    session_events = write(sr["events"], tmp, "session_events")
    write(sr["refresh_tokens"], output_folder, "refresh_tokens")

    write(dr.extra["remaining_logs"].select(*EVENT_COLS)
          .unionByName(delete_events.select(*EVENT_COLS))
          .unionByName(session_events.select(*EVENT_COLS)), output_folder, "activity_logs")

    events = write(user_events.unionByName(create_events).unionByName(patch_events)
                   .unionByName(delete_events).unionByName(session_events)
                   .select("source", "seq", "action", "lead_id", "user_id", "details",
                           "created_at"), output_folder, "audit_events")
    outbox = write(outbox_leads.unionByName(ur.outbox), output_folder, "notification_outbox")

    rejects = {"user_intake": ur.rejects["user_intake"],
               "user_patches": ur.rejects["user_patches"],
               "lead_intake": cr.rejects, "lead_patches": pr.rejects,
               "lead_deletes": dr.rejects, "session_events": sr["rejects"]}
    for name, df in rejects.items():
        write(df, os.path.join(output_folder, "rejects"), name)

    user_out = ur.outcomes.select(
        F.when(F.col("kind") == F.lit("register"), F.lit("user_intake"))
        .otherwise(F.lit("user_patches")).alias("source"), "seq", "outcome")
    outcomes = write(
        user_out.unionByName(_tag(create_out, "lead_intake"))
        .unionByName(_tag(patch_out, "lead_patches"))
        .unionByName(_tag(delete_out, "lead_deletes"))
        .unionByName(_tag(sr["outcomes"], "session_events")), output_folder, "outcomes")
    return BatchResult(outcomes=outcomes, events=events, outbox=outbox,
                       folder=output_folder,
                       phases={"create": create_out, "patch": patch_out,
                               "delete": delete_out})


def read_snapshot(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return src.read_table(spark, folder, name) if name in schemas.STORED else \
        spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
