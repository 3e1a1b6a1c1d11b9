"""Lead commands: create, patch and delete a batch of requests.

Each job takes the stored tables and one command table (one row per unique
``seq``) and returns a :class:`LeadResult`: the outcome of every command, the
next tables, the audit events, the tracker and the rejects.  Nothing loops
over commands: the order-dependent parts are closed forms (assignment) or
keyed scans over ``seq`` (ownership of patched leads), see
:mod:`leadspark.operators.scans`.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import ids, text
from ..session import work_dir
from . import assignment, scans
from .joins import join_named
from .quality import lead_field_errors

FIELDS = ["name", "email", "phone", "source", "status", "notes", "assigned_to"]
AGENT_FIELDS = ["status", "notes"]
#: The fields that a patch's outcome and events tell.
SHOWN = ["name", "status", "assigned_to"]
EVENT_COLS = ["id", "lead_id", "user_id", "action", "details", "created_at"]


@dataclass
class LeadResult:
    outcomes: DataFrame
    leads: DataFrame | None = None
    events: DataFrame | None = None
    tracker: DataFrame | None = None
    rejects: DataFrame | None = None
    extra: dict[str, DataFrame] = field(default_factory=dict)


def actor_columns(users: DataFrame) -> DataFrame:
    return (users.select(F.col("id").alias("_aid"),
                                    F.col("role").alias("_arole"),
                                    F.col("is_active").alias("_aactive"),
                                    F.col("name").alias("_aname"),
                                    F.col("email").alias("_aemail")))


def with_actor(cmds: DataFrame, users: DataFrame) -> DataFrame:
    return cmds.join(actor_columns(users), F.col("actor_id") == F.col("_aid"), "left")


def actor_outcome(permitted: list[str] | None) -> Column:
    """unknown_user, inactive or forbidden from the joined actor; else NULL."""
    out = (F.when(F.col("_aid").isNull(), F.lit("unknown_user"))
           .when(~F.coalesce(F.col("_aactive"), F.lit(False)), F.lit("inactive")))
    if permitted is not None:
        out = out.when(~F.coalesce(F.col("_arole").isin(permitted), F.lit(False)),
                       F.lit("forbidden"))
    return out


def event(source: str, action: str, lead_id: Column, user_id: Column,
          details: Column) -> list[Column]:
    return [ids.uuid_like(source, F.col("seq"), action).alias("id"),
            lead_id.cast("string").alias("lead_id"), user_id.cast("string").alias("user_id"),
            F.lit(action).alias("action"), details.alias("details"),
            F.col("ts").alias("created_at"), F.lit(source).alias("source"),
            F.col("seq")]


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its
    lineage, so several outputs reuse it and a lost executor does not
    recompute the whole plan."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- create


def create_leads(intake: DataFrame, leads: DataFrame, users: DataFrame,
                 tracker: DataFrame, keep_seq: bool = False) -> LeadResult:
    """Validate, assign and append new leads; emit events and notifications."""
    outcome = F.coalesce(actor_outcome(schemas.PERMITTED_ROLES["lead_intake"]),
                         F.when(F.size("_errors") > 0, F.lit("invalid")),
                         F.lit("created"))
    # Numbering the requests and every output below read these rows, so they are judged once.
    c = materialize(with_actor(intake, users).withColumn("_errors", lead_field_errors("create"))
                    .select(*intake.columns, "_errors", outcome.alias("outcome")))
    created = c.where(F.col("outcome") == F.lit("created")).select(
        "seq", "ts", "actor_id",
        text.js_trim(F.col("name")).alias("name"),
        text.normalize_email(F.col("email")).alias("email"),
        "phone", "source", F.coalesce("status", F.lit("new")).alias("status"), "notes")
    assigned = assignment.assign(created, users, tracker).withColumn(
        "lead_id", ids.uuid_like("lead", F.col("seq")))
    assigned = materialize(assigned)

    new_leads = assigned.select(
        F.col("lead_id").alias("id"), "name", "email", "phone", "source", "status",
        F.col("agent_id").alias("assigned_to"), F.col("actor_id").alias("created_by"),
        "notes", F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    rejected = c.where(F.col("outcome") != F.lit("created"))
    outcomes = assigned.select(
        "seq", F.lit("created").alias("outcome"), "name", "email", "status",
        F.col("agent_id").alias("assigned_to")).unionByName(rejected.select("seq", "outcome"), allowMissingColumns=True)
    created_ev = assigned.select(*event(
        "lead_intake", schemas.LEAD_CREATED, F.col("lead_id"), F.col("actor_id"),
        F.to_json(F.struct("name", "source", "status"))))
    assigned_ev = assigned.where(F.col("agent_id").isNotNull()).select(*event(
        "lead_intake", schemas.LEAD_ASSIGNED, F.col("lead_id"), F.col("actor_id"),
        F.to_json(F.struct(F.col("agent_id").alias("agentId"),
                           F.col("agent_name").alias("agentName")))))
    outbox = assigned.where(F.col("agent_id").isNotNull()).select(
        F.lit("lead_assigned").alias("kind"), "seq",
        F.col("agent_email").alias("recipient"),
        F.concat(F.col("name"), F.lit(" is now yours to follow up")).alias("subject"),
        F.concat(F.lit("A new lead came in and you carry the lightest load: "),
                 F.col("name"), F.lit(". Open it to see the contact details.")).alias("body"),
        F.concat(F.lit("/leads/"), F.col("lead_id")).alias("link"))
    rejects = rejected.select(*intake.columns, "outcome", F.col("_errors").alias("errors"))
    return LeadResult(
        outcomes=outcomes,
        leads=leads.unionByName(new_leads),
        events=created_ev.unionByName(assigned_ev),
        tracker=assignment.bump_tracker(tracker, assigned, keep_seq=keep_seq),
        rejects=rejects,
        extra={"new_leads": assigned.select("seq", F.col("lead_id").alias("id"), "name",
                                            "status", F.col("agent_id").alias("assigned_to"),
                                            F.col("actor_id").alias("created_by"),
                                            F.col("ts").alias("created_at"),
                                            F.col("ts").alias("updated_at")),
               "assignments": assigned.select("seq", "ts", "agent_id", "load_after"),
               "outbox": outbox})


# ----------------------------------------------------------------- patch


def _kept(field_name: str) -> Column:
    """A patch field after role masking (agents keep only status and notes)."""
    val = F.col(field_name)
    if field_name == "name":
        val = text.js_trim(val)
    elif field_name == "email":
        val = text.normalize_email(val)
    if field_name in AGENT_FIELDS:
        return val
    return F.when(F.col("_arole") == F.lit("agent"), F.lit(None).cast("string")).otherwise(val)


def patch_leads(patches: DataFrame, leads: DataFrame, users: DataFrame,
                tracker: DataFrame, deleted_at: DataFrame | None = None) -> LeadResult:
    """Apply partial updates in seq order under role rules.

    ``deleted_at`` (lead_id, del_seq) makes patches that follow their lead's
    deletion ``not_found``; it is used when patches and deletes interleave.
    """
    stored = leads.select(F.col("id").alias("_lid"),
                          *[F.col(f).alias(f"_s_{f}") for f in SHOWN])
    owners = (users.select(F.col("id").alias("_oid")))
    p = with_actor(patches, users).withColumn("_errors", lead_field_errors("patch"))
    p = p.join(stored, F.col("lead_id") == F.col("_lid"), "left")
    p = p.withColumns({f"_k_{f}": _kept(f) for f in FIELDS})
    p = join_named(p, owners, "_k_assigned_to", "_oid", "seq")
    gone = F.col("_lid").isNull()
    if deleted_at is not None:
        p = p.join(deleted_at.select(F.col("lead_id").alias("_dlid"), "del_seq"),
                   F.col("lead_id") == F.col("_dlid"), "left")
        gone = gone | (F.col("del_seq") < F.col("seq"))
    pre = F.coalesce(actor_outcome(None),
                     F.when(F.size("_errors") > 0, F.lit("invalid")),
                     F.when(gone, F.lit("not_found")))
    unknown_owner = F.col("_k_assigned_to").isNotNull() & F.col("_oid").isNull()
    is_agent = F.col("_arole") == F.lit("agent")
    # The scans below move these rows several times, so only what is used later stays.
    p = p.select(*patches.columns, "_arole", "_errors", *[f"_s_{f}" for f in SHOWN], *[f"_k_{f}" for f in FIELDS],
                 pre.alias("_pre"), unknown_owner.alias("_unknown_owner"))
    # Pass 1: owners set by earlier accepted patches.  Only non-agents can set
    # an owner, and their acceptance does not depend on order.
    p = p.withColumn("_owner_set", F.when(
        F.col("_pre").isNull() & ~is_agent & ~F.col("_unknown_owner"),
        F.col("_k_assigned_to")))
    # A patch that names no lead is never accepted, so nothing is carried to it.
    p = scans.with_chunk(p, "seq", scans.chunking(patches, "seq"))
    p = scans.carry_last(p, ["lead_id"], "seq", ["_owner_set"], False, "_prev", null_keys=False)
    p = p.withColumn("_owner_before", F.coalesce("_prev_owner_set", "_s_assigned_to"))
    forbidden = is_agent & ~F.col("_owner_before").eqNullSafe(F.col("actor_id"))
    p = p.withColumn("outcome", F.coalesce(
        F.col("_pre"), F.when(forbidden, F.lit("forbidden")),
        F.when(F.col("_unknown_owner"), F.lit("unknown_owner")), F.lit("ok")))
    ok = F.col("outcome") == F.lit("ok")
    # Pass 2: carry the shown fields over accepted patches.
    p = p.withColumns({f"_ok_{f}": F.when(ok, F.col(f"_k_{f}")) for f in SHOWN})
    p = scans.carry_last(p, ["lead_id"], "seq", ["_ok_status"], False, "_prev", null_keys=False)
    p = scans.carry_last(p, ["lead_id"], "seq", ["_ok_name", "_ok_status", "_ok_assigned_to"],
                         True, "_now", null_keys=False)
    p = materialize(p)

    after = {f: F.when(ok, F.coalesce(F.col(f"_now_ok_{f}"), F.col(f"_s_{f}")))
             for f in SHOWN}
    outcomes = p.select("seq", "outcome", "lead_id", after["name"].alias("name"),
                        after["status"].alias("status"),
                        after["assigned_to"].alias("assigned_to"))
    status_before = F.coalesce(F.col("_prev_ok_status"), F.col("_s_status"))
    changes_status = ok & F.col("_k_status").isNotNull() & (F.col("_k_status") != status_before)
    changes_owner = (ok & F.col("_k_assigned_to").isNotNull()
                     & ~F.col("_k_assigned_to").eqNullSafe(F.col("_owner_before")))
    changes = p.where(changes_status).select(
        "seq", F.lit("status").alias("kind"), "lead_id",
        status_before.alias("from_value"), F.col("_k_status").alias("to_value")
    ).unionByName(p.where(changes_owner).select(
        "seq", F.lit("owner").alias("kind"), "lead_id",
        F.col("_owner_before").alias("from_value"),
        F.col("_k_assigned_to").alias("to_value")))

    kept_struct = F.struct(*[F.col(f"_k_{f}").alias(f) for f in FIELDS])
    updated_ev = p.where(ok).select(*event(
        "lead_patches", schemas.LEAD_UPDATED, F.col("lead_id"), F.col("actor_id"),
        F.to_json(kept_struct)))
    status_ev = p.where(changes_status).select(*event(
        "lead_patches", schemas.STATUS_CHANGED, F.col("lead_id"), F.col("actor_id"),
        F.to_json(F.struct(status_before.alias("from"), F.col("_k_status").alias("to")))))
    owner_ev = p.where(changes_owner).select(*event(
        "lead_patches", schemas.LEAD_ASSIGNED, F.col("lead_id"), F.col("actor_id"),
        F.to_json(F.struct(F.col("_owner_before").alias("from"),
                           F.col("_k_assigned_to").alias("to")),
                  {"ignoreNullFields": "false"})))

    final = (p.where(ok).groupBy(F.col("lead_id").alias("_uid"))
             .agg(*[F.max_by(f"_k_{f}", F.when(F.col(f"_k_{f}").isNotNull(), F.col("seq")))
                    .alias(f"_u_{f}") for f in FIELDS],
                  F.max_by("ts", "seq").alias("_u_ts")))
    new_leads = (leads.join(final, F.col("id") == F.col("_uid"), "left")
                 .select("id", *[F.coalesce(F.col(f"_u_{f}"), F.col(f)).alias(f)
                                  for f in ("name", "email", "phone", "source", "status")],
                         F.coalesce("_u_assigned_to", "assigned_to").alias("assigned_to"),
                         "created_by", F.coalesce("_u_notes", "notes").alias("notes"),
                         "created_at", F.coalesce("_u_ts", "updated_at").alias("updated_at")))
    decrements = p.where(changes_owner & F.col("_owner_before").isNotNull()).select(
        F.col("_owner_before").alias("agent_id"), "seq")
    rejects = p.where(~ok).select(*patches.columns, "outcome",
                                  F.col("_errors").alias("errors"))
    touched = p.where(ok).groupBy("lead_id").agg(F.max_by("ts", "seq").alias("updated_at"))
    return LeadResult(
        outcomes=outcomes, leads=new_leads,
        events=union_all([updated_ev, status_ev, owner_ev]),
        tracker=assignment.lower_loads(tracker, decrements), rejects=rejects,
        extra={"changes": changes, "decrements": decrements, "touched": touched})


# ---------------------------------------------------------------- delete


def delete_leads(deletes: DataFrame, leads: DataFrame, users: DataFrame,
                 logs: DataFrame, tracker: DataFrame) -> LeadResult:
    """Delete leads with their history; the first valid delete of a lead wins."""
    stored = leads.select(F.col("id").alias("_lid"), F.col("name").alias("_lname"),
                          F.col("assigned_to").alias("_lowner"))
    d = (with_actor(deletes, users)
         .join(stored, F.col("lead_id") == F.col("_lid"), "left"))
    pre = F.coalesce(actor_outcome(schemas.PERMITTED_ROLES["lead_deletes"]),
                     F.when(F.col("_lid").isNull(), F.lit("not_found")))
    d = d.withColumn("_pre", pre)
    first = (d.where(F.col("_pre").isNull()).groupBy(F.col("lead_id").alias("_flid"))
             .agg(F.min("seq").alias("_first")))
    d = d.join(first, F.col("lead_id") == F.col("_flid"), "left")
    d = d.withColumn("outcome", F.coalesce(
        F.col("_pre"), F.when(F.col("seq") != F.col("_first"), F.lit("not_found")),
        F.lit("deleted")))
    d = materialize(d)
    done = F.col("outcome") == F.lit("deleted")
    outcomes = d.select("seq", "outcome", "lead_id",
                        F.when(done, F.col("_lname")).alias("name"),
                        F.when(done, F.col("_lowner")).alias("owner"))
    gone = d.where(done).select(F.col("lead_id").alias("_gid"))
    ev = d.where(done).select(*event(
        "lead_deletes", schemas.LEAD_DELETED, F.lit(None), F.col("actor_id"),
        F.to_json(F.struct(F.col("lead_id").alias("leadId"),
                           F.col("_lname").alias("leadName")))))
    decrements = d.where(done & F.col("_lowner").isNotNull()).select(
        F.col("_lowner").alias("agent_id"), "seq")
    return LeadResult(
        outcomes=outcomes,
        leads=leads.join(gone, F.col("id") == F.col("_gid"), "left_anti"),
        events=ev,
        tracker=assignment.lower_loads(tracker, decrements),
        rejects=d.where(~done).select(*deletes.columns, "outcome"),
        # Events that name no lead all stay; joined, they would meet in one task.
        extra={"remaining_logs": logs.where(F.col("lead_id").isNotNull())
               .join(gone, F.col("lead_id") == F.col("_gid"), "left_anti")
               .unionByName(logs.where(F.col("lead_id").isNull())),
               "decrements": decrements,
               "deleted_at": d.where(done).select("lead_id", F.col("seq").alias("del_seq"))})

