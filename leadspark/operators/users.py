"""User commands: registrations, admin edits and deletions.

Registrations and edits run as one phase in ``seq`` order, and a command's
outcome depends on earlier ones: an edit can change the acting admin's role
or activation, and an e-mail is taken only while some user holds it.  The
outcomes are computed as a fixpoint instead of a loop over commands: each
pass derives every command's view (actor state, e-mail holders) from the
commands the previous pass accepted, with as-of joins on ``seq``.  A command
depends only on commands with a lower seq, so after ``k`` passes the first
``k`` commands are final, and a pass that changes nothing has reached the
sequential result.  In practice two or three passes suffice.  Each pass is
checkpointed to cut the lineage.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import ids, text
from ..session import work_dir
from .leads import actor_outcome, event
from .quality import user_field_errors

_CMD_COLS = ["seq", "ts", "actor_id", "kind", "target", "name", "email", "role",
             "is_active", "_errors"]


@dataclass
class UserResult:
    outcomes: DataFrame
    users: DataFrame
    events: DataFrame
    outbox: DataFrame
    rejects: dict[str, DataFrame] = field(default_factory=dict)
    touched: DataFrame | None = None


def _commands(intake: DataFrame | None, patches: DataFrame | None,
              spark) -> DataFrame:
    parts = []
    if intake is not None:
        parts.append(intake.select(
            "seq", "ts", "actor_id", F.lit("register").alias("kind"),
            ids.uuid_like("user", F.col("seq")).alias("target"),
            "name", "email", "role", F.lit(None).cast("boolean").alias("is_active"),
            user_field_errors("create").alias("_errors")))
    if patches is not None:
        parts.append(patches.select(
            "seq", "ts", "actor_id", F.lit("patch").alias("kind"),
            F.col("user_id").alias("target"), "name", "email", "role", "is_active",
            user_field_errors("patch").alias("_errors")))
    if not parts:
        raise ValueError("no user commands given")
    cmds = parts[0]
    for p in parts[1:]:
        cmds = cmds.unionByName(p)
    return cmds.withColumn("_name", text.js_trim(F.col("name"))).withColumn(
        "_email", text.normalize_email(F.col("email")))


def _static_outcome(cmds: DataFrame, users: DataFrame) -> DataFrame:
    """Order-independent checks (invalid, empty, not_found) and the target's
    existence."""
    known = (users.select(F.col("id").alias("_tid")))
    c = cmds.join(known, F.col("target") == F.col("_tid"), "left")
    empty = (F.col("kind") == F.lit("patch")) & F.col("name").isNull() & \
        F.col("email").isNull() & F.col("role").isNull() & F.col("is_active").isNull()
    missing = (F.col("kind") == F.lit("patch")) & F.col("_tid").isNull()
    return c.withColumn("_static", F.coalesce(
        F.when(F.size("_errors") > 0, F.lit("invalid")),
        F.when(empty, F.lit("empty")),
        F.when(missing, F.lit("not_found")))).drop("_tid")


def _actor_view(cmds: DataFrame, users: DataFrame, accepted: DataFrame) -> DataFrame:
    """Each command's actor as of just before it: stored, then overwritten by
    accepted edits of that actor with a lower seq."""
    stored = (users.select(F.col("id").alias("_aid"),
                                      F.col("role").alias("_srole"),
                                      F.col("is_active").alias("_sactive")))
    edits = accepted.where(F.col("kind") == F.lit("patch")).select(
        F.col("target").alias("_eid"), F.col("seq").alias("_eseq"),
        F.col("role").alias("_erole"), F.col("is_active").alias("_eactive"))
    asof = (cmds.select("seq", "actor_id")
            .join(edits, (F.col("actor_id") == F.col("_eid")) & (F.col("_eseq") < F.col("seq")))
            .groupBy("seq")
            .agg(F.max_by("_erole", F.when(F.col("_erole").isNotNull(), F.col("_eseq")))
                 .alias("_nrole"),
                 F.max_by("_eactive", F.when(F.col("_eactive").isNotNull(), F.col("_eseq")))
                 .alias("_nactive")))
    return (cmds.join(stored, F.col("actor_id") == F.col("_aid"), "left")
            .join(asof, "seq", "left")
            .withColumn("_arole", F.coalesce("_nrole", "_srole"))
            .withColumn("_aactive", F.coalesce("_nactive", "_sactive"))
            .drop("_nrole", "_nactive", "_srole", "_sactive"))


def _email_holdings(users: DataFrame, accepted: DataFrame) -> DataFrame:
    """(holder, email, from_seq, to_seq): who holds which address when."""
    stored = users.select(F.col("id").alias("holder"), F.col("email").alias("_h_email"),
                          F.lit(None).cast("long").alias("from_seq"))
    changes = accepted.where(F.col("email").isNotNull()).select(
        F.col("target").alias("holder"), F.col("_email").alias("_h_email"),
        F.col("seq").alias("from_seq"))
    allh = stored.unionByName(changes)
    w = Window.partitionBy("holder").orderBy(F.col("from_seq").asc_nulls_first())
    return allh.withColumn("to_seq", F.lead("from_seq").over(w))


def _taken(cmds: DataFrame, holdings: DataFrame) -> DataFrame:
    """Commands whose new address is held by another user at that point."""
    h = holdings.select("holder", "_h_email", "from_seq", "to_seq")
    cond = ((F.col("_email") == F.col("_h_email"))
            & (F.col("holder") != F.col("target"))
            & (F.col("from_seq").isNull() | (F.col("from_seq") < F.col("seq")))
            & (F.col("to_seq").isNull() | (F.col("to_seq") > F.col("seq"))))
    return (cmds.where(F.col("_email").isNotNull()).join(h, cond, "left_semi")
            .select(F.col("seq").alias("_taken_seq")))


def _decide(static: DataFrame, users: DataFrame, accepted: DataFrame) -> DataFrame:
    c = _actor_view(static, users, accepted)
    taken = _taken(c, _email_holdings(users, accepted))
    c = c.join(taken, F.col("seq") == F.col("_taken_seq"), "left")
    return c.withColumn("outcome", F.coalesce(
        actor_outcome(["admin"]), F.col("_static"),
        F.when(F.col("_taken_seq").isNotNull(), F.lit("taken")),
        F.when(F.col("kind") == F.lit("register"), F.lit("created")).otherwise(F.lit("ok"))
    )).drop("_taken_seq")


def _accepted(decided: DataFrame) -> DataFrame:
    return decided.where(F.col("outcome").isin("ok", "created")).select(*_CMD_COLS, "_email",
                                                                         "_name")


def user_phase(users: DataFrame, intake: DataFrame | None = None,
               patches: DataFrame | None = None) -> UserResult:
    spark = users.sparkSession
    work_dir(spark)
    static = _static_outcome(_commands(intake, patches, spark), users).checkpoint()
    accepted = static.limit(0).select(*_CMD_COLS, "_email", "_name")
    while True:
        decided = _decide(static, users, accepted).checkpoint()
        nxt = _accepted(decided).checkpoint()
        diff = (nxt.select("seq").exceptAll(accepted.select("seq")).count()
                + accepted.select("seq").exceptAll(nxt.select("seq")).count())
        accepted = nxt
        if diff == 0:
            break
    return _assemble(users, decided, accepted)


def _after_each_patch(users: DataFrame, patches: DataFrame) -> DataFrame:
    """The target's fields right after each accepted patch: the latest value
    set up to and including it, else the stored one."""
    upto = Window.partitionBy("target").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    latest = {"name": F.when(F.col("name").isNotNull(), F.col("_name")),
              "email": F.when(F.col("email").isNotNull(), F.col("_email")),
              "role": F.col("role"), "active": F.col("is_active")}
    stored = users.select(F.col("id").alias("target"), F.col("name").alias("_s_name"),
                          F.col("email").alias("_s_email"), F.col("role").alias("_s_role"),
                          F.col("is_active").alias("_s_active"))
    carried = patches.select("seq", "target", *[
        F.last(value, ignorenulls=True).over(upto).alias(f"_p_{name}") for name, value in latest.items()])
    return carried.join(stored, "target").select("seq", *[
        F.coalesce(f"_p_{name}", f"_s_{name}").alias(f"_a_{name}") for name in latest])


def _assemble(users: DataFrame, decided: DataFrame, accepted: DataFrame) -> UserResult:
    ok_patch = accepted.where(F.col("kind") == F.lit("patch"))
    final = ok_patch.groupBy(F.col("target").alias("_uid")).agg(
        F.max_by("_name", F.when(F.col("name").isNotNull(), F.col("seq"))).alias("_u_name"),
        F.max_by("_email", F.when(F.col("email").isNotNull(), F.col("seq"))).alias("_u_email"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("_u_role"),
        F.max_by("is_active", F.when(F.col("is_active").isNotNull(), F.col("seq")))
        .alias("_u_active"),
        F.max_by("ts", "seq").alias("_u_ts"))
    updated = (users.join(final, F.col("id") == F.col("_uid"), "left").select(
        "id", F.coalesce("_u_name", "name").alias("name"),
        F.coalesce("_u_email", "email").alias("email"),
        F.coalesce("_u_role", "role").alias("role"),
        F.coalesce("_u_active", "is_active").alias("is_active"),
        "created_at", F.coalesce("_u_ts", "updated_at").alias("updated_at")))
    reg = accepted.where(F.col("kind") == F.lit("register"))
    new_users = reg.select(F.col("target").alias("id"), F.col("_name").alias("name"),
                           F.col("_email").alias("email"), "role",
                           F.lit(True).alias("is_active"), F.col("ts").alias("created_at"),
                           F.col("ts").alias("updated_at"))
    events = reg.select(*event(
        "user_intake", schemas.USER_REGISTERED, F.lit(None), F.col("target"),
        F.to_json(F.struct(F.col("_name").alias("name"), F.col("_email").alias("email"),
                           "role"))))
    outbox = reg.select(
        F.lit("welcome").alias("kind"), "seq", F.col("_email").alias("recipient"),
        F.lit("Welcome to the sales team").alias("subject"),
        F.concat(F.lit("Hello "), F.col("_name"), F.lit(", your account has been created"
                                                        " with the role "),
                 F.col("role"), F.lit(".")).alias("body"),
        F.lit(None).cast("string").alias("link"))
    good = F.col("outcome").isin("ok", "created")
    after = decided.join(_after_each_patch(users, ok_patch), "seq", "left")
    touched = ok_patch.groupBy(F.col("target").alias("id")).agg(
        F.max_by("ts", "seq").alias("updated_at"))
    return UserResult(
        outcomes=after.select(
            "seq", "kind", "outcome", "target", "ts",
            F.when(good, F.col("_name")).alias("reg_name"),
            F.when(good, F.col("_email")).alias("reg_email"),
            F.when(good, F.col("role")).alias("reg_role"),
            F.when(good, F.col("_a_name")).alias("name"),
            F.when(good, F.col("_a_email")).alias("email"),
            F.when(good, F.col("_a_role")).alias("role"),
            F.when(good, F.col("_a_active")).alias("is_active")),
        users=updated.unionByName(new_users),
        events=events, outbox=outbox,
        rejects={"user_intake": decided.where(~good & (F.col("kind") == F.lit("register"))),
                 "user_patches": decided.where(~good & (F.col("kind") == F.lit("patch")))},
        touched=touched)


def register_outcomes(r: UserResult) -> DataFrame:
    return r.outcomes.where(F.col("kind") == F.lit("register")).select(
        "seq", "outcome", F.col("reg_name").alias("name"),
        F.col("reg_email").alias("email"), F.col("reg_role").alias("role"))


def patch_outcomes(r: UserResult) -> DataFrame:
    return r.outcomes.where(F.col("kind") == F.lit("patch")).select(
        "seq", "outcome", F.col("target").alias("user_id"), "name", "email", "role",
        "is_active")


# --------------------------------------------------------------- delete


def delete_users(ids_df: DataFrame, users: DataFrame, leads: DataFrame, logs: DataFrame,
                 sessions: DataFrame, tracker: DataFrame) -> dict[str, DataFrame]:
    """Apply the declared reference rules to deleting the given users."""
    req = ids_df.select("user_id").where(F.col("user_id").isNotNull()).dropDuplicates()
    known = users.select(F.col("id").alias("_uid"))
    creators = (leads.select(F.col("created_by").alias("_cid")).where(F.col("_cid").isNotNull())
                .dropDuplicates())
    d = (req.join(known, F.col("user_id") == F.col("_uid"), "left")
         .join(creators, F.col("user_id") == F.col("_cid"), "left")
         .withColumn("outcome", F.when(F.col("_uid").isNull(), F.lit("not_found"))
                     .when(F.col("_cid").isNotNull(), F.lit("restricted"))
                     .otherwise(F.lit("deleted"))))
    gone = d.where(F.col("outcome") == F.lit("deleted")).select(F.col("user_id").alias("_gid"))
    gone_b = gone
    lead_hits = (leads.join(gone_b, F.col("assigned_to") == F.col("_gid"))
                 .groupBy("_gid").agg(F.count(F.lit(1)).alias("leads_unassigned")))
    log_hits = (logs.join(gone_b, F.col("user_id") == F.col("_gid"))
                .groupBy("_gid").agg(F.count(F.lit(1)).alias("events_cleared")))
    ses_hits = (sessions.join(gone_b, F.col("user_id") == F.col("_gid"))
                .groupBy("_gid").agg(F.count(F.lit(1)).alias("sessions_removed")))
    out = d.select("user_id", "outcome")
    for hits, col in ((lead_hits, "leads_unassigned"), (log_hits, "events_cleared"),
                      (ses_hits, "sessions_removed")):
        out = (out.join(hits, F.col("user_id") == F.col("_gid"), "left").drop("_gid")
               .withColumn(col, F.coalesce(F.col(col), F.lit(0)).cast("long")))
    flag = gone_b.withColumn("_hit", F.lit(True))
    new_leads = (leads.join(flag, F.col("assigned_to") == F.col("_gid"), "left")
                 .withColumn("assigned_to", F.when(F.col("_hit").isNull(), F.col("assigned_to")))
                 .drop("_gid", "_hit"))
    new_logs = (logs.join(flag, F.col("user_id") == F.col("_gid"), "left")
                .withColumn("user_id", F.when(F.col("_hit").isNull(), F.col("user_id")))
                .drop("_gid", "_hit"))
    return {
        "outcomes": out,
        "users": users.join(gone_b, F.col("id") == F.col("_gid"), "left_anti"),
        "leads": new_leads, "activity_logs": new_logs,
        "refresh_tokens": sessions.join(gone_b, F.col("user_id") == F.col("_gid"), "left_anti"),
        "agent_assignment_tracker": tracker.join(gone_b, F.col("agent_id") == F.col("_gid"),
                                                 "left_anti"),
    }
