"""Sessions: logins and logouts applied to the stored refresh tokens.

A session (stored, or added by a login at seq ``L``) is gone at the end when
an accepted logout of its owner with a higher seq names its token or names
no token.  That is two joins, not a replay: an equi-join on
``(user, token)`` for named logouts and a join on the user's latest
token-less logout, whose right side holds one row per user (so an actor with
many sessions does not multiply rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import ids
from .leads import actor_outcome, event, materialize, with_actor
from .reports import as_of_literal

SESSION_COLS = ["token", "user_id", "created_at", "expires_at"]


def judge_events(events: DataFrame, users: DataFrame) -> dict:
    """Outcomes, audit events and rejects of logins and logouts, and the ``accepted`` ones."""
    e = materialize(with_actor(events, users).select(
        *events.columns, "_aemail", F.coalesce(actor_outcome(None), F.lit("ok")).alias("outcome")))
    ok = e.where(F.col("outcome") == F.lit("ok"))
    login_ev = ok.where(F.col("kind") == F.lit("login")).select(*event(
        "session_events", schemas.USER_LOGIN, F.lit(None), F.col("actor_id"),
        F.to_json(F.struct(F.col("_aemail").alias("email")))))
    logout_ev = ok.where(F.col("kind") == F.lit("logout")).select(*event(
        "session_events", schemas.USER_LOGOUT, F.lit(None), F.col("actor_id"), F.lit("{}")))
    return {
        "accepted": ok.select("seq", "ts", "actor_id", "kind", "token"),
        "events": login_ev.unionByName(logout_ev),
        "outcomes": e.select("seq", "outcome"),
        "rejects": e.where(F.col("outcome") != F.lit("ok")).select(
            *events.columns, F.col("outcome").alias("reason")),
    }


def remaining_sessions(sessions: DataFrame, accepted: DataFrame) -> DataFrame:
    """The session store after accepted logins and logouts."""
    logins = accepted.where(F.col("kind") == F.lit("login"))
    logouts = accepted.where(F.col("kind") == F.lit("logout"))
    stored = sessions.select("token", "user_id", "created_at", "expires_at",
                             F.lit(None).cast("long").alias("_from"),
                             F.col("id").alias("_sid"))
    added = logins.where(F.col("token").isNotNull()).select(
        "token", F.col("actor_id").alias("user_id"), F.col("ts").alias("created_at"),
        (F.col("ts") + F.expr(f"INTERVAL {schemas.SESSION_DAYS} DAYS")).alias("expires_at"),
        F.col("seq").alias("_from"), F.lit(None).cast("string").alias("_sid"))
    alls = stored.unionByName(added)
    named = logouts.where(F.col("token").isNotNull()).select(
        F.col("actor_id").alias("_luser"), F.col("token").alias("_ltoken"),
        F.col("seq").alias("_lseq"))
    after = F.col("_from").isNull() | (F.col("_lseq") > F.col("_from"))
    alls = alls.join(named, (F.col("user_id") == F.col("_luser"))
                     & (F.col("token") == F.col("_ltoken")) & after, "left_anti")
    wipe = (logouts.where(F.col("token").isNull()).groupBy(F.col("actor_id").alias("_wuser"))
            .agg(F.max("seq").alias("_wseq")))
    alls = (alls.join(wipe, F.col("user_id") == F.col("_wuser"), "left")
            .where(F.col("_wseq").isNull() | (F.col("_from").isNotNull()
                                              & (F.col("_from") > F.col("_wseq")))))
    return alls.select(
        F.coalesce("_sid", ids.uuid_like("session_events", F.col("_from"), "session"))
        .alias("id"), "user_id", "token", "expires_at", "created_at")


def apply_sessions(events: DataFrame, sessions: DataFrame, users: DataFrame) -> dict:
    r = judge_events(events, users)
    tokens = remaining_sessions(sessions, r["accepted"])
    return r | {"sessions": tokens.select(*SESSION_COLS), "refresh_tokens": tokens}


def valid_sessions(sessions: DataFrame, users: DataFrame, presented: DataFrame,
                   as_of=None) -> DataFrame:
    """Presented tokens that name an unexpired stored session of a known user."""
    live = (sessions.where(F.col("expires_at") > as_of_literal(as_of))
            .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
            .groupBy("token").agg(F.min("user_id").alias("user_id")))
    toks = presented.select("token").where(F.col("token").isNotNull()).dropDuplicates()
    u = users.select(F.col("id").alias("user_id"), "name", "email", "role", "is_active")
    return (toks.join(live, "token").join(u, "user_id")
            .select("token", "user_id", "name", "email", "role", "is_active"))
