"""Declared schemas of the stored tables and command logs, and value domains."""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, B, I, L = (T.StringType(), T.TimestampType(), T.BooleanType(),
                  T.IntegerType(), T.LongType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Stored tables, columns in declared order.
USERS = _schema(("id", S), ("name", S), ("email", S), ("role", S),
                ("is_active", B), ("created_at", TS), ("updated_at", TS))
LEADS = _schema(("id", S), ("name", S), ("email", S), ("phone", S),
                ("source", S), ("status", S), ("assigned_to", S),
                ("created_by", S), ("notes", S), ("created_at", TS),
                ("updated_at", TS))
ACTIVITY_LOGS = _schema(("id", S), ("lead_id", S), ("user_id", S),
                        ("action", S), ("details", S), ("created_at", TS))
TRACKER = _schema(("agent_id", S), ("lead_count", I), ("last_assigned_at", TS))
REFRESH_TOKENS = _schema(("id", S), ("user_id", S), ("token", S),
                         ("expires_at", TS), ("created_at", TS))

STORED = {
    "users": USERS,
    "leads": LEADS,
    "activity_logs": ACTIVITY_LOGS,
    "agent_assignment_tracker": TRACKER,
    "refresh_tokens": REFRESH_TOKENS,
}

# Command logs: an envelope (seq, ts, actor_id) and the request body.
_ENVELOPE = (("seq", L), ("ts", TS), ("actor_id", S))
LEAD_INTAKE = _schema(*_ENVELOPE, ("name", S), ("email", S), ("phone", S),
                      ("source", S), ("status", S), ("notes", S),
                      ("assigned_to", S))
LEAD_PATCHES = _schema(*_ENVELOPE, ("lead_id", S), ("name", S), ("email", S),
                       ("phone", S), ("source", S), ("status", S),
                       ("notes", S), ("assigned_to", S))
LEAD_DELETES = _schema(*_ENVELOPE, ("lead_id", S))
USER_INTAKE = _schema(*_ENVELOPE, ("name", S), ("email", S), ("role", S))
USER_PATCHES = _schema(*_ENVELOPE, ("user_id", S), ("name", S), ("email", S),
                       ("role", S), ("is_active", B))
SESSION_EVENTS = _schema(*_ENVELOPE, ("kind", S), ("token", S))
REQUESTS = _schema(("seq", L), ("ts", TS), ("client", S), ("method", S),
                   ("path", S))

COMMANDS = {
    "lead_intake": LEAD_INTAKE,
    "lead_patches": LEAD_PATCHES,
    "lead_deletes": LEAD_DELETES,
    "user_intake": USER_INTAKE,
    "user_patches": USER_PATCHES,
    "session_events": SESSION_EVENTS,
    "requests": REQUESTS,
}

# Value domains.  Statuses in pipeline order.
STATUSES = ["new", "contacted", "qualified", "proposal", "negotiation", "won",
            "lost"]
OPEN_STATUSES_EXCLUDED = ["won", "lost"]
ACTIVE_STATUSES = ["contacted", "qualified", "proposal", "negotiation"]
SOURCES = ["website", "referral", "social", "email", "cold_call", "event",
           "other"]
ROLES = ["admin", "manager", "agent"]

# Audit actions.
LEAD_CREATED = "LEAD_CREATED"
LEAD_ASSIGNED = "LEAD_ASSIGNED"
LEAD_UPDATED = "LEAD_UPDATED"
STATUS_CHANGED = "STATUS_CHANGED"
LEAD_DELETED = "LEAD_DELETED"
USER_REGISTERED = "USER_REGISTERED"
USER_LOGIN = "USER_LOGIN"
USER_LOGOUT = "USER_LOGOUT"
ACTIONS = [LEAD_CREATED, LEAD_ASSIGNED, LEAD_UPDATED, STATUS_CHANGED,
           LEAD_DELETED, USER_REGISTERED, USER_LOGIN, USER_LOGOUT]

# Column length limits in code points, from the declared column types.
LENGTH_LIMITS = {
    "users": {"name": 100, "email": 255, "role": 20},
    "leads": {"name": 100, "email": 255, "phone": 30, "source": 50,
              "status": 30},
    "activity_logs": {"action": 50},
}
# Required (NOT NULL) columns of each stored table.
REQUIRED = {
    "users": [f.name for f in USERS.fields],
    "leads": ["id", "name", "status", "created_by", "created_at",
              "updated_at"],
    "activity_logs": ["id", "action", "created_at"],
    "agent_assignment_tracker": ["agent_id", "lead_count"],
    "refresh_tokens": [f.name for f in REFRESH_TOKENS.fields],
}

# Roles allowed to send each kind of command.
PERMITTED_ROLES = {
    "lead_intake": ["admin", "manager"],
    "lead_deletes": ["admin", "manager"],
    "user_intake": ["admin"],
    "user_patches": ["admin"],
    "lead_patches": ["admin", "manager", "agent"],
    "session_events": ["admin", "manager", "agent"],
}

SESSION_DAYS = 7
QUOTA_WINDOW_MINUTES = 15
API_LIMIT = 200
AUTH_LIMIT = 20
