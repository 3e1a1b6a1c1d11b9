"""Display labels and time formats used by the report jobs."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status labels, in pipeline order.
STATUS_LABELS = {
    "new": "New",
    "contacted": "Contacted",
    "qualified": "Qualified",
    "proposal": "Proposal",
    "negotiation": "Negotiation",
    "won": "Won",
    "lost": "Lost",
}
# Source labels.
SOURCE_LABELS = {
    "website": "Website",
    "referral": "Referral",
    "social": "Social Media",
    "email": "Email Campaign",
    "cold_call": "Cold Call",
    "event": "Event",
    "other": "Other",
}
# Role labels.
ROLE_LABELS = {"admin": "Admin", "manager": "Manager", "agent": "Agent"}
# Audit action labels: the action's words in title case.
ACTION_LABELS = {
    "LEAD_CREATED": "Lead Created",
    "LEAD_ASSIGNED": "Lead Assigned",
    "LEAD_UPDATED": "Lead Updated",
    "STATUS_CHANGED": "Status Changed",
    "LEAD_DELETED": "Lead Deleted",
    "USER_REGISTERED": "User Registered",
    "USER_LOGIN": "User Login",
    "USER_LOGOUT": "User Logout",
}

DASH = "—"
ARROW = " → "
DATE_TIME = "dd MMM yyyy, hh:mm a"
DATE = "dd MMM yyyy"


def label(c: Column, labels: dict[str, str]) -> Column:
    """Look ``c`` up in ``labels``; other text passes through unchanged."""
    lookup = F.create_map(*[F.lit(x) for x in chain(*labels.items())])
    return F.coalesce(F.try_element_at(lookup, c), c)


def utc_wall_clock(c: Column) -> Column:
    """Shift a timestamp so that rendering it shows its UTC wall clock,
    whatever the session time zone."""
    return F.to_utc_timestamp(c, F.current_timezone())


def format_utc(c: Column, pattern: str, missing: str = "-") -> Column:
    return F.coalesce(F.date_format(utc_wall_clock(c), pattern), F.lit(missing))


def utc_date(c: Column) -> Column:
    return F.to_date(utc_wall_clock(c))
