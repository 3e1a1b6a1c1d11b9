"""Reports that read the audit log as the leads' history.

The log is reduced to one row per lead, or per staff member and day, before
it meets another table, so the joins stay as small as their results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import details as det
from ..functions.display import utc_date
from .reports import as_of_literal
from .search import check_page

DAY_MICROS = 86_400_000_000
CLOSED = ("won", "lost")
#: Counted audit actions and the column of each.
COUNTED = {"LEAD_CREATED": "created", "LEAD_UPDATED": "updated",
           "STATUS_CHANGED": "status_changed", "LEAD_DELETED": "deleted"}


def _payload(logs: DataFrame, *keys: str) -> DataFrame:
    """Events of leads with the payload values of ``keys``; the text is parsed once per row."""
    parsed = logs.where(F.col("lead_id").isNotNull()).select(
        "lead_id", "id", "action", "created_at", det.object_map(F.col("details")).alias("_map"))
    return parsed.select("lead_id", "id", "action", "created_at",
                         *[det.field(F.col("_map"), key).alias(f"_{key}") for key in keys])


def status_history(leads: DataFrame, logs: DataFrame) -> DataFrame:
    """One row per stay of a lead in a status, from its creation on.

    Leads and logged changes meet in one shuffle on the lead id.  A lead's own
    row comes first, so changes of unknown leads are those without one.
    """
    changes = _payload(logs.where(F.col("action") == "STATUS_CHANGED"), "from", "to").where(
        "_from is not null and _to is not null")
    rows = leads.select(F.col("id").alias("lead_id"), F.lit(0).alias("_kind"), F.lit("").alias("id"), "created_at",
                        F.lit(None).cast("string").alias("_from"), F.col("status").alias("_to")).unionByName(
        changes.select("lead_id", F.lit(1).alias("_kind"), "id", "created_at", "_from", "_to"))
    order = Window.partitionBy("lead_id").orderBy("_kind", "created_at", "id")
    stays = rows.select("lead_id", F.row_number().over(order).alias("position"), "_kind", "_to",
                        F.lead("_from").over(order).alias("_next_from"), F.col("created_at").alias("entered_at"),
                        F.lead("created_at").over(order).alias("left_at"), F.first("_kind").over(order).alias("_first"))
    status = F.when(F.col("_kind") == 0, F.coalesce("_next_from", "_to")).otherwise(F.col("_to"))
    return stays.where("_first = 0").select("lead_id", "position", status.alias("status"), "entered_at", "left_at")


def conversion_report(leads: DataFrame, logs: DataFrame) -> DataFrame:
    """Won and lost leads per creation month and source, with the mean days until winning."""
    won = (status_history(leads, logs).where("status = 'won' and position > 1")
           .groupBy("lead_id").agg(F.max("entered_at").alias("_won_at")))
    days = (F.unix_micros("_won_at") - F.unix_micros("created_at")) / DAY_MICROS
    is_won, is_lost = F.col("status") == "won", F.col("status") == "lost"
    return (leads.join(won, F.col("id") == F.col("lead_id"), "left")
            .groupBy(F.trunc(utc_date(F.col("created_at")), "month").alias("month"), "source")
            .agg(F.count("*").alias("leads"), F.count_if(is_won).alias("won_leads"),
                 F.count_if(is_lost).alias("lost_leads"), F.avg(F.when(is_won, days)).alias("days_to_win"))
            .select("month", "source", "leads", "won_leads", "lost_leads",
                    F.try_divide("won_leads", F.col("won_leads") + F.col("lost_leads")).alias("win_rate"), "days_to_win"))


def stale_leads(leads: DataFrame, logs: DataFrame, users: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Open leads without an event in the last ``days`` times 24 hours, with their owners."""
    last = logs.where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(F.max("created_at").alias("_last"))
    idle = F.unix_micros(as_of_literal(as_of)) - F.unix_micros("last_activity_at")
    stale = (leads.where(~F.col("status").isin(*CLOSED)).join(last, F.col("id") == F.col("lead_id"), "left")
             .select(F.col("id").alias("lead_id"), F.col("assigned_to").alias("owner_id"),
                     F.coalesce("_last", "created_at").alias("last_activity_at"))
             .withColumn("_idle", idle).where(F.col("_idle") > days * DAY_MICROS))
    owners = stale.groupBy(F.col("owner_id").alias("_owner")).agg(F.count("*").alias("owner_stale"))
    names = users.select(F.col("id").alias("_user"), F.col("name").alias("owner_name"))
    owners = owners.join(names, F.col("_owner") == F.col("_user"), "left")
    return stale.join(owners, F.col("owner_id").eqNullSafe(F.col("_owner"))).select(
        "lead_id", "owner_id", "owner_name", "last_activity_at",
        F.floor(F.col("_idle") / DAY_MICROS).cast("int").alias("idle_days"), "owner_stale")


def audit_drift(leads: DataFrame, logs: DataFrame) -> DataFrame:
    """Leads whose status or owner disagrees with the log, or whose creation is not in it."""
    events = _payload(logs.where(F.col("action").isin("LEAD_CREATED", "STATUS_CHANGED", "LEAD_ASSIGNED")),
                      "status", "to", "agentId")

    def latest(action: str, value: F.Column) -> F.Column:
        found = F.struct("created_at", "id", value.alias("value"))
        return F.max(F.when((F.col("action") == action) & value.isNotNull(), found))["value"]

    logged = events.groupBy("lead_id").agg(
        F.count_if(F.col("action") == "LEAD_CREATED").alias("_created"),
        F.coalesce(latest("STATUS_CHANGED", F.col("_to")), latest("LEAD_CREATED", F.col("_status"))).alias("_status"),
        latest("LEAD_ASSIGNED", F.coalesce("_agentId", "_to")).alias("_owner"))

    def finding(name: str, differs: F.Column, logged: F.Column, stored: F.Column) -> F.Column:
        return F.when(differs, F.struct(F.lit(name).alias("finding"), logged.alias("logged"), stored.alias("stored")))

    def compared(name: str, logged: F.Column, stored: F.Column) -> F.Column:
        return finding(name, logged.isNotNull() & ~logged.eqNullSafe(stored), logged, stored)

    none = F.lit(None).cast("string")
    found = F.array_compact(F.array(
        finding("not_logged", F.coalesce("_created", F.lit(0)) == 0, none, none),
        compared("status", F.col("_status"), F.col("status")),
        compared("owner", F.col("_owner"), F.col("assigned_to"))))
    return (leads.select("id", "status", "assigned_to").join(logged, F.col("id") == F.col("lead_id"), "left")
            .select(F.col("id").alias("lead_id"), F.inline(found)))


def agent_activity_summary(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Leads created, updated, moved to another status and deleted, per staff member and UTC day."""
    counts = (logs.where(F.col("action").isin(*COUNTED)).groupBy("user_id", utc_date(F.col("created_at")).alias("day"))
              .agg(*[F.count_if(F.col("action") == action).alias(name) for action, name in COUNTED.items()]))
    staff = users.select(F.col("id").alias("user_id"), "name", "role")
    return counts.join(staff, "user_id").select("user_id", "name", "role", "day", *COUNTED.values())


def page_headers(users: DataFrame, logs: DataFrame, role: str | None = None, users_page: int = 1,
                 users_limit: int = 20, lead_id: str | None = None, activity_page: int = 1,
                 activity_limit: int = 20) -> DataFrame:
    """Total rows and pages of the staff list and the activity feed."""
    def header(name: str, rows: DataFrame, page: int, limit: int) -> DataFrame:
        check_page(page, limit)
        return rows.agg(F.count("*").alias("total")).select(
            F.lit(name).alias("list_name"), "total", F.lit(page).alias("page"), F.lit(limit).alias("page_size"),
            F.ceil(F.col("total") / limit).alias("total_pages"))

    staff = users if role is None else users.where(F.col("role") == role)
    feed = logs if lead_id is None else logs.where(F.col("lead_id") == lead_id)
    return header("users", staff, users_page, users_limit).unionByName(
        header("activity", feed, activity_page, activity_limit))


def quota_offenders(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Clients by day and quota, most often throttled first.

    ``decisions`` are those of the request quota, one per ``seq``.
    """
    days = requests.select("seq", utc_date(F.col("ts")).alias("day")).dropDuplicates(["seq"])
    counts = (decisions.where(~F.col("allowed")).join(days, "seq").groupBy("day", "limiter", "client")
              .agg(F.count("*").alias("throttled")))
    order = Window.partitionBy("day", "limiter").orderBy(F.desc("throttled"), "client")
    return counts.withColumn("position", F.row_number().over(order))
