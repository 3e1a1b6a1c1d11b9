"""Open leads without a working owner go to the least-loaded active agents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from . import assignment
from .leads import event, materialize
from .reports import as_of_literal


@dataclass
class HandOver:
    moves: DataFrame
    leads: DataFrame
    tracker: DataFrame
    events: DataFrame


def stranded_leads(leads: DataFrame, users: DataFrame) -> DataFrame:
    """Open leads whose owner is missing, unknown or inactive, with ``seq`` rising by age.

    Rows are sorted by ranges, so the numbers are in order without passing
    all leads through one task.  They have gaps and are written once, because
    another run of a task could number its rows anew.
    """
    working = users.where("is_active").select(F.col("id").alias("assigned_to"))
    open_leads = leads.where(~F.col("status").isin(schemas.OPEN_STATUSES_EXCLUDED)).select("id", "assigned_to", "created_at")
    return materialize(open_leads.join(working, "assigned_to", "left_anti").repartitionByRange("created_at", "id")
                       .sortWithinPartitions("created_at", "id").select(
                           F.monotonically_increasing_id().alias("seq"), F.col("id").alias("lead_id"),
                           F.col("assigned_to").alias("from_user")))


def hand_over_leads(leads: DataFrame, users: DataFrame, tracker: DataFrame, as_of=None) -> HandOver:
    """Give every stranded lead an agent, the oldest lead first, by the rule for new leads.

    Without an active agent the moves name none and nothing changes.
    """
    now = as_of_literal(as_of)
    given = materialize(assignment.assign(stranded_leads(leads, users), users, tracker).withColumn("ts", now))
    moved = given.where("agent_id is not null")
    owners = moved.select(F.col("lead_id").alias("id"), F.col("agent_id").alias("_owner"))
    new = F.col("_owner").isNotNull()
    after = leads.join(owners, "id", "left").withColumns({
        "assigned_to": F.coalesce("_owner", "assigned_to"),
        "updated_at": F.when(new, now).otherwise(F.col("updated_at"))}).select(*leads.columns)
    lowered = assignment.lower_loads(tracker, moved.select(F.col("from_user").alias("agent_id")))
    events = moved.select(*event("hand_over", schemas.LEAD_ASSIGNED, F.col("lead_id"), F.lit(None), F.to_json(
        F.struct(F.col("from_user").alias("from"), F.col("agent_id").alias("to")), {"ignoreNullFields": "false"})))
    # The same lead can be handed over again later, so its event is named by the lead and the time.
    events = events.withColumn("id", F.regexp_replace(F.sha2(F.concat_ws(":", "lead_id", "created_at"), 256),
                                                      "^(.{8})(.{4})(.{4})(.{4})(.{12}).*$", "$1-$2-$3-$4-$5"))
    return HandOver(given.select("lead_id", "from_user", F.col("agent_id").alias("to_agent"), "load_after"),
                    after, assignment.bump_tracker(lowered, moved), events)
