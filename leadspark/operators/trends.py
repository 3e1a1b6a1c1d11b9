"""Figures over time: pipeline stages by day, response times of owners, API traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import details as det
from ..functions.display import utc_date
from .leads import materialize

HOUR_MICROS = 3_600_000_000

#: The API's endpoints; ``:id`` stands for one part of a path.
ENDPOINTS = [
    "GET /api/leads", "POST /api/leads",
    "GET /api/leads/:id", "PUT /api/leads/:id", "DELETE /api/leads/:id", "GET /api/leads/:id/activity",
    "GET /api/users", "GET /api/users/dashboard", "GET /api/users/activity",
    "GET /api/users/:id", "PUT /api/users/:id",
    "POST /api/auth/register", "POST /api/auth/login", "POST /api/auth/refresh", "POST /api/auth/logout",
    "GET /api/auth/me", "GET /api/health",
]


def pipeline_trend(stays: DataFrame) -> DataFrame:
    """Leads that stood in each status at the end of each UTC day, and those that entered it on the day.

    ``stays`` are those of the status history.  A stay adds one on the day it
    begins and takes one on the day it ends, so no stay is spread over its days.
    """
    begun, ended = utc_date(F.col("entered_at")), utc_date(F.col("left_at"))
    # A stay that ends on the day it began, or before, covers no midnight.
    lasts = F.coalesce(ended > begun, F.lit(True))
    change = F.array(
        F.struct(begun.alias("day"), F.when(lasts, 1).otherwise(0).alias("change"), F.lit(1).alias("entered")),
        F.struct(ended.alias("day"), F.when(lasts, -1).otherwise(0).alias("change"), F.lit(0).alias("entered")))
    daily = materialize(stays.select("status", F.inline(change)).where("day IS NOT NULL").groupBy("status", "day")
                        .agg(F.sum("change").alias("change"), F.sum("entered").alias("entered")))
    span = daily.where("entered > 0").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = (daily.select("status").distinct().join(F.broadcast(span))
            .select("status", F.explode(F.sequence("first", "last")).alias("day")))
    so_far = Window.partitionBy("status").orderBy("day")
    return days.join(daily, ["status", "day"], "left").select(
        "day", "status", F.sum(F.coalesce("change", F.lit(0))).over(so_far).alias("leads"),
        F.coalesce("entered", F.lit(0)).alias("entered"))


def _medians(values: DataFrame) -> DataFrame:
    """``owner_id`` and the median of its ``waited``, exactly.

    Hours are counted first; only values of the hours that hold a middle place are ranked.
    """
    values = values.select("owner_id", "waited", F.floor(F.col("waited") / HOUR_MICROS).alias("hour"))
    hours = values.groupBy("owner_id", "hour").agg(F.count("*").alias("n"))
    owner = Window.partitionBy("owner_id")
    middle = (hours.withColumns({"upto": F.sum("n").over(owner.orderBy("hour")), "total": F.sum("n").over(owner)})
              .withColumns({"low": F.expr("(total + 1) div 2"), "high": F.expr("total div 2 + 1")})
              .where("upto - n < high AND upto >= low"))
    place = F.row_number().over(Window.partitionBy("owner_id", "hour").orderBy("waited")) + F.col("upto") - F.col("n")
    return (values.join(middle, ["owner_id", "hour"]).withColumn("place", place).where("place IN (low, high)")
            .groupBy("owner_id").agg((F.avg("waited") / HOUR_MICROS).alias("median_hours")))


def response_times(logs: DataFrame, users: DataFrame) -> DataFrame:
    """How many assigned leads each owner acted on before the next assignment, and how soon.

    The owner's first later event on the lead is found in one sorted pass
    over each owner's events on a lead, not by joining all pairs.
    """
    events = logs.where(F.col("lead_id").isNotNull())
    given = events.where(F.col("action") == "LEAD_ASSIGNED").select(
        "lead_id", "id", F.unix_micros("created_at").alias("at"), det.object_map(F.col("details")).alias("_map"))
    order = Window.partitionBy("lead_id").orderBy("at", "id")
    given = (given.withColumn("owner_id", F.coalesce(det.field(F.col("_map"), "agentId"), det.field(F.col("_map"), "to")))
             .where(F.col("owner_id").isNotNull()).withColumn("until", F.lead("at").over(order))
             .select("lead_id", "owner_id", "at", "until", F.lit(True).alias("given")))
    acts = events.where(F.col("user_id").isNotNull()).select(
        "lead_id", F.col("user_id").alias("owner_id"), F.unix_micros("created_at").alias("at"),
        F.lit(None).cast("long").alias("until"), F.lit(False).alias("given"))
    # Latest first; at equal times the assignment comes first, since only later events answer it.
    later = (Window.partitionBy("lead_id", "owner_id").orderBy(F.desc("at"), F.desc("given"))
             .rowsBetween(Window.unboundedPreceding, 0))
    reply = F.min(F.when(~F.col("given"), F.col("at"))).over(later)
    answers = materialize(given.union(acts).withColumn("reply", reply).where("given").select(
        "owner_id", F.when(F.coalesce(F.col("reply") < F.col("until"), F.col("reply").isNotNull()),
                           F.col("reply") - F.col("at")).alias("waited")))
    counts = answers.groupBy("owner_id").agg(
        F.count("*").alias("assignments"), F.count("waited").alias("answered"),
        F.count_if(F.col("waited") <= 24 * HOUR_MICROS).alias("within_day"))
    names = users.select(F.col("id").alias("owner_id"), "name")
    return (counts.join(_medians(answers.where("waited IS NOT NULL")), "owner_id", "left").join(names, "owner_id", "left")
            .select("owner_id", "name", "assignments", "answered", "within_day", "median_hours"))


def endpoint(method: Column, path: Column) -> Column:
    """The endpoint that a request meets, or 'other'.

    Case, a query string and one trailing slash of the path don't matter.
    Endpoints without ``:id`` come first.
    """
    bare = F.regexp_replace(F.lower(F.substring_index(path, "?", 1)), r"/\z", "")
    exact = F.concat_ws(" ", method, bare)
    by_id = F.concat_ws(" ", method, F.regexp_replace(bare, r"^(/api/(?:leads|users))/[^/]+", "$1/:id"))
    return F.when(exact.isin(ENDPOINTS), exact).when(by_id.isin(ENDPOINTS), by_id).otherwise("other")


def endpoint_traffic(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Requests, throttled requests and different clients per UTC day and endpoint.

    ``decisions`` are those of the request quota, one per ``seq``.
    """
    seen = requests.select("seq", "client", utc_date(F.col("ts")).alias("day"),
                           endpoint(F.col("method"), F.col("path")).alias("endpoint")).dropDuplicates(["seq"])
    by_client = (seen.join(decisions.select("seq", "allowed"), "seq").groupBy("day", "endpoint", "client")
                 .agg(F.count("*").alias("requests"), F.count_if(~F.col("allowed")).alias("throttled")))
    return by_client.groupBy("day", "endpoint").agg(
        F.sum("requests").alias("requests"), F.sum("throttled").alias("throttled"), F.count("*").alias("clients"))
