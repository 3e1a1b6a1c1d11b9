"""Jobs move and write no more rows than they need."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from leadspark import schemas
from leadspark.operators import activity, leads, quality, scans
from leadspark.plans import batch, ingest

AT = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def plain_joins(spark):
    """Joins by shuffle, with every partition kept, as on large tables."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_events_without_a_lead_are_dealt_out(spark, plain_joins):
    logs = spark.createDataFrame([(f"e{k}", "l1" if k == 0 else None, "u1" if k < 2 else None, "USER_LOGIN", "{}", AT)
                                  for k in range(400)],
                                 "id string, lead_id string, user_id string, action string, details string, created_at timestamp")
    users = spark.createDataFrame([("u1", "Ann", "agent"), (None, "Nobody", "agent")], "id string, name string, role string")
    leads = spark.createDataFrame([("l1", "Lee"), (None, "None")], "id string, name string")
    got = activity.enrich_activity(logs, users, leads)
    sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 and max(sizes) < 200
    named = {r["id"]: (r["user_name"], r["lead_name"]) for r in got.collect() if r["user_name"] or r["lead_name"]}
    assert named == {"e0": ("Ann", "Lee"), "e1": ("Ann", None)}


def test_command_batch_writes_leads_once(spark, sf0001):
    out = tempfile.mkdtemp(prefix="batch-")
    batch.apply_command_batch(spark, sf0001, out)
    assert not [name for name in os.listdir(os.path.join(out, "_phases")) if "leads" in name or "events" in name
                and name != "session_events.parquet"]


def test_repeated_keys_are_found_without_a_join(spark, plain_joins):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 5)], "agent_id string, lead_count int")
    found = quality._repeats("agent_assignment_tracker", rows, "agent_id", "duplicate_key")
    assert [r["row_key"] for r in found.collect()] == ["a", "a"]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_ingest_keeps_its_findings(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ingest-")
    ingest.ingest_snapshot(spark, sf0001, out)
    assert len(os.listdir(os.path.join(out, "findings"))) == 5


def test_lead_requests_are_judged_once(spark):
    """However many outputs are read; two of the made-up requests are rejected."""
    users = spark.createDataFrame([(id, id, f"{id}@x.example", role, True, AT, AT) for id, role in (("m1", "manager"), ("a1", "agent"))],
                                  schemas.USERS)
    judged = spark.sparkContext.accumulator(0)

    def read(notes):
        judged.add(1)
        return notes

    requests = [(k, AT, "m1" if k else "nobody", "" if k == 1 else f"Lead {k}", None, None, None, None, "x", None) for k in range(40)]
    intake = spark.createDataFrame(requests, schemas.LEAD_INTAKE).withColumn("notes", F.udf(read, "string")("notes"))
    r = leads.create_leads(intake, spark.createDataFrame([], schemas.LEADS), users, spark.createDataFrame([], schemas.TRACKER))
    sizes = [df.count() for df in (r.leads, r.events, r.tracker, r.extra["outbox"])]
    assert sizes == [38, 76, 1, 38]
    assert [(x["seq"], x["outcome"]) for x in r.rejects.orderBy("seq").collect()] == [(0, "unknown_user"), (1, "invalid")]
    assert sorted(tuple(x) for x in r.outcomes.collect()) == [
        (0, "unknown_user", None, None, None, None), (1, "invalid", None, None, None, None),
        *((k, "created", f"Lead {k}", None, "new", "a1") for k in range(2, 40))]
    assert judged.value == 40


def test_rows_are_numbered_by_several_tasks(spark, plain_joins):
    got = scans.dense_positions(spark.range(100_000).select((F.col("id") * 7).alias("seq")), "seq", "n")
    assert got.where("n * 7 = seq").count() == 100_000
    numbered = got.groupBy(F.spark_partition_id()).agg(F.count("n").alias("rows"), F.max("n")).collect()
    assert max(r["rows"] for r in numbered) < 60_000
