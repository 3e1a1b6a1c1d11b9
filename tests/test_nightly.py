"""The nightly run and the hand-over of leads, against one-at-a-time models and their laws."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from leadspark.operators import handover, reports
from leadspark.plans import nightly
from leadspark.sources import tables as src

NOW = datetime.datetime(2026, 7, 1)


def test_hand_over_equals_one_at_a_time(spark, sf001):
    t = src.Tables(spark, sf001)
    users = {r["id"]: r for r in t.users.collect()}
    agents = {u: [0, datetime.datetime(1970, 1, 1)] for u, r in users.items() if r["role"] == "agent" and r["is_active"]}
    stored = {r["agent_id"]: r["lead_count"] for r in t.tracker.collect()}
    for r in t.tracker.collect():
        if r["agent_id"] in agents:
            agents[r["agent_id"]] = [r["lead_count"], r["last_assigned_at"] or datetime.datetime(1970, 1, 1)]
    want, newest = {}, NOW
    leads = sorted(t.leads.collect(), key=lambda r: (r["created_at"], r["id"]))
    for r in leads:
        owner = users.get(r["assigned_to"])
        if r["status"] in ("won", "lost") or (owner and owner["is_active"]):
            continue
        pick = min(agents, key=lambda a: (*agents[a], a))
        newest += datetime.timedelta(microseconds=1)
        agents[pick] = [agents[pick][0] + 1, newest]
        want[r["id"]] = (r["assigned_to"], pick, agents[pick][0])
        if r["assigned_to"] in stored:
            stored[r["assigned_to"]] = max(0, stored[r["assigned_to"]] - 1)
    got = handover.hand_over_leads(t.leads, t.users, t.tracker)
    assert len(want) > 50
    assert {r["lead_id"]: (r["from_user"], r["to_agent"], r["load_after"]) for r in got.moves.collect()} == want
    stored |= {a: load for a, (load, at) in agents.items() if at > NOW}
    assert {r["agent_id"]: r["lead_count"] for r in got.tracker.collect()} == stored
    after = {r["id"]: r for r in got.leads.collect()}
    assert len(after) == len(leads)
    assert all(after[r["id"]]["assigned_to"] == want.get(r["id"], (0, r["assigned_to"]))[1] for r in leads)
    assert all(after[k]["updated_at"] == NOW for k in want)
    events = got.events.collect()
    assert {e["lead_id"] for e in events} == set(want) and len({e["id"] for e in events}) == len(want)
    assert handover.hand_over_leads(got.leads, t.users, got.tracker).moves.count() == 0


def test_nobody_to_hand_over_to(spark, sf0001):
    t = src.Tables(spark, sf0001)
    got = handover.hand_over_leads(t.leads, t.users.withColumn("is_active", F.lit(False)), t.tracker)
    assert got.moves.where("to_agent is not null or load_after is not null").count() == 0 < got.moves.count()
    assert sorted(got.leads.collect(), key=str) == sorted(t.leads.collect(), key=str)


def test_nightly_close_keeps_its_laws_and_publishes_at_the_end(spark, sf0001, monkeypatch):
    root = tempfile.mkdtemp(prefix="nightly-")
    counts = {r["table_name"]: r for r in nightly.nightly_close(spark, sf0001, root).collect()}
    folder = nightly.published(spark, root)
    outcomes = {(r["source"], r["outcome"]): r["count"] for r in spark.read.parquet(
        os.path.join(folder, "stored", "outcomes.parquet")).groupBy("source", "outcome").count().collect()}
    kept = {n: r["rows_read"] - r["rows_quarantined"] for n, r in counts.items()}
    assert counts["users"]["rows_after"] == kept["users"] + outcomes.get(("user_intake", "created"), 0)
    assert counts["leads"]["rows_after"] == (kept["leads"] + outcomes.get(("lead_intake", "created"), 0)
                                             - outcomes.get(("lead_deletes", "deleted"), 0))
    assert counts["leads"]["rows_read"] == src.Tables(spark, sf0001).leads.count()
    t = src.Tables(spark, os.path.join(folder, "stored"))
    assert reports.tracker_drift(t.leads, t.users, t.tracker).where("difference <> 0").count() == 0

    def stopped(*args):
        raise RuntimeError("stopped")
    monkeypatch.setattr(nightly.reports, "dashboard_long", stopped)
    with pytest.raises(RuntimeError):
        nightly.nightly_close(spark, sf0001, root)
    assert nightly.published(spark, root) == folder
