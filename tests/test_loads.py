"""Agent loads and the tracker that stores them, on small made-up rows."""

import datetime as dt
import random

import pytest

from leadspark import schemas
from leadspark.operators import assignment, reports


def _at(hour):
    return dt.datetime(2026, 5, 1, hour, tzinfo=dt.timezone.utc)


def _rows(df):
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.fixture(scope="module")
def users(spark):
    people = [("a1", "agent", True), ("a2", "agent", True), ("a3", "agent", False), ("a4", "agent", True), ("m1", "manager", True)]
    return spark.createDataFrame([(id, id.upper(), f"{id}@x.example", role, active, _at(0), _at(0))
                                  for id, role, active in people], schemas.USERS)


@pytest.fixture(scope="module")
def leads(spark):
    held = [("a1", "new"), ("a1", "odd"), ("a1", "won"), ("a3", "contacted"), ("a4", "lost"), ("m1", "new"), (None, "new")]
    rows = [{"id": f"l{n}", "name": "x", "status": status, "assigned_to": owner, "created_by": "m1",
             "created_at": _at(n + 1), "updated_at": _at(0)} for n, (owner, status) in enumerate(held)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schemas.LEADS) for r in rows], schemas.LEADS)


@pytest.fixture(scope="module")
def tracker(spark):
    return spark.createDataFrame([("a1", 5, _at(3)), ("a3", 1, None), ("a4", 0, _at(9)), ("m1", 7, _at(1))], schemas.TRACKER)


def _naive(hour):
    return _at(hour).replace(tzinfo=None)


def test_open_load_counts_open_leads_of_all_agents(leads, users):
    assert _rows(reports.open_load(leads, users)) == {
        ("a1", 2, _naive(2)), ("a2", 0, None), ("a3", 1, _naive(4)), ("a4", 0, None)}


def test_active_agents_and_the_next_one(users, tracker):
    loads = reports.agent_loads(users, tracker)
    assert _rows(loads) == {("a1", "A1", "a1@x.example", 5, _naive(3)), ("a2", "A2", "a2@x.example", 0, None),
                            ("a4", "A4", "a4@x.example", 0, _naive(9))}
    # a2 and a4 have no load; a2 was never assigned a lead, so its turn is longest ago.
    assert [r["agent_id"] for r in reports.next_agent(users, tracker).collect()] == ["a2"]
    assert reports.next_agent(users.where("role = 'manager'"), tracker).collect() == []


def test_resync_replaces_agents_rows_and_ends_all_drift(leads, users, tracker):
    drift = {(r["agent_id"], r["has_row"], r["stored_count"], r["difference"])
             for r in reports.tracker_drift(leads, users, tracker).collect()}
    assert drift == {("a1", True, 5, 3), ("a2", False, 0, 0), ("a3", True, 1, 0), ("a4", True, 0, 0)}
    fresh = assignment.resync_tracker(tracker, leads, users)
    want = {("a1", 2, _naive(2)), ("a2", 0, None), ("a3", 1, _naive(4)), ("a4", 0, None), ("m1", 7, _naive(1))}
    assert _rows(fresh) == want == _rows(assignment.resync_tracker(fresh, leads, users))
    assert {r["difference"] for r in reports.tracker_drift(leads, users, fresh).collect()} == {0}


def test_insert_leaves_stored_rows_alone(leads, users, tracker):
    once = assignment.insert_if_absent(tracker, leads, users)
    assert _rows(once) == _rows(tracker) | {("a2", 0, None)} == _rows(assignment.insert_if_absent(once, leads, users))


def test_running_load_equals_one_change_at_a_time(spark, tracker):
    rng = random.Random(6)
    phases = [[(seq, rng.choice(["a1", "a2", "a3", None])) for seq in rng.sample(range(100), n)] for n in (12, 20, 15)]
    load, want = {"a1": 5, "a3": 1}, set()
    for delta, changes in zip((1, -1, -1), phases):
        for seq, agent in sorted(changes, key=lambda c: c[0]):
            if agent:
                load[agent] = max(0, load.get(agent, 0) + delta)
                want.add((seq, agent, delta, load[agent]))
    got = assignment.running_load(tracker, *[spark.createDataFrame(p, "seq long, agent_id string") for p in phases])
    assert {tuple(r) for r in got.collect()} == want
