"""Order-dependent jobs against their sequential models, on the real tables
and on small made-up tables with odd rows."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadspark import schemas
from leadspark.operators import assignment, leads, quota, sessions
from leadspark.sources import tables as src

from . import models


@pytest.fixture(scope="module")
def t(spark, sf001):
    return src.Tables(spark, sf001)


def test_create_leads_matches_sequential_model(spark, sf001, t):
    model = models.create_model(sf001)
    r = leads.create_leads(t.lead_intake, t.leads, t.users, t.tracker)
    got = {row["seq"]: row for row in r.outcomes.collect()}
    assert {s: row["outcome"] for s, row in got.items()} == model["outcome"]
    for seq, (agent, _) in model["picks"].items():
        assert got[seq]["assigned_to"] == agent
    loads = {row["seq"]: row["load_after"]
             for row in r.extra["assignments"].collect()}
    assert loads == {s: load for s, (_, load) in model["picks"].items()}


def test_patch_leads_matches_sequential_model(spark, sf001, t):
    model = models.patch_model(sf001)
    r = leads.patch_leads(t.lead_patches, t.leads, t.users, t.tracker)
    got = {row["seq"]: (row["outcome"], row["name"], row["status"], row["assigned_to"])
           for row in r.outcomes.collect()}
    assert got == model["outcomes"]
    changes = sorted((c["seq"], c["kind"], c["from_value"], c["to_value"])
                     for c in r.extra["changes"].collect())
    assert changes == sorted(model["changes"])
    tracker = {row["agent_id"]: row["lead_count"] for row in r.tracker.collect()}
    assert tracker == model["tracker"]


def test_delete_leads_matches_sequential_model(spark, sf001, t):
    model = models.delete_model(sf001)
    r = leads.delete_leads(t.lead_deletes, t.leads, t.users, t.activity_logs, t.tracker)
    got = {row["seq"]: row["outcome"] for row in r.outcomes.collect()}
    assert got == model
    deleted = {row["lead_id"] for row in r.outcomes.collect() if row["outcome"] == "deleted"}
    left = r.extra["remaining_logs"].where(
        r.extra["remaining_logs"].lead_id.isin(list(deleted))).count()
    assert left == 0


def test_request_quota_matches_sequential_model(spark, sf001, t):
    model = models.quota_model(sf001)
    got = {row["seq"]: (row["allowed"], row["limiter"])
           for row in quota.request_quota(t.requests).collect()}
    assert got == model


def test_request_quota_small_limits_never_pausing_client(spark):
    # Made-up traffic: one client with no 15-minute pause, and late rows.
    base = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(300):
        late = dt.timedelta(minutes=3) if i % 17 == 0 else dt.timedelta(0)
        rows.append((i + 1, base + dt.timedelta(seconds=20 * i) - late, "10.0.0.1", "GET",
                     "/API/auth/login?x=1" if i % 3 == 0 else "/api/leads"))
    df = spark.createDataFrame(rows, schemas.REQUESTS)
    got = {r["seq"]: (r["allowed"], r["limiter"])
           for r in quota.request_quota(df, 30, 5).collect()}
    window = dt.timedelta(minutes=15)
    state, want = {}, {}
    for seq, ts, client, _, path in rows:
        p = path.split("?")[0].lower()
        limiter = None
        for name, limit in (("api", 30), ("auth", 5)):
            if name == "auth" and not p.startswith("/api/auth"):
                break
            end, n = state.get(name, (None, 0))
            if end is None or ts >= end:
                end, n = ts + window, 0
            n += 1
            state[name] = (end, n)
            if n > limit:
                limiter = name
                break
        want[seq] = (limiter is None, limiter)
    assert got == want


def test_apply_sessions_matches_sequential_model(spark, sf001, t):
    def naive(x):
        return x.astimezone(dt.timezone.utc).replace(tzinfo=None)

    model = {(tok, uid, naive(c), naive(e))
             for tok, uid, c, e in models.session_model(sf001)}
    r = sessions.apply_sessions(t.session_events, t.refresh_tokens, t.users)
    got = {(row["token"], row["user_id"], row["created_at"], row["expires_at"])
           for row in r["sessions"].collect()}
    assert got == model


agents_strategy = st.lists(
    st.tuples(st.integers(0, 6), st.integers(0, 3), st.booleans()), min_size=0, max_size=6)


@settings(max_examples=15, deadline=None)
@given(agents=agents_strategy, n=st.integers(0, 25))
def test_assignment_closed_form_equals_one_at_a_time(spark, agents, n):
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    users = [(f"a{i}", f"A{i}", f"a{i}@x.example", "agent", True, base, base)
             for i in range(len(agents))]
    users.append(("m0", "M", "m@x.example", "manager", True, base, base))
    tracker = [(f"a{i}", load, None if last == 0 else base + dt.timedelta(hours=last))
               for i, (load, last, has_row) in enumerate(agents) if has_row]
    u = spark.createDataFrame(users, schemas.USERS)
    tr = spark.createDataFrame(tracker, schemas.TRACKER)
    req = spark.createDataFrame([(1000 + 7 * i,) for i in range(n)], "seq long")
    got = {r["seq"]: (r["agent_id"], r["load_after"])
           for r in assignment.assign(req, u, tr).collect()}
    want = models.assign_model([1000 + 7 * i for i in range(n)],
                               [dict(zip(schemas.USERS.names, x)) for x in users],
                               [dict(zip(schemas.TRACKER.names, x)) for x in tracker])
    assert got == want
