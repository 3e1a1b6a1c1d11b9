"""Figures over time against plain models, on small made-up rows."""

import datetime as dt
import json
import random
import statistics

import pytest

from leadspark import schemas
from leadspark.operators import trends

START = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def test_pipeline_trend_counts_stays_over_each_midnight(spark):
    rng = random.Random(3)
    stays = []
    for lead in range(40):
        # Multiples of 12 hours: many changes fall on midnight, some on the same moment or before creation.
        times = [START + 12 * HOUR * rng.randrange(12), *sorted(START + 12 * HOUR * rng.randrange(12) for _ in range(lead % 4))]
        stays += [(f"l{lead}", i + 1, rng.choice(["new", "won", "Won"]), at, end)
                  for i, (at, end) in enumerate(zip(times, [*times[1:], None]))]
    df = spark.createDataFrame(stays, "lead_id string, position int, status string, entered_at timestamp, left_at timestamp")
    days = [s[3].date() for s in stays]
    want = set()
    for n in range((max(days) - min(days)).days + 1):
        day = min(days) + dt.timedelta(days=n)
        midnight = dt.datetime.combine(day, dt.time(), dt.timezone.utc) + 24 * HOUR
        for status in {s[2] for s in stays}:
            mine = [s for s in stays if s[2] == status]
            want.add((day, status, sum(s[3] < midnight and (s[4] is None or s[4] >= midnight) for s in mine),
                      sum(s[3].date() == day for s in mine)))
    got = [tuple(r) for r in trends.pipeline_trend(df).collect()]
    assert len(got) == len(want) and set(got) == want
    assert trends.pipeline_trend(df.limit(0)).collect() == []


def test_response_times_equal_a_search_through_the_log(spark):
    rng = random.Random(4)
    people = ["u1", "u2", "u3", None]
    logs = []
    for n in range(400):
        owner = rng.choice(people)
        payload = rng.choice([{"agentId": owner}, {"from": None, "to": owner}, {"agentId": None, "to": owner}])
        action, details = rng.choice([("LEAD_ASSIGNED", json.dumps(payload)), ("LEAD_UPDATED", None), ("LEAD_UPDATED", "{")])
        logs.append((f"{n:03}", rng.choice(["a", "b", "c", "d", None]), rng.choice(people), action, details,
                     START + 7 * HOUR * rng.randrange(120)))
    users = [("u1", "Ada", "a@x.example", "agent", True, START, START), ("u2", "Bo", "b@x.example", "agent", True, START, START)]
    owners = {}
    for lead in "abcd":
        given = sorted((at, id, json.loads(details)) for id, of, _, action, details, at in logs
                       if of == lead and action == "LEAD_ASSIGNED")
        given = [(at, p.get("agentId") or p.get("to")) for at, _, p in given if p.get("agentId") or p.get("to")]
        for i, (at, owner) in enumerate(given):
            end = given[i + 1][0] if i + 1 < len(given) else START + 10_000 * HOUR
            replies = [r[5] for r in logs if r[1] == lead and r[2] == owner and at < r[5] < end]
            owners.setdefault(owner, []).append((min(replies) - at) / HOUR if replies else None)
    want = {}
    for owner, waits in owners.items():
        answered = [w for w in waits if w is not None]
        want[owner] = ({"u1": "Ada", "u2": "Bo"}.get(owner), len(waits), len(answered), sum(w <= 24 for w in answered),
                       pytest.approx(statistics.median(answered)))
    got = trends.response_times(spark.createDataFrame(logs, schemas.ACTIVITY_LOGS), spark.createDataFrame(users, schemas.USERS))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want and len(want) == 3


def test_endpoints_and_their_traffic(spark):
    calls = {("GET", "/API/Leads/?page=2"): "GET /api/leads", ("GET", "/api/leads//"): "other",
             ("PUT", "/api/leads/7"): "PUT /api/leads/:id", ("GET", "/api/leads/7/activity/"): "GET /api/leads/:id/activity",
             ("POST", "/api/leads/7/activity"): "other", ("GET", "/api/users/dashboard"): "GET /api/users/dashboard",
             ("PUT", "/api/users/dashboard"): "PUT /api/users/:id", ("get", "/api/health"): "other",
             ("GET", "/api/health"): "GET /api/health", ("GET", "/x/api/health"): "other"}
    rows = [(n, START + n * 6 * HOUR, "ab"[n % 2], *call) for n, call in enumerate(calls)]
    rows += [rows[0], (90, START, "a", "GET", "/api/leads"), (91, START, "c", "GET", "/api/leads")]
    decisions = spark.createDataFrame([(r[0], r[0] < 90) for r in {r[0]: r for r in rows}.values()], "seq long, allowed boolean")
    requests = spark.createDataFrame(rows, schemas.REQUESTS)
    named = requests.select("method", "path", trends.endpoint(requests.method, requests.path)).collect()
    assert {(r[0], r[1]): r[2] for r in named} == calls | {("GET", "/api/leads"): "GET /api/leads"}
    got = {tuple(r) for r in trends.endpoint_traffic(requests, decisions).collect()}
    assert (START.date(), "GET /api/leads", 3, 2, 2) in got and sum(r[2] for r in got) == 12
