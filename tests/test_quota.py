"""Request quotas against a model that decides one request at a time."""

import datetime as dt
import random

import pytest

from leadspark import schemas
from leadspark.operators import quota

BASE = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
WINDOW = dt.timedelta(minutes=15)


def traffic(seed: int) -> list[tuple]:
    """Made-up requests: clients that never pause, pause now and then, or send late rows.

    Times fall on half minutes, so many requests meet the end of a window exactly.
    """
    rng = random.Random(seed)
    clock = {client: 0 for client in ("steady", "busy", "rare", "late")}
    most = {"steady": 1, "busy": 8, "rare": 90, "late": 12}
    rows = []
    for seq in range(1, 1201):
        client = rng.choice(["steady"] * 3 + ["busy", "rare", "late"])
        clock[client] += 1 if client == "steady" else rng.randrange(most[client])
        back = rng.randrange(120) if client == "late" and rng.random() < 0.3 else 0
        path = rng.choice(["/api/leads", "/API/Auth/login?next=/", "/api/auth", "/apis", "/health"])
        rows.append((seq, BASE + dt.timedelta(seconds=30 * (clock[client] - back)), client, "GET", path))
    return rows


def one_at_a_time(rows: list[tuple], limits: dict[str, int]) -> dict:
    windows, out = {}, {}
    for seq, ts, client, _, path in rows:
        path = path.split("?")[0].lower() + "/"
        limiter = None
        for name, under in (("api", "/api/"), ("auth", "/api/auth/")):
            if limiter is None and path.startswith(under):
                end, count = windows.get((name, client), (ts, 0))
                if ts >= end:
                    end, count = ts + WINDOW, 0
                windows[name, client] = end, count + 1
                limiter = name if count + 1 > limits[name] else None
        out[seq] = client, limiter is None, limiter
    return out


@pytest.mark.parametrize("seed, at_once", [(1, 0), (2, 500_000)])
def test_quota_equals_one_request_at_a_time(spark, seed, at_once):
    rows = traffic(seed)
    got = quota.request_quota(spark.createDataFrame(rows, schemas.REQUESTS), 9, 3, at_once).collect()
    want = one_at_a_time(rows, {"api": 9, "auth": 3})
    assert len(got) == len(rows)
    assert {r["seq"]: (r["client"], r["allowed"], r["limiter"]) for r in got} == want
    assert {v[2] for v in want.values()} == {None, "api", "auth"}


def test_quota_without_requests(spark):
    assert quota.request_quota(spark.createDataFrame([], schemas.REQUESTS)).collect() == []


@pytest.mark.parametrize("at_once", [0, 3, 100])
def test_places_reached_by_doubled_steps(spark, at_once):
    # From 0 every third place is reached; 1 and 2 start no chain, and b's chain ends at once.
    steps = [("a", i, i + 3) for i in range(50)] + [("b", 7, 9)]
    got = quota.reachable(spark.createDataFrame([("a", 0), ("b", 7), ("c", 5)], "client string, at long"),
                          spark.createDataFrame(steps, "client string, at long, next long"), at_once)
    assert sorted(map(tuple, got.collect())) == [("a", i) for i in range(0, 53, 3)] + [("b", 7), ("b", 9), ("c", 5)]
