"""Reports on the leads' history, on small made-up rows."""

import datetime as dt

import pytest

from leadspark import schemas
from leadspark.operators import history


def _at(day, hour=0):
    return dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day - 1, hours=hour)


@pytest.fixture(scope="module")
def leads(spark):
    def lead(id, status, owner, source="web"):
        return {"id": id, "name": id, "status": status, "assigned_to": owner, "created_by": "u1", "source": source,
                "created_at": _at(1), "updated_at": _at(1)}

    rows = [lead("a", "won", "u1"), lead("b", "lost", None), lead("c", "new", "gone", None), lead("d", "won", "u2"),
            lead("e", "contacted", None, "")]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schemas.LEADS) for r in rows], schemas.LEADS)


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame([("u1", "Ada", "a@x.example", "admin", True, _at(1), _at(1)),
                                  ("u2", "Bo", "b@x.example", "agent", False, _at(1), _at(1))], schemas.USERS)


@pytest.fixture(scope="module")
def logs(spark):
    rows = [("1", "a", "u1", "LEAD_CREATED", '{"status":"new"}', _at(1)),
            ("3", "a", "u1", "STATUS_CHANGED", '{"from":"lost","to":"won"}', _at(3, 12)),
            ("2", "a", "u1", "STATUS_CHANGED", '{"from":"new","to":"lost"}', _at(3, 12)),
            ("4", "a", "u1", "STATUS_CHANGED", '{"from":null,"to":"new"}', _at(9)),
            ("5", "b", "u2", "LEAD_CREATED", '{"status":"new"}', _at(1)),
            ("6", "b", "u2", "LEAD_ASSIGNED", '{"from":null,"to":"u2"}', _at(2)),
            ("7", "nowhere", "u2", "STATUS_CHANGED", '{"from":"new","to":"won"}', _at(2)),
            ("8", "c", None, "LEAD_CREATED", '{"stat', _at(50)),
            ("9", None, "u1", "LEAD_DELETED", "{}", _at(3)),
            ("10", "d", "u9", "lead_updated", None, _at(3))]
    return spark.createDataFrame(rows, schemas.ACTIVITY_LOGS)


def _rows(df):
    return {tuple(r) for r in df.collect()}


def _time(value):
    return value.astimezone().replace(tzinfo=None)


def test_status_history_starts_at_creation_and_chains(leads, logs):
    made, changed = _time(_at(1)), _time(_at(3, 12))
    assert _rows(history.status_history(leads, logs)) == {
        ("a", 1, "new", made, changed), ("a", 2, "lost", changed, changed), ("a", 3, "won", changed, None),
        ("b", 1, "lost", made, None), ("c", 1, "new", made, None), ("d", 1, "won", made, None),
        ("e", 1, "contacted", made, None)}


def test_conversion_report_leaves_unlogged_wins_out_of_the_mean(leads, logs):
    month = dt.date(2026, 5, 1)
    assert _rows(history.conversion_report(leads, logs)) == {
        (month, "web", 3, 2, 1, 2 / 3, 2.5), (month, None, 1, 0, 0, None, None), (month, "", 1, 0, 0, None, None)}


def test_stale_leads_start_after_the_whole_period(leads, logs, users):
    assert _rows(history.stale_leads(leads, logs, users, _at(31, 1))) == {("e", None, None, _time(_at(1)), 30, 1)}
    assert not _rows(history.stale_leads(leads, logs, users, _at(31)))
    assert _rows(history.stale_leads(leads, logs, users, _at(90), days=39)) == {
        ("c", "gone", None, _time(_at(50)), 40, 1), ("e", None, None, _time(_at(1)), 89, 1)}


def test_audit_drift_names_each_disagreement(leads, logs):
    assert _rows(history.audit_drift(leads, logs)) == {
        ("a", "status", "new", "won"), ("b", "status", "new", "lost"), ("b", "owner", "u2", None),
        ("d", "not_logged", None, None), ("e", "not_logged", None, None)}


def test_agent_activity_counts_known_users_and_exact_actions(logs, users):
    day = lambda n: dt.date(2026, 5, n)
    assert _rows(history.agent_activity_summary(logs, users)) == {
        ("u1", "Ada", "admin", day(1), 1, 0, 0, 0), ("u1", "Ada", "admin", day(3), 0, 0, 2, 1),
        ("u1", "Ada", "admin", day(9), 0, 0, 1, 0), ("u2", "Bo", "agent", day(1), 1, 0, 0, 0),
        ("u2", "Bo", "agent", day(2), 0, 0, 1, 0)}


def test_page_headers_past_the_end_and_without_rows(logs, users):
    assert _rows(history.page_headers(users, logs, role="owner", activity_page=9, activity_limit=3)) == {
        ("users", 0, 1, 20, 0), ("activity", 10, 9, 3, 4)}


def test_quota_offenders_rank_within_day_and_quota(spark):
    requests = spark.createDataFrame([(i, _at(1, 23 + i // 4)) for i in range(8)] * 2, "seq long, ts timestamp")
    decisions = spark.createDataFrame(
        [(0, "x", False, "api"), (1, "y", False, "api"), (2, "y", False, "api"), (3, "z", True, None),
         (4, "y", False, "api"), (5, "x", False, "api"), (6, "x", False, "auth"), (7, "x", True, None)],
        "seq long, client string, allowed boolean, limiter string")
    first, second = dt.date(2026, 5, 1), dt.date(2026, 5, 2)
    assert _rows(history.quota_offenders(requests, decisions)) == {
        (first, "api", "y", 2, 1), (first, "api", "x", 1, 2), (second, "api", "x", 1, 1), (second, "api", "y", 1, 2),
        (second, "auth", "x", 1, 1)}
