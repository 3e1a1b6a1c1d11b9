"""Row-level rules on small made-up rows, odd values included."""

import datetime as dt

from leadspark import schemas
from leadspark.operators import activity, quality, reports, search


def _logs(spark, rows):
    base = dt.datetime(2026, 3, 5, 14, 7, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(f"e{i}", "l1", "u1", action, details, base) for i, (action, details) in enumerate(rows)],
        schemas.ACTIVITY_LOGS)


def _users(spark):
    base = dt.datetime(2026, 3, 5, 14, 7, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [("u1", "Ada", "ada@x.example", "admin", True, base, base),
         ("u2", " bo", "bo@x.example", "agent", False, None, base),
         ("u3", "", "c@x.example", "owner", True, base, base)], schemas.USERS)


def test_parse_details_payloads_and_bad_text(spark):
    logs = _logs(spark, [
        ("LEAD_ASSIGNED", '{"from": null, "to": "u2"}'),
        ("LEAD_CREATED", '{"name":"Acme","status":"new","source":"web"}'),
        ("LEAD_UPDATED", '{"notes": 5, "status": "won"}'),
        ("USER_LOGOUT", None),
        ("USER_LOGIN", '{"email": "a@b.c"'),
        ("OTHER", "[1, 2]"),
        ("OTHER", '{"a": 1} trailing'),
    ])
    got = {r["id"]: r for r in activity.parse_details(logs).collect()}
    assert got["e0"]["parse_ok"] and got["e0"]["from_value"] is None
    assert got["e0"]["to_value"] == "u2"
    assert got["e1"]["name"] == "Acme" and got["e1"]["source"] == "web"
    assert got["e2"]["status"] == "won"
    assert got["e3"]["parse_ok"]
    assert [got[k]["parse_ok"] for k in ("e4", "e5", "e6")] == [False, False, False]
    assert got["e4"]["email"] is None


def test_activity_report_summary_and_timeline(spark):
    logs = _logs(spark, [
        ("STATUS_CHANGED", '{"to": "won", "from": "new"}'),
        ("LEAD_UPDATED", '{"status": "won", "notes": "x", "name": "N"}'),
        ("USER_LOGOUT", "{}"),
        ("NOTE_ADDED", None),
        ("LEAD_ASSIGNED", '{"to": "u2", "from": null}'),
    ])
    got = {r["id"]: r for r in activity.activity_report(logs, _users(spark)).collect()}
    assert got["e0"]["label"] == "Status Changed" and got["e0"]["summary"] == "new → won"
    assert got["e1"]["summary"] == "name: N, notes: x"
    assert got["e1"]["timeline"] == '{\n  "name": "N",\n  "notes": "x",\n  "status": "won"\n}'
    assert got["e2"]["summary"] == "—" and got["e2"]["timeline"] == "—"
    assert got["e3"]["label"] == "NOTE_ADDED" and got["e3"]["actor"] == "Ada"
    assert got["e4"]["summary"] == "to: u2, from: null"


def test_user_report_formats(spark):
    got = {r["id"]: r for r in activity.user_report(_users(spark)).collect()}
    assert got["u1"]["initial"] == "A" and got["u1"]["joined"] == "05 Mar 2026"
    assert got["u2"]["initial"] == " " and got["u2"]["joined"] == "-"
    assert got["u2"]["state"] == "Inactive" and got["u3"]["initial"] == ""
    assert got["u3"]["role_label"] == "owner"


def test_validation_rules(spark):
    rows = [
        (1, "  Acme\t", "A@Example.com", None, None, None, None),
        (2, "   ", "", "1234", "Website", "closed", "n" * 2001),
        (3, "x" * 101, "a@b", "a" * 31, "", "won", ""),
        (4, " Zoë　", "first.last+tag@sub.example.org", "abcde", "cold_call", None,
         "n" * 2000),
        (5, None, "no-at", None, None, None, None),
    ]
    df = spark.createDataFrame(
        [(s, dt.datetime(2026, 7, 1), "u1", n, e, p, so, st, no, None)
         for s, n, e, p, so, st, no in rows], schemas.LEAD_INTAKE)
    got = {r["seq"]: r["errors"] for r in quality.validate_leads(df, df.limit(0)).collect()}
    assert got[1] == [] and got[4] == []
    assert got[2] == ["name", "email", "phone", "source", "status", "notes"]
    assert got[3] == ["name", "email", "phone", "source"]
    assert got[5] == ["name", "email"]


def test_normalize_emails(spark):
    base = dt.datetime(2026, 1, 1)
    emails = ["First.Last+crm@GoogleMail.com", "a+b@outlook.com", "x-y@yahoo.com",
              "two@@at.example", " Keep@Example.com", None]
    leads = spark.createDataFrame(
        [(f"l{i}", " n ", e, "", None, "new", None, "u1", None, base, base)
         for i, e in enumerate(emails)], schemas.LEADS)
    got = {r["id"]: r for r in quality.normalize_contacts(leads, empty_to_null=True).collect()}
    assert got["l0"]["email"] == "firstlast@gmail.com"
    assert got["l1"]["email"] == "a@outlook.com"
    assert got["l2"]["email"] == "x@yahoo.com"
    assert got["l3"]["email"] == "two@@at.example"
    assert got["l4"]["email"] == " keep@example.com"
    assert got["l5"]["email"] is None and got["l0"]["phone"] is None
    assert got["l0"]["name"] == "n"


def test_search_wildcards_and_literal(spark):
    base = dt.datetime(2026, 1, 1)
    leads = spark.createDataFrame(
        [("l1", "Acme Corp", None, "+1 555-0100", None, "new", None, "u1", None, base, base),
         ("l3", "100% Juice", None, None, None, "won", None, "u1", None, base, base),
         ("l4", "Beta_Co", "ops@ACME.example", None, None, "lost", None, "u1", None, base, base)],
        schemas.LEADS)

    def ids(df):
        return sorted(r["id"] for r in df.collect())

    assert ids(search.search_leads(leads, "acme")) == ["l1", "l4"]
    assert ids(search.search_leads(leads, "100%")) == ["l1", "l3"]
    assert ids(search.search_leads(leads, "100%", literal=True)) == ["l3"]
    assert ids(search.search_leads(leads, "_")) == ["l1", "l3", "l4"]
    assert ids(search.search_leads(leads, "_", literal=True)) == ["l4"]
    assert ids(search.search_leads(leads, "\\_")) == ["l4"]


def test_stage_overview_zero_fill(spark):
    base = dt.datetime(2026, 1, 1)
    leads = spark.createDataFrame(
        [("l1", "a", None, None, None, "new", None, "u1", None, base, base),
         ("l2", "b", None, None, None, "new", None, "u1", None, base, base),
         ("l3", "c", None, None, None, "won", None, "u1", None, base, base),
         ("l4", "d", None, None, None, "Closed", None, "u1", None, base, base)], schemas.LEADS)
    got = [(r["status"], r["leads"], r["bar"]) for r in
           reports.stage_overview(leads).orderBy("position").collect()]
    assert got[0] == ("new", 2, 100.0) and got[5] == ("won", 1, 50.0)
    assert got[3] == ("proposal", 0, 0.0) and len(got) == 7
    empty = reports.stage_overview(leads.limit(0)).collect()
    assert all(r["bar"] == 0.0 for r in empty)
