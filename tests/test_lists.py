"""Lead lists, pages and lookups as different viewers see them, on small made-up rows."""

import datetime as dt

import pytest

from leadspark import schemas
from leadspark.operators import search

START = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
#: id, name, status, source, owner; created an hour apart, l3 and l4 at the same time.
LEADS = [("l1", "Ann", "new", "web", "a1"), ("l2", "bea", "won", None, "a2"), ("l3", "Cy", "new", "web", None),
         ("l4", "Dan", "lost", "ads", "a1"), ("l5", "Eve", "new", "ads", "gone"), ("l6", "Anna", "odd", "web", "a1")]
HOURS = {"l1": 1, "l2": 2, "l3": 3, "l4": 3, "l5": 5, "l6": 0}


@pytest.fixture(scope="module")
def users(spark):
    people = [("a1", "agent", True), ("a2", "agent", False), ("m1", "manager", True)]
    return spark.createDataFrame([(id, id.upper(), f"{id}@x.example", role, active, START, START)
                                  for id, role, active in people], schemas.USERS)


@pytest.fixture(scope="module")
def leads(spark):
    rows = [{"id": id, "name": name, "status": status, "source": source, "assigned_to": owner, "created_by": "m1",
             "created_at": START + dt.timedelta(hours=HOURS[id]), "updated_at": START} for id, name, status, source, owner in LEADS]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schemas.LEADS) for r in rows], schemas.LEADS)


def _ids(df):
    rows = sorted(df.collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    return [r["id"] for r in rows]


@pytest.mark.parametrize("viewer, options, want", [
    ("m1", {}, ["l5", "l3", "l4", "l2", "l1", "l6"]),
    ("m1", {"page": 2, "limit": 4}, ["l1", "l6"]),
    ("m1", {"page": 3, "limit": 4}, []),
    ("a1", {}, ["l4", "l1", "l6"]),
    ("m1", {"sort_by": "name", "sort_order": "asc"}, ["l1", "l6", "l3", "l4", "l5", "l2"]),
    ("m1", {"sort_by": "source", "sort_order": "ASC"}, ["l4", "l5", "l1", "l3", "l6", "l2"]),
    ("m1", {"sort_by": "source"}, ["l2", "l1", "l3", "l6", "l4", "l5"]),
    ("m1", {"sort_by": "phone", "term": "AN"}, ["l4", "l1", "l6"]),
    ("m1", {"status": "new", "source": "web"}, ["l3", "l1"]),
])
def test_pages_of_leads(leads, users, viewer, options, want):
    assert _ids(search.list_leads(leads, users, viewer, **options)) == want


def test_listed_names_and_paging_header(leads, users):
    row = {r["id"]: r for r in search.list_leads(leads, users, "m1").collect()}
    assert [(row[i]["assigned_to_name"], row[i]["assigned_to_email"], row[i]["created_by_name"]) for i in ("l1", "l3", "l5")] == [
        ("A1", "a1@x.example", "M1"), (None, None, "M1"), (None, None, "M1")]
    header = lambda **options: tuple(search.page_info(leads, users, "m1", **options).first())
    assert header(page=2, limit=4) == (6, 2, 4, 2, 5, 6)
    assert header(page=3, limit=4) == (6, 3, 4, 2, 0, 0)
    assert header(term="nobody") == (0, 1, 10, 0, 0, 0)
    for wrong in ({"page": 0}, {"limit": 101}, {"sort_order": "up"}):
        with pytest.raises(ValueError):
            search.list_leads(leads, users, "m1", **wrong)


def test_recent_leads(leads, users):
    assert _ids(search.recent_leads(leads, users, "m1")) == ["l5", "l3", "l4", "l2", "l1"]
    assert _ids(search.recent_leads(leads, users, "a1")) == ["l4", "l1", "l6"]


def test_lookups_name_the_first_reason_that_applies(spark, leads, users):
    asked = {("m1", "l1"): "ok", ("a1", "l1"): "ok", ("a1", "l2"): "forbidden", ("a1", "l3"): "forbidden",
             ("a1", "none"): "not_found", ("a2", "l2"): "unauthorized", ("who", "none"): "unauthorized"}
    pairs = spark.createDataFrame([*asked, ("m1", "l1")], "viewer_id string, lead_id string")
    rows = search.lookup_leads(leads, users, pairs).collect()
    assert len(rows) == len(asked) and {(r["viewer_id"], r["lead_id"]): r["outcome"] for r in rows} == asked
    assert {(r["name"], r["status"], r["assigned_to_name"], r["created_by_email"]) for r in rows if r["outcome"] == "ok"} == {
        ("Ann", "new", "A1", "m1@x.example")}
    assert {tuple(r)[3:] for r in rows if r["outcome"] != "ok"} == {(None,) * 6}
