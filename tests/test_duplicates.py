"""Groups of re-entered leads against union-find.  All contacts are made up."""

import datetime
import random
import re

from leadspark.operators import duplicates

START = datetime.datetime(2026, 1, 1)


def model(rows):
    """Groups by union-find over leads and their keys; emails here have no provider rules but case."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for lead, email, phone, _ in rows:
        find(lead)
        email, digits = (email or "").strip().lower(), re.sub("[^0-9]", "", phone or "")
        if email.count("@") == 1:
            parent[find(lead)] = find("e" + email)
        if len(digits) >= 7:
            parent[find(lead)] = find("p" + digits)
    groups = {}
    for lead, _, _, made in rows:
        groups.setdefault(find(lead), []).append((made, lead))
    return {(lead, min(own)[1], lead == min(own)[1], len(own)) for own in groups.values() if len(own) > 1 for _, lead in own}


def test_groups_equal_union_find(spark):
    pick, rows = random.Random(8), []
    name = [f"{k:06d}" for k in range(2500)]
    pick.shuffle(name)
    # A chain of 1,000 leads: each shares its email with the one before and its phone with the one after.
    for k in range(1000):
        rows.append((name[k], f" Chain{(k + 1) // 2}@Example.com\t", f"+1 555 {2_000_000 + k // 2}"))
    # One phone number on a tenth of all leads, in different spellings.
    rows += [(name[1000 + k], None, pick.choice(["555-0100-200", "(555) 0100 200", "5550100200"])) for k in range(250)]
    rows += [(name[1250 + k], f"p{pick.randrange(900)}@example.org", None) for k in range(1000)]
    odd = [None, "", "no address", "a@b@c", "123456"]
    rows += [(name[2250 + k], odd[k % 4], odd[k % 5] if k % 5 != 4 else "123-456") for k in range(250)]
    rows = [(*row, START + datetime.timedelta(minutes=pick.randrange(50))) for row in rows]
    leads = spark.createDataFrame(rows, "id string, email string, phone string, created_at timestamp")
    got = [tuple(r) for r in duplicates.duplicate_leads(leads).collect()]
    assert len(got) == len(set(got)) and set(got) == model(rows)
    assert max(r[3] for r in got) == 1000
    assert duplicates.duplicate_leads(leads.limit(0)).count() == 0


def test_provider_rules_apply_after_trimming(spark):
    rows = [("a", "Jo.Doe+x@googlemail.com ", None, START), ("b", "jodoe@gmail.com", None, START), ("c", "jo.doe@example.com", None, START)]
    leads = spark.createDataFrame(rows, "id string, email string, phone string, created_at timestamp")
    assert {tuple(r) for r in duplicates.duplicate_leads(leads).collect()} == {("a", "a", True, 2), ("b", "a", False, 2)}
