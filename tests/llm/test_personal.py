"""Personal data against plain regular expressions, and identifiers learned from their company.

All names, numbers and addresses here are made up for the tests.
"""

import re

from leadspark.llm import personal

DOC = "doc_id long, text string, uid string, base int"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def checksum(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": all(int(p) < 256 for p in found.split(".")) if kind == "ip" else None,
            "card": 14 <= len(digits) <= 19 and checksum(digits), "phone": 10 <= len(digits) <= 15}[kind]


def plain_spans(text):
    return sorted((m.start(), k, m.end()) for k, (kind, form) in enumerate(PLAIN.items())
                  for m in re.finditer(form, text or "") if valid(kind, m[0]))


def found(spark, texts):
    docs = spark.createDataFrame([(k, t, "clash", 1) for k, t in enumerate(texts)], DOC)
    rows = personal.find_personal_data(docs).collect()
    assert len(rows) == len(texts)
    return {r["doc_id"]: r for r in rows}


def test_known_formats_equal_plain_expressions(spark):
    texts = ["é write to a.b@c.example.com_d@e.example.org, or 10.0.0.255 not 10.0.0.256 nor 1.2.3.4.5.6.7.8",
             "4111 1111 1111 1111 and 4111-1111-1111-1112, +1 (201) 555-0123 😀 +44 20 7946 0958", "+1 +2 +3", None, "", " ",
             "x" * 10_000, "1" * 5_000, "8.8.8.8 " * 3000, "a@b", "a@b.c@d.e", "0000.0001.02.3", "1 2 3 4 5 6 7 8 9 0 1 2 3 4"]
    rows = found(spark, texts)
    for k, text in enumerate(texts):
        assert [tuple(s) for s in rows[k]["base"]] == plain_spans(text), text and text[:50]
        assert set(rows[k]["base"]) <= set(rows[k]["spans"])
    empty = spark.createDataFrame([], DOC)
    assert personal.find_personal_data(empty).count() == 0


def test_context_and_form_reveal_unseen_identifiers(spark):
    numbers = [f"+1 (201) 555-{k:04d}" for k in range(100, 112)]
    texts = [f"Please dial {n} today." for n in numbers]
    hidden, joined = "Please dial 0171-55501 today.", f"See {numbers[0]} 4111111111111111 there."
    other = "Order 0171-99999 has been sent, version 3.0.12345 of 20240101."
    rows = found(spark, [*texts, hidden, joined, other])
    text = lambda k, t: [t[s["start"]:s["end"]] for s in rows[k]["spans"]]
    assert text(12, hidden) == ["0171-55501"]
    assert text(13, joined)[0] == numbers[0] and not rows[13]["base"]
    assert text(14, other) == []
    assert all(text(k, t) == [numbers[k]] for k, t in enumerate(texts))
