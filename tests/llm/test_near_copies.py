"""Near copies against a comparison of all pairs of texts."""

import random

import pytest

from leadspark.llm import near_copies

DOC = "doc_id long, text string, sketch string"


def model(texts, words=2, percent=80):
    """Smallest id reachable over links between any two texts, found by comparing all of them."""
    sets = {}
    for doc, text in texts:
        own = (text or "").lower().split()
        sets[doc] = {tuple(own[k:k + words]) for k in range(max(1, len(own) - words + 1))} if own else set()
    root = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and root[a] != root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {doc: low if r == high else r for doc, r in root.items()}
    return {doc: (len(sets[doc]), root[doc], root[doc] == doc) for doc in sets}


@pytest.mark.parametrize("limit", [near_copies.LIST_DOCS, 4])
def test_links_equal_all_pairs_where_others_share_parts(spark, monkeypatch, limit):
    monkeypatch.setattr(near_copies.candidate_groups, "__defaults__", (limit,))
    pick = random.Random(11)
    word = lambda: "".join(pick.choices("abcdefghijklmnop", k=5))
    base = [word() for _ in range(300)]
    texts = [(500, " ".join(base)), (501, " ".join([*base[:150], "changed", *base[151:]]))]
    # Others hold a third of the text, in pieces, and come first in every list.
    for doc in range(60):
        at = pick.randrange(200)
        texts.append((doc, " ".join([*base[at:at + 100], *(word() for _ in range(200))])))
    # Revisions that are each near the last one only.
    long = [word() for _ in range(700)]
    texts += [(600 + k, " ".join(long[10 * k:10 * k + 200])) for k in range(40)]
    texts += [(700, None), (701, ""), (702, "One"), (703, "one"), (704, "one two"), (705, "x y z a b"), (706, "x y z a c")]
    pick.shuffle(texts)
    got = near_copies.near_copies(spark.createDataFrame([(d, t, "clash") for d, t in texts], DOC), words=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == model(texts)
    assert len(got) == len(texts)


def test_empty_table_and_repeated_ids(spark):
    assert near_copies.near_copies(spark.createDataFrame([], DOC)).count() == 0
    rows = spark.createDataFrame([(1, "a b c d e f", ""), (1, "a b c d e f", ""), (None, "a b c d e f", "")], DOC)
    got = near_copies.near_copies(rows).collect()
    assert sorted((r["doc_id"] or 0, r["kept"]) for r in got) == [(0, True), (1, True), (1, True)]
