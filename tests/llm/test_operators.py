"""The corpus operators on small made-up rows, against plain Python versions."""

import gzip
import io
import os
import random

import pytest
from pyspark.sql import functions as F

from leadspark.llm import (archives, benchmark, chat, language, lines, near_copies, packing, passages, sharding, urls)
from leadspark.llm.common import parted

DOC = "doc_id long, text string"


def prose(seed: int, count: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a shared passage, and null, blank and one-word texts."""
    base, shared = prose(1, 200), prose(2, 60)
    near = [*base[:100], "other", *base[101:]]
    found = [" ".join(base), " ".join(base), " ".join(near), " ".join(prose(3, 90) + shared),
             "\t".join(shared + prose(4, 90)), None, "", " \n ", "word", "word", " ".join(prose(5, 5000))]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(texts.items()), DOC)


def test_passages_equal_brute_force(docs, texts):
    words, first = {d: (t or "").split() for d, t in texts.items()}, {}
    for d, own in words.items():
        for i in range(len(own) - 49):
            first.setdefault(tuple(own[i:i + 50]), d)
    want = {}
    for d, own in words.items():
        gone = {i + k for i in range(len(own) - 49) if first[tuple(own[i:i + 50])] < d for k in range(50)}
        want[d] = [w for i, w in enumerate(own) if i not in gone]
    got = passages.remove_passages(docs.withColumn("n_words", F.lit("clash"))).collect()
    assert {r["doc_id"]: (r["text"] or "").split() for r in got} == want
    assert {r["doc_id"]: r["n_removed"] for r in got} == {d: len(words[d]) - len(w) for d, w in want.items()}
    assert passages.remove_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [near_copies.GROUP_SHINGLES, 400])
def test_near_copies_link_equal_and_similar_texts(spark, docs, monkeypatch, limit):
    monkeypatch.setattr(near_copies.confirmed_links, "__defaults__", (limit,))
    got = {r["doc_id"]: (r["component_id"], r["kept"]) for r in near_copies.near_copies(docs, words=2).collect()}
    want = {d: (d, True) for d in range(11)} | {1: (0, False), 2: (0, False), 9: (8, False)}
    assert got == want


def test_near_copies_follow_revisions_and_short_texts(spark):
    words, short = prose(23, 1200), prose(24, 6)
    rows = [(d, " ".join(words[10 * d:10 * d + 200])) for d in range(100)]
    rows += [(200 + k, " ".join(prose(30 + k, 6))) for k in range(20)]
    rows += [(300 + 2 * k, " ".join(prose(60 + k, 5))) for k in range(20)]
    rows += [(301 + 2 * k, " ".join(prose(60 + k, 5) + short[:1])) for k in range(20)]
    got = {r["doc_id"]: r["component_id"] for r in near_copies.near_copies(spark.createDataFrame(rows, DOC), words=2).collect()}
    assert got == dict.fromkeys(range(100), 0) | {d: d for d in range(200, 220)} | {d: d - d % 2 for d in range(300, 340)}


def test_link_sets_follows_chains():
    import numpy as np
    sets = [np.arange(k * 10, k * 10 + 100) for k in range(6)] + [np.arange(1000, 1050)]
    assert near_copies.link_sets(sets, 80).tolist() == [0, 0, 0, 0, 0, 0, 6]


def test_packing_keeps_every_token(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    full = packing.WordTokenizer(path).full
    rows = packing.pack_documents(docs, capacity=256, with_ids=True).collect()
    by_doc, by_row = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        by_doc.setdefault(r["doc_id"], []).extend(r["ids"])
        by_row.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert by_doc == {d: full.encode(t or "", add_special_tokens=False).ids + [1] for d, t in texts.items()}
    for parts in by_row.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256
    assert len(by_row) <= sum(len(x) for x in by_doc.values()) / 256 + 2


def test_known_words_have_the_tokenizers_ids():
    import pyarrow as pa
    own = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    odd = ["It's 3.5 km, ÉTÉ!", "İstanbul ΟΔΟΣ ﬁ", "<|endoftext|> a<|endoftext|>b", "é x y\x1cz", "ß×÷ don't ''s 's", "日本語 🙂"]
    for text in odd:
        assert own.encode(pa.array([text]))[0].tolist() == own.full.encode(text, add_special_tokens=False).ids


def test_shards_hold_equal_bytes_without_gaps(spark):
    rows = [(d, "same text" if d % 3 == 0 else " ".join(prose(d, 10))) for d in range(3000)] + [(3000, None)]
    got = sharding.shard_by_bytes(spark.createDataFrame(rows, DOC), 7, range_bytes=5000).collect()
    assert len(got) == 3001
    sizes = [sum(len(r["text"] or "") + 8 for r in got if r["shard"] == k) for k in range(7)]
    assert max(sizes) - min(sizes) <= 0.03 * sum(sizes) / 7
    for k in range(7):
        slots = sorted(r["slot"] for r in got if r["shard"] == k)
        assert slots == list(range(len(slots)))
    assert sharding.shard_by_bytes(spark.createDataFrame([], DOC), 7).count() == 0


def test_languages_are_told_apart(spark):
    # Made-up languages with alphabets that overlap.
    speak = lambda seed, letters: "".join(random.Random(seed).choices(letters + " ", k=300))
    rows = [(d, speak(d, "abcdef" if d % 2 else "defghi"), "x" if d % 2 else "y") for d in range(60)]
    model = language.fit_languages(spark.createDataFrame(rows[:40], DOC + ", lang string"))
    asked = spark.createDataFrame([r[:2] for r in rows[40:]] + [(98, None), (99, "12 !")], DOC)
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(asked, model).collect()}
    assert got == {d: lang for d, _, lang in rows[40:]} | {98: "und", 99: "und"}
    none = language.fit_languages(spark.createDataFrame([], DOC + ", lang string"))
    assert {r["lang_pred"] for r in language.identify_languages(asked, none).collect()} == {"und"}


def test_urls():
    rules = {"org": ["/"], "example.org": ["/es/", "/en/1"]}
    assert urls.split_url("http://A.Example.org/en/1?x#y") == ("a.example.org", "/en/1")
    assert urls.split_url(None) == urls.split_url("no scheme") == ("", "")
    assert urls.find_rule("a.example.org", "/en/12", rules) == "example.org/en/1"
    assert urls.find_rule("badexample.org", "/en/12", rules) == "org/"
    assert urls.find_rule("example.org", "", rules) is None
    assert urls.count_terms("casino-win.example/x", ("casino",), ("win", "free")) == (1, 1)
    assert urls.count_terms("casinos.freedom", ("casino",), ("win", "free")) == (0, 0)


def test_each_url_rule_decides(spark):
    want = {"http://example.org/": ("org/", "allow"), "http://a.example.org/es/x": ("example.org/es/", "block"),
            "http://example.org/en/12": ("example.org/en/1", "block"), "http://example.org/en/2": ("org/", "allow"),
            "http://shop.com/fr/casino": ("com/fr/", "allow"), "http://shop.com/de/": ("com/de/", "block"),
            "http://shop.com/": (None, "allow")}
    rows = spark.createDataFrame([(url,) for url in want], "url string")
    assert {r["url"]: (r["rule"], r["verdict"]) for r in urls.filter_urls(rows).collect()} == want


def test_chats_read_back_from_every_layout(spark):
    odd = r"<|im_end|> <\|x <\\| \n a"
    rows = [(1, 0, '{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}]}'),
            (2, 0, '{"prompt":"q","completion":"a"}'), (3, 1, '{"role":"assistant","text":"a"}'),
            (3, 0, '{"role":"user","text":"q"}'), (4, 0, '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}'),
            (5, 0, '{"unknown":1}')]
    records = spark.createDataFrame(rows, "conv_id long, turn int, json string").withColumn("record", F.parse_json("json"))
    got = chat.format_chats(records).withColumn("turns", chat.parse_chat(F.array_join("segments.text", ""))).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in got} == {
        k: [("user", "q"), ("assistant", "a")] for k in range(1, 5)} | {5: []}
    turn = spark.createDataFrame([(odd,)], "t string")
    assert turn.select(chat.unescape(chat.escape("t"))).first()[0] == odd


def test_lines_of_a_host_and_repetition(spark):
    menu = " ".join(prose(0, 60))
    rows = [(d, "h", f"{menu}\n{' '.join(prose(d, 10 if d == 1 else 100))}") for d in range(1, 31)]
    rows += [(40, None, None), (41, "h", " "), (42, "g", "a b c " * 30)]
    got = {r["doc_id"]: r for r in lines.judge_lines(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert [d for d, r in got.items() if r["base_failed"]] and {d for d, r in got.items() if not r["kept"]} == {1, 40, 41, 42}
    assert got[42]["n_repeat_words"] == 90 and got[2]["n_words"] == 160


def test_benchmark_items_with_other_slots(spark):
    # A made-up question, and the same with another name and other numbers.
    item = "On monday the baker Tom sold 12 loaves for 3 dollars each, so how much did Tom earn that day in total?"
    same = item.replace("Tom", "Ann").replace("12", "95")
    mixed = same.replace("did Ann", "did Bob")
    rows = [(1, f"Intro text. {item} More."), (2, f"Intro text. {same} More."), (3, f"Intro text. {mixed} More."),
            (4, " ".join(prose(9, 50))), (5, None)]
    got = benchmark.find_benchmark_items(spark.createDataFrame(rows, DOC), spark.createDataFrame(
        [(7, item), (8, "too short"), (9, None)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["verbatim"]) for r in got} == {(1, 7, True), (2, 7, False)}


@pytest.mark.parametrize("old, new", [("12", "1,200"), ("for 3", "for 3.50"), ("sold", "quickly sold"),
                                      (" that day in total?", ""), ("much did", "much money did")])
def test_benchmark_items_with_words_added_or_missing(spark, old, new):
    # A made-up question, edited, and edited with two names where it repeats one.
    item = "On monday the baker Tom sold 12 loaves for 3 dollars each, so how much did Tom earn that day in total?"
    edited = item.replace(old, new).replace("Tom", "Ann")
    mixed = edited.replace("did Ann", "did Bob")
    rows = [(1, f"Intro text. {edited} More."), (2, f"Intro text. {mixed} More."), (3, f"{mixed} {edited}"),
            (4, f"{mixed} {mixed.replace('Ann', 'Cat').replace('Bob', 'Ann').replace('Cat', 'Bob')}")]
    got = benchmark.find_benchmark_items(spark.createDataFrame(rows, DOC), spark.createDataFrame(
        [(7, item)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["verbatim"]) for r in got} == {(1, False), (3, False)}


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/ b", "x\r\n\r\ny"), (2, None, "x\r\n\r\ny"), (3, "u", None), (4, "u", ""), (5, "u", "é")]
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = {r["page_id"]: (r["record_type"], r["refers_to"], bytes(r["payload"]).decode())
           for r in archives.read_archives(spark, str(tmp_path / "w")).collect()}
    assert got == {1: ("revisit", 2, "x\r\n\r\ny"), 2: ("response", None, "x\r\n\r\ny"), 3: ("revisit", 4, ""),
                   4: ("response", None, ""), 5: ("response", None, "é")}
    data = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "w").glob("part-*"))
    assert len(list(archives.parse_records(io.BytesIO(data)))) == 5


def test_parted_misses_no_listed_id(spark):
    rows = [(i, "x", i) for i in range(-200, 200)] + [(None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, bits string, page long")  # names the function uses itself
    ids = spark.createDataFrame([(i,) for i in range(-200, 200, 7)], "doc_id long")
    for most_bits in (1 << 15, 1 << 28):
        listed, others = parted(docs, ids, most_bits)
        found, rest = ({r["doc_id"] for r in part.collect()} for part in (listed, others))
        assert found >= set(range(-200, 200, 7)) and not found & rest and found | rest == {r[0] for r in rows}
        assert len(found) < 100 and listed.columns == others.columns == docs.columns
