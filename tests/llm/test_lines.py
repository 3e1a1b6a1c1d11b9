"""Line rules against a plain model of the same rules."""

import collections
import random
import re

from leadspark.llm import lines

COLUMNS = "doc_id long, source string, text string, kept int, lines string"
WORDS = r"[^\x20\x09-\x0D]+"


def made_up_documents():
    """Texts of random words; host h repeats a menu and a notice with changing numbers, host g few lines."""
    rng = random.Random(5)
    line = lambda count: " ".join(rng.choice("abcdefghij") + str(rng.randrange(900)) + "x" for _ in range(count))
    menu, long_notice = line(12), line(70)
    rows = []
    for d in range(60):
        own = "\n".join(line(20) for _ in range(rng.choice([2, 5])))
        parts = [menu.upper() if d % 2 else menu + " ", "", own, f"Copyright {1960 + d}"]
        if d % 3 == 0:
            parts.insert(2, long_notice)
        rows.append((d, "h" if d < 40 else "g" if d < 55 else None, "\n".join(parts)))
    rows += [(100, "h", None), (101, "h", ""), (102, None, " \n\t\n"), (103, "g", "a b c " * 40), (104, "h", "\n".join([menu] * 9)),
             (105, "g", " ".join(line(1) for _ in range(200_000))), rows[0], (1, "h", rows[2][2])]
    return rows


def judged(rows, share, least, most):
    plain = lambda x: re.sub(r"\s+", " ", re.sub(r"\d", "0", x.lower())).strip(" ")
    docs, held = collections.Counter(r[1] for r in rows), collections.Counter()
    for _, host, text in rows:
        held.update({(host, plain(x)) for x in (text or "").split("\n") if re.search(WORDS, x)})
    often = {k for k, n in held.items() if n > least and (n > share * docs[k[0]] or n > most)}
    out = []
    for doc, host, text in rows:
        clean = None if text is None else "\n".join(
            x for x in text.split("\n") if not re.search(WORDS, x) or (host, plain(x)) not in often)
        found = re.findall(WORDS, text or "")
        windows = collections.defaultdict(list)
        for i in range(len(found) - 2):
            windows[tuple(found[i:i + 3])].append(i)
        again = len({i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)})
        failed = len(found) < 50 or 100 * again > 50 * len(found)
        left = len(re.findall(WORDS, clean or ""))
        out.append((doc, clean, len(found), again, failed, left,
                    not failed and left >= 50 and 2 * len(clean) >= len(text)))
    return sorted(out, key=str)


def test_frequent_lines_are_removed_and_the_rest_is_judged(spark):
    rows = made_up_documents()
    df = spark.createDataFrame([(*r, 7, "own") for r in rows], COLUMNS)
    for share, least, most in [(0.5, 10, 1000), (0.9, 10, 12), (0.01, 1000, 1000)]:
        got = lines.judge_lines(df, share, least, most).select(
            "doc_id", "clean_text", "n_words", "n_repeat_words", "base_failed", "n_left", "kept").collect()
        want = judged(rows, share, least, most)
        assert sorted(map(tuple, got), key=str) == want
        if least == 10:
            assert any(n >= 50 and not failed and not kept for _, _, n, _, failed, _, kept in want)


def test_no_documents(spark):
    assert lines.judge_lines(spark.createDataFrame([], COLUMNS)).collect() == []
