"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from leadspark.llm import variants


def apart(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def model(texts):
    count = Counter(w for t in texts for w in variants.re.findall("[A-Za-zÀ-ÿ]+", variants.lower_ascii(t or "")) if len(w) >= 6)
    count = {w: n for w, n in count.items() if n >= 5}
    near = {w: [x for x in count if apart(w, x)] for w in count}
    top = {w: min(x, key=lambda y: (-count[y], y)) for w, x in near.items() if x}
    form = {w: x for w, x in top.items() if count[x] >= 5 * count[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {w: (form.get(w), root(w), n, len(near[w]), count.get(form.get(w))) for w, n in count.items()}


def grouped(spark, texts):
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    rows = variants.group_variants(docs).collect()
    assert len({r["word"] for r in rows}) == len(rows)
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}


def test_variants_equal_all_pairs(spark):
    pick, words = random.Random(5), []
    for _ in range(60):
        word = "".join(pick.choices("abé", k=pick.randint(6, 9)))
        for n in (700, 120, 20, 5):
            words += [word] * n
            at = pick.randrange(len(word))
            word = pick.choice([word[:at] + word[at + 1:], word[:at] + pick.choice("abé") + word[at:], word[:at] + "c" + word[at + 1:]])
    # Repeated letters, ties, capitals and a very long word.
    words += ["aaaaaaa"] * 5 + ["aaaaaa"] * 25 + ["bbbbbbc", "bbbbbbd"] * 30 + ["bbbbbbe"] * 6 + ["Überall", "überall"] * 5 + ["z" * 3000] * 5
    pick.shuffle(words)
    texts = [" ".join(words[k::9]) for k in range(9)] + [None, "", "short w0rds", "one-off"]
    want = model(texts)
    assert sum(w[0] is not None for w in want.values()) > 40
    assert grouped(spark, texts) == want


def test_no_words_give_no_rows(spark):
    assert grouped(spark, [None, "too few letters"]) == {}
    assert grouped(spark, ["single" for _ in range(5)]) == {"single": (None, "single", 5, 0, None)}


def test_cheapest_pair_is_disjoint():
    pick = random.Random(3)
    for _ in range(200):
        places = sorted(pick.sample(range(9), 4))
        cost = [pick.randrange(5) for _ in places]
        best = min(cost[i] + cost[k] for i in range(4) for k in range(4) if places[k] - places[i] >= 2)
        one, two = variants.disjoint_pair(places, cost)
        assert two - one >= 2 and cost[places.index(one)] + cost[places.index(two)] == best
