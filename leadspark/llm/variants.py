"""Spelling variants: rare words one letter away from a much more frequent word.

Two words one edit apart share at least one of any two disjoint bigrams.  Each
word's two pivots are disjoint bigrams among its rarest ones, chosen by dynamic
programming.  They are looked up among the rarest bigrams of the other words.
A pivot that survives the edit keeps its distance from one end of the word and
all letters up to that end, and so does one half of what is left.  These
position limits leave few candidates, which are then compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import blocks, stored

#: Letters of words: basic Latin, and the range that holds the accented ones.
LETTERS = "A-Za-zÀ-ÿ"
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 300_000


def lower_ascii(text: str) -> str:
    """``text`` with only A to Z in lower case."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, letters: int = 6, least: int = 5) -> DataFrame:
    """``word`` and ``n`` of all words with enough letters and occurrences.

    Words are whole runs of letters with A to Z in lower case.  Null texts hold none.
    """
    runs = re.compile(f"[{LETTERS}]{{{letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                                  ["word", "n"])
        for block in blocks(batches, "text"):
            for text in block.column("text").to_pylist():
                found.update(m[0] for m in runs.finditer(lower_ascii(text or "")))
            if len(found) > HELD_WORDS:
                yield rows()
                found.clear()
        yield rows()

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def disjoint_pair(places: list[int], cost: list[int]) -> tuple[int, int]:
    """The two cheapest of the rising ``places`` that are two or more apart."""
    best, cheapest, behind = None, None, 0
    for k, place in enumerate(places):
        while places[behind] <= place - 2:
            if cheapest is None or cost[behind] < cost[cheapest]:
                cheapest = behind
            behind += 1
        if cheapest is not None and (best is None or cost[cheapest] + cost[k] < best[0]):
            best = cost[cheapest] + cost[k], places[cheapest], place
    return best[1:]


class Keys:
    """Hashes of a word's outer letters, without a stretch in which the edit lies."""

    def __init__(self, word: str):
        self.size = len(word)
        self.left, self.right = [0], [0]
        for one, other in zip(word, reversed(word)):
            self.left.append(hash((self.left[-1], ord(one))))
            self.right.append(hash((self.right[-1], ord(other))))

    def around(self, start: int, end: int, of: int) -> set[int]:
        """Keys for an edit between ``start`` and ``of - end`` letters, in a word of ``of`` letters.

        The edit lies in one half of that stretch, so the other half is equal.
        ``end`` counts letters from the word's end.
        """
        half = (of - start - end) // 2
        outer = (start + half, end), (start, of - start - half)
        return {hash((of, a, self.left[a], b, self.right[b])) for a, b in outer if half >= 0 and a + b <= self.size}


def gram_keys(words: DataFrame, frequency: dict[str, int]) -> DataFrame:
    """Keys of each word's pivots and of its rarest bigrams: ``key word n last pivot``."""
    rank = {gram: k for k, gram in enumerate(sorted(frequency, key=lambda g: (frequency[g], g)))}

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                grams, own = [rank[word[k:k + 2]] for k in range(len(word) - 1)], Keys(word)
                three = sorted(range(len(grams)), key=lambda k: (grams[k], k))[:3]
                last = grams[three[2]]
                one, two = disjoint_pair(sorted(three), [frequency[word[k:k + 2]] for k in sorted(three)])
                size = len(word)
                found += [(key, word, n, last, True) for key in own.around(one + 2, 0, size) | own.around(0, size - two, size)]
                index = {key for k, gram in enumerate(grams) if gram <= last for of in (size - 1, size, size + 1)
                         for key in own.around(k + 2, 0, of) | own.around(0, size - k, of)}
                found += [(key, word, n, last, False) for key in index]
            columns = zip(*found) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.bool_()))], ["key", "word", "n", "last", "pivot"])

    return words.select("word", "n").mapInArrow(keys, "key long, word string, n long, last int, pivot boolean")


def near_words(words: DataFrame) -> DataFrame:
    """``word n near near_n`` for each ordered pair of distinct words one edit apart.

    ``words`` has ``word``, of four letters or more, and ``n``.  All bigrams
    of a limited alphabet fit on the driver; nothing else is gathered there.
    """
    grams = words.select(F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.char_length("word") - 1), lambda k: F.substr("word", k, F.lit(2))))).alias("gram"))
    keys = stored(gram_keys(words, {r["gram"]: r["n"] for r in grams.groupBy("gram").agg(F.count("*").alias("n")).collect()}),
                  "word-keys")
    pivots = keys.where("pivot").select("key", "word", "n", "last")
    others = keys.where("not pivot").select("key", F.col("word").alias("near"), F.col("n").alias("near_n"),
                                            F.col("last").alias("near_last"))
    pairs = pivots.join(others, "key").where((F.col("last") <= F.col("near_last")) & (F.levenshtein("word", "near", 1) == 1))
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*").distinct()


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts at ``word``.

    Each pass doubles the steps taken.  A form is several times as frequent
    as its word, so chains are short and hold no ring.
    """
    while True:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = stored(forms.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if forms.where("moved").isEmpty():
            return forms.select("word", "root")
        forms = forms.select("word", "root")


def group_variants(docs: DataFrame, letters: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """The usual form of every word of ``docs``.

    A word's ``form`` is the most frequent word one edit away (of equals, the
    first in code-point order) if that is at least ``times`` as frequent, else
    null.  ``root`` is where following the forms ends.  ``n``, ``n_near`` and
    ``form_n`` count the word, its near words and its form.  Only the
    column ``text`` is used.  Without words the result is empty.
    """
    if letters < 4:
        raise ValueError("words need four letters for two disjoint bigrams")
    words = stored(count_words(docs, letters, least), "words")
    best = near_words(words).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("word"))).alias("top"))
    enough = -F.col("top.order") >= times * F.col("n")
    near = stored(best.select("word", "n_near", F.when(enough, F.col("top.word")).alias("form"),
                              F.when(enough, -F.col("top.order")).alias("form_n")), "near-words")
    roots = follow(near.where("form is not null").select("word", F.col("form").alias("root")))
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))

