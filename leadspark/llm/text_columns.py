"""Column expressions over the words and lines of texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import BLANKS

BLANK_SIGNS = " \t\n\x0b\f\r"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The runs of anything but ASCII blanks; none for null."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANK_SIGNS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"{BLANKS}+"))


def lines(text: Column) -> Column:
    """The lines that hold a word, as they are; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(BLANK_SIGNS)) != "")


def repeated_words(found: Column, window: int = 3) -> Column:
    """How many words lie in a window of words that occurs twice or more."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def count(s: Column) -> Column:
            again = F.filter(s, lambda x, i: ((i > 0) & (F.get(s, i - 1)["h"] == x["h"]))
                             | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))
            return let(F.sort_array(F.transform(again, lambda x: x["i"])), lambda at: F.aggregate(
                F.transform(at, lambda p, k: F.when(k == 0, window).otherwise(F.least(F.lit(window), p - F.get(at, k - 1)))),
                F.lit(0), lambda total, more: total + more))

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(placed, count))

    starts = F.sequence(F.lit(0), F.size(found) - window)
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(found, i + k) for k in range(window))))
    return F.when(F.size(found) < window, 0).otherwise(let(hashes, covered))
