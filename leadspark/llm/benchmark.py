"""Benchmark questions in documents, also with other numbers, names or units.

Numbers, names and units become typed placeholders, so a question and its
variants share one template.  Windows of template words are hashed and joined.
Where enough of a question's template is found, the slots in those windows are
compared: a variant puts the same value wherever the question repeats one.  Only DataFrame
functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, stored
from .text_columns import let

#: Words that are units after a number.
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "mile", "miles", "g", "kg", "pound", "pounds",
         "litre", "litres", "liter", "liters", "second", "seconds", "minute", "minutes", "hour", "hours", "day",
         "days", "week", "weeks", "month", "months", "year", "years", "dollar", "dollars", "euro", "euros", "cent",
         "cents", "percent", "degrees")
NAME, NUMBER, UNIT = "\x02", "\x03", "\x04"
#: Benchmark windows up to this number (20 bytes each) are sent to every task.
BROADCAST_ROWS = 1_000_000


def _template(text) -> F.Column:
    """The text's words in lower case, with typed placeholders.

    Names are capitalised words inside sentences.  There is one word here for
    each word of the plain text.
    """
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r" (?<=[\p{Ll},;] )\p{Lu}\p{Ll}+", f" {NAME}")
    bare = F.btrim(F.regexp_replace(F.lower(text), rf"[^\p{{L}}\p{{N}}{NAME}]+", " "))
    numbers = F.regexp_replace(bare, r"\p{N}+", NUMBER)
    return F.split(F.regexp_replace(numbers, rf"{NUMBER} (?:{'|'.join(UNITS)})(?![^ ])", f"{NUMBER} {UNIT}"), " ")


def _windows(text, length: int) -> F.Column:
    """A hash for each window of template words; none for shorter texts."""
    hashes = F.transform(_template(text), lambda word: F.xxhash64(word))
    return let(hashes, lambda h: F.when(F.size(h) < length, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(h) - length), lambda at: F.xxhash64(*(F.get(h, at + k) for k in range(length))))))


def plain_words(text) -> F.Column:
    """The text's words in lower case as they are."""
    return F.split(F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")


def _slots(text) -> F.Column:
    """Positions and values of the words that a placeholder stands for."""
    return let(plain_words(text), lambda plain: F.filter(
        F.transform(_template(text), lambda word, at: F.struct(at.alias("at"), F.when(
            word.rlike(f"[{NAME}{NUMBER}{UNIT}]"), F.get(plain, at)).alias("value"))),
        lambda slot: slot["value"].isNotNull()))


def _placed_values(parts, slots, window: int) -> F.Column:
    """What the document has in each slot inside a matched window, read at that window's own place."""
    return F.array_distinct(F.flatten(F.transform(parts, lambda part: F.transform(
        F.filter(slots, lambda slot: (slot["at"] >= part["item_at"]) & (slot["at"] < part["item_at"] + window)),
        lambda slot: F.struct(slot["at"].alias("at"), slot["value"].alias("item"),
                              F.get(part["words"], slot["at"] - part["item_at"]).alias("doc"))))))


def _consistent(values) -> F.Column:
    """Whether slots with the same value in the item can have the same value in the document.

    Next to an added word, windows on both sides may read different values for one slot.
    """
    slots = lambda found: F.size(F.array_distinct(F.transform(found, lambda v: v["at"])))
    return F.forall(F.array_distinct(F.transform(values, lambda v: v["item"])), lambda item: let(
        F.filter(values, lambda v: v["item"] == item), lambda own: F.exists(
            own, lambda one: slots(F.filter(own, lambda v: v["doc"] == one["doc"])) == slots(own))))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, window: int = 5, coverage: float = 0.5) -> DataFrame:
    """``doc_id`` and ``item_id`` of every benchmark item found in a document.

    An item is found if at least ``coverage`` of its template windows occur in
    the document and its slots are filled consistently.  Only slots inside
    windows that occur are compared, so words may be added or missing between
    them.  Each stretch of the document with enough windows is judged by
    itself; if there is none, the one with the most windows decides.  Also
    returns the share of windows found and whether the slot values are
    ``verbatim``.  Null texts and items shorter than a window match nothing.
    Repeated items are reported under each id; documents that share an id are
    one document.
    """
    items = stored(benchmark.select("item_id", _windows(F.col("text"), window).alias("windows"),
                                    _slots(F.col("text")).alias("slots")), "benchmark-items")
    sought = items.select("item_id", F.posexplode("windows").alias("item_at", "window"))
    if sought.count() <= BROADCAST_ROWS:
        sought = F.broadcast(sought)
    found = docs.select("doc_id", F.explode(_windows(F.col("text"), window)).alias("window"))
    pairs = found.join(sought, "window").groupBy("doc_id", "item_id").agg(F.count_distinct("item_at").alias("hits"))
    matches = stored(pairs.join(items.select("item_id", F.size("windows").alias("of"), "slots").distinct(), "item_id")
                     .where(F.col("hits") >= coverage * F.col("of"))
                     .select("doc_id", "item_id", (F.col("hits") / F.col("of")).alias("coverage"), "of", "slots"),
                     "benchmark-matches")
    plain = matches.where(F.size("slots") == 0).select("doc_id", "item_id", "coverage", F.lit(True).alias("verbatim"))
    filled = matches.where(F.size("slots") > 0).distinct()
    if filled.isEmpty():
        return plain
    placed = docs.join(filled.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", F.posexplode(
        let(plain_words(F.col("text")), lambda plain: F.transform(_windows(F.col("text"), window), lambda hashed, at: F.struct(
            hashed.alias("window"), F.slice(plain, at + 1, window).alias("words"))))).alias("doc_at", "part")).select(
        "doc_id", "doc_at", "part.*")
    # Shifts within half an item's length belong together: successive occurrences, even cut ones, lie further apart.
    # Stretches overlap by half, so that one of them holds all of an occurrence with a few words added.
    step = F.greatest(F.lit(1), F.floor((F.col("of") + window - 1) / 4))
    stretch = F.floor((F.col("doc_at") - F.col("item_at")) / step)
    parts = (placed.join(sought, "window").join(filled.select("doc_id", "item_id", "of"), ["doc_id", "item_id"])
             .select("doc_id", "item_id", "item_at", "words", F.explode(F.array(stretch, stretch - 1)).alias("stretch"))
             .groupBy("doc_id", "item_id", "stretch").agg(F.collect_set(F.struct("item_at", "words")).alias("parts")))
    judged = (parts.join(filled, ["doc_id", "item_id"])
              .withColumn("values", _placed_values(F.col("parts"), F.col("slots"), window))
              .select("doc_id", "item_id", "coverage", "of", F.size(F.array_distinct("parts.item_at")).alias("hits"),
                      _consistent(F.col("values")).alias("consistent"),
                      (F.size(F.array_distinct(F.transform(F.filter("values", lambda v: v["item"] == v["doc"]), lambda v: v["at"])))
                       == F.size("slots")).alias("verbatim")))
    enough = F.col("consistent") & (F.col("hits") >= coverage * F.col("of"))
    best = judged.groupBy("doc_id", "item_id", "coverage").agg(
        F.max(F.struct(enough.alias("enough"), F.when(enough, F.col("verbatim")).alias("same"), "hits", "consistent", "verbatim")).alias("best"),
        F.max(F.col("hits") >= coverage * F.col("of")).alias("whole"))
    return plain.union(best.where(F.col("best.enough") | (~F.col("whole") & F.col("best.consistent")))
                       .select("doc_id", "item_id", "coverage", "best.verbatim"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_benchmark_items(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
