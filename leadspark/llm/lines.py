"""Quality rules: repetition inside a document, and lines that a whole host repeats.

Normalised lines are hashed, and the documents that hold each are counted per
host.  Lines above the limit are page furniture and are removed.  A document of
which too little remains is rejected.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import parted, read, stored
from .text_columns import BLANK_SIGNS, let, lines, repeated_words, words

#: Fewer words than this make no document.
LEAST_WORDS = 50


def text_measures(text) -> F.Column:
    """Word, sign and repetition counts of a text as one struct."""
    signs = F.char_length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^#*$%&|<>]+", ""))
    repeated_lines = let(lines(text), lambda found: F.size(found) - F.size(F.array_distinct(found)))
    return let(words(text), lambda found: F.struct(
        F.size(found).cast("long").alias("n_words"),
        F.char_length(F.array_join(found, "")).cast("long").alias("word_chars"),
        signs.cast("long").alias("n_symbols"),
        repeated_lines.cast("long").alias("n_dup_lines"),
        repeated_words(found).cast("long").alias("n_repeat_words")))


def frequent_places(docs: DataFrame, share: float, least: int, most: int) -> DataFrame:
    """``doc_id``, ``copy`` and the ``places`` of lines that the host repeats too often, for texts with any."""
    def marked(line, place):
        plain = F.regexp_replace(F.regexp_replace(F.lower(line), r"\d", "0"), r"\s+", " ")
        return F.struct(place.alias("place"), F.when(F.btrim(line, F.lit(BLANK_SIGNS)) != "", F.xxhash64(F.btrim(plain))).alias("line"))

    hashed = docs.select("doc_id", "copy", "source", F.filter(
        F.transform(F.split("text", "\n"), marked), lambda x: x["line"].isNotNull()).alias("lines"))
    hosts = docs.groupBy(F.col("source").alias("host")).agg(F.count("*").alias("docs"))
    frequent = (hashed.select("source", F.explode(F.array_distinct("lines.line")).alias("line"))
                .groupBy("source", "line").agg(F.count("*").alias("n")).where(F.col("n") > least)
                .join(hosts, F.col("source").eqNullSafe(F.col("host")))
                .where((F.col("n") > share * F.col("docs")) | (F.col("n") > most))
                .select("host", F.col("line").alias("same")))
    return (hashed.select("doc_id", "copy", "source", F.inline("lines"))
            .join(frequent, (F.col("line") == F.col("same")) & F.col("source").eqNullSafe(F.col("host")))
            .groupBy("doc_id", "copy").agg(F.collect_set("place").alias("places")))


def without_frequent_lines(docs: DataFrame, share: float = 0.01, least: int = 10, most: int = 1000) -> DataFrame:
    """``doc_id``, ``source``, ``text`` and ``clean_text``, the text without its host's frequent lines.

    A line counts once per document, with case, digits and blanks evened out.
    It is too frequent in more than ``least`` documents of a host (``source``)
    if these are also more than ``share`` of the host's documents or more than
    ``most``.  All other lines stay as they are.  Documents without a host form
    a host of their own; rows without an id keep all lines.
    """
    docs = docs.select("doc_id", "source", "text", F.xxhash64("source", "text").alias("copy"))
    found = stored(frequent_places(docs, share, least, most), "frequent-lines")
    touched, others = parted(docs, found)
    rest = let(F.split("text", "\n"), lambda every: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(every) - 1), F.col("places")), lambda i: F.get(every, i)), "\n"))
    # A merge join holds neither side in memory and moves the same share of the texts at every size.
    cleaned = touched.join(found.hint("merge"), ["doc_id", "copy"], "left").withColumn(
        "clean_text", F.when(F.col("places").isNull(), F.col("text")).otherwise(rest))
    return (cleaned.select("doc_id", "source", "text", "clean_text")
            .union(others.select("doc_id", "source", "text", F.col("text").alias("clean_text"))))


def judge_lines(docs: DataFrame, share: float = 0.01, least: int = 10, most: int = 1000,
                depleted: float = 0.5) -> DataFrame:
    """Measures, verdict and cleaned text for every row of ``docs``.

    ``base_failed``: fewer than 50 words, or over half of the words in
    repeated three-word windows.  ``kept`` is false then, and also if removing
    frequent lines (see ``without_frequent_lines``) takes more than
    ``depleted`` of the text's characters or leaves fewer than 50 words
    (``n_left``).  Null and blank texts fail.  Rows that share an id are
    judged each on their own.
    """
    cleaned = without_frequent_lines(docs, share, least, most)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    taken = 1 - F.char_length("clean_text") / F.char_length("text")
    left = F.when(F.col("clean_text") == F.col("text"), F.col("n_words")).otherwise(F.size(words(F.col("clean_text"))))
    return (cleaned.select("doc_id", "text", "clean_text", text_measures(F.col("text")).alias("m"))
            .select("doc_id", "text", "clean_text", "m.*").withColumn("base_failed", failed)
            .withColumns({"n_left": F.coalesce(left, F.lit(0)).cast("long"),
                          "frequent_share": F.when(F.char_length("text") > 0, taken).otherwise(0.0)})
            .withColumn("kept", ~F.col("base_failed") & (F.col("n_left") >= LEAST_WORDS) & (F.col("frequent_share") <= depleted))
            .drop("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_lines(read(spark, folder, "documents")).drop("clean_text")
