"""Language identification by prediction by partial matching.

For every language a tree of byte contexts of up to four bytes holds how often
each byte followed.  A text's code length under a language is the sum over its
bytes: the longest known context that has seen the byte predicts it, and each
longer context passed over costs an escape.  The shortest code wins.  The
statistics are frozen after fitting, so all code lengths are tabulated once
and a whole block of texts is scored with array look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .common import blocks, give_back, read

UNKNOWN = "und"
DEPTH = 5


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased texts' bytes in a row, and where each text begins and ends."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    bounds = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)])
    _, offsets, data = texts.buffers()
    start = np.frombuffer(offsets, np.int32)[texts.offset] if len(texts) else 0
    return np.frombuffer(data or b"", np.uint8)[start:start + bounds[-1]], bounds


@dataclass
class ContextTrees:
    """Code lengths of all languages over one shared tree of byte strings.

    ``child[d]`` leads from a string of d bytes and the next byte to the string
    of d + 1 bytes, or to -1.  ``bits[d]`` has a string's last byte's code
    length per language, ``escape[d]`` the cost of passing over the string as
    a context.
    """

    languages: list[str]
    symbol: np.ndarray
    child: list[np.ndarray]
    bits: list[np.ndarray]
    escape: list[np.ndarray]

    @classmethod
    def fit(cls, texts: list[str], languages: list[str], depth: int = DEPTH) -> ContextTrees:
        names = sorted(set(languages))
        data, bounds = _bytes(pa.array(texts, pa.string()))
        of = np.repeat(np.searchsorted(names, languages).astype(np.int32), np.diff(bounds)) if names else np.empty(0, np.int32)
        used = np.unique(data)
        symbol = np.zeros(256, np.int64)
        symbol[used] = np.arange(1, len(used) + 1)
        width, begins = len(used) + 1, bounds[:-1][np.diff(bounds) > 0]
        byte = symbol[data]
        child, bits, escape = [], [], []
        node = np.zeros(len(data), np.int64)  # the empty string before each byte
        shorter, nodes = None, 1
        for d in range(depth):
            before = node
            key = np.where(before >= 0, before * width + byte, -1)
            known = np.unique(key[key >= 0])
            table = np.full(nodes * width, -1, np.int32)
            table[known] = np.arange(len(known))
            after = np.where(key >= 0, table[key], -1).astype(np.int64)
            seen = after >= 0
            count = np.zeros((len(known), len(names)))
            np.add.at(count, (after[seen], of[seen]), 1)
            context = known // width
            total, different = np.zeros((nodes, len(names))), np.zeros((nodes, len(names)))
            np.add.at(total, context, count)
            np.add.at(different, context, count > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                passed = np.where(total > 0, -np.log2(different / (total + different)), 0)
                own = -np.log2(count / (total + different)[context])
            if shorter is None:
                fallback = np.full((len(known), len(names)), 8.0)
            else:
                same = np.zeros(len(known), np.int64)
                same[after[seen]] = shorter[seen]
                fallback = bits[-1][same]
            child.append(table)
            bits.append(np.where(count > 0, own, passed[context] + fallback).astype(np.float32))
            escape.append(passed.astype(np.float32))
            shorter, nodes = after, len(known)
            node = np.concatenate([[-1], after[:-1]])
            node[begins] = -1
        return cls(names, symbol, child, bits, escape)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits per text and language."""
        data, bounds = _bytes(texts)
        out = np.zeros((len(texts), len(self.languages)))
        filled = np.flatnonzero(np.diff(bounds))
        if not len(filled) or not self.languages:
            return out
        byte, begins = self.symbol[data], bounds[:-1][filled]
        width = len(self.child[0])
        after = self.child[0][byte]
        cost = np.where((after >= 0)[:, None], self.bits[0][after], self.escape[0][0] + np.float32(8))
        for d in range(1, len(self.child)):
            before = np.concatenate([[-1], after[:-1]])
            before[begins] = -1
            after = np.where(before >= 0, self.child[d][before * width + byte], -1)
            hit = np.flatnonzero(after >= 0)
            missed = np.flatnonzero((before >= 0) & (after < 0))
            cost[hit] = self.bits[d][after[hit]]
            cost[missed] += self.escape[d][before[missed]]
        out[filled] = np.add.reduceat(cost, begins, axis=0, dtype=np.float64)
        return out


def fit_languages(labelled: DataFrame, rows_per_language: int = 400, max_bytes: int = 1 << 16) -> ContextTrees:
    """Fit on a bounded sample: up to ``rows_per_language`` texts of each ``lang``.

    The sample takes the rows with the smallest hashes of ``doc_id`` and text
    among those whose text is not null and has at most ``max_bytes``.  Rows
    are counted first, so that only about twice the sample is sorted, however
    many rows a language has.  With no such row the model knows no language.
    """
    usable = labelled.where("lang is not null and text is not null").where(F.octet_length("text") <= max_bytes)
    counts = usable.groupBy("lang").agg((2.0 * rows_per_language / F.count("*")).alias("_share"))
    place = F.xxhash64("doc_id", "text")
    likely = usable.select("lang", "text", place.alias("_place")).join(F.broadcast(counts), "lang").where(
        F.col("_place") / 2.0 ** 64 + 0.5 <= F.col("_share"))
    order = Window.partitionBy("lang").orderBy("_place")
    rows = likely.withColumn("_nth", F.row_number().over(order)).where(
        F.col("_nth") <= rows_per_language).select("text", "lang").toPandas()
    rows = rows.sort_values(["lang", "text"])
    give_back()
    model = ContextTrees.fit(rows["text"].tolist(), rows["lang"].tolist())
    give_back()
    return model


def identify_languages(docs: DataFrame, model: ContextTrees) -> DataFrame:
    """Every document with ``lang_pred`` and ``score``, the language's posterior.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text under a model that knows no language.  Only ``text`` is looked at;
    input columns named like the results are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for block in blocks(batches, "text", 1 << 20):
            texts = block.column("text")
            bits = model.code_lengths(texts)
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if not model.languages:
                letters[:] = False
                bits = np.zeros((len(texts), 1))
            odds = np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
            best = np.where(letters, bits.argmin(axis=1), len(names) - 1)
            yield pa.RecordBatch.from_arrays(
                [*block.columns, pa.array(names[best], pa.string()),
                 pa.array(np.where(letters, 1 / odds, 0.0))], [*block.schema.names, "lang_pred", "score"])

    schema = StructType([*docs.schema.fields]).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(score, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the ids is held out from fitting."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
