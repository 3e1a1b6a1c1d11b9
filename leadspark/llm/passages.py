"""Passages that repeat across documents, found by windows of doubling length.

The first level samples word windows of half the sought length by content:
every passage of the full length holds a sampled window, and equal passages
hold the same ones.  Only windows that occur in several documents are extended
to twice their length.  The last level's windows that also start in a document
with a smaller id are removed from the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from .common import BLANKS, blocks, hash_words, long, parted, read, split_words, stored, window_hashes

#: Text that is hashed at a time; the windows' arrays take about fifteen times as much.
BLOCK_BYTES = 2 << 20


def squeezed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` compressed, so that joins move half as many bytes."""
    schema = StructType([f if f.name != "text" else StructField("text", BinaryType()) for f in docs.schema])

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=1)
        for block in blocks(batches, "text"):
            texts = [None if t is None else press.compress(t.encode()) for t in block.column("text").to_pylist()]
            yield block.set_column(block.schema.names.index("text"), "text", pa.array(texts, pa.binary()))

    return docs.mapInArrow(squeeze, schema)


def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of a squeezed table with their texts restored."""
    press = zstandard.ZstdDecompressor()
    for block in blocks(batches, "text", BLOCK_BYTES // 3):
        texts = [None if t is None else press.decompress(t) for t in block.column("text").to_pylist()]
        yield block.set_column(block.schema.names.index("text"), "text", pa.array(texts, pa.binary()).cast(pa.string()))


def levels(length: int, start: int) -> list[int]:
    """Window lengths from at least ``start`` up to ``length``, each twice the one before at most."""
    found = [length]
    while found[0] > start:
        found.insert(0, -(-found[0] // 2))
    return found


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of ``width`` consecutive values, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def _inside(bounds: np.ndarray, length: int) -> np.ndarray:
    """Whether the window from each word on ends in the same document."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.arange(len(ends)) + length <= ends


def sampled_windows(hashes: np.ndarray, bounds: np.ndarray, short: int, length: int) -> np.ndarray:
    """Starts of the ``short`` windows with the smallest hash of some ``length`` window."""
    whole = _inside(bounds, length)[:max(0, len(hashes) - length + 1)]
    if not whole.any():
        return np.empty(0, np.int64)
    grams, width = window_hashes(hashes, short), length - short + 1
    least = np.where(whole, _sliding(grams, width, np.minimum), np.uint64(0))
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == grams)


def _covering(starts: np.ndarray, count: int, before: int, after: int) -> np.ndarray:
    """Marks positions from ``before`` ahead of each start to ``after`` behind it (exclusive)."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, np.maximum(starts - before, 0), 1)
    np.add.at(change, np.minimum(starts + after, count), -1)
    return np.cumsum(change[:-1]) > 0


def _listed(block: pa.RecordBatch, hashes: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Starts of windows whose hash is in their own document's list ``windows``."""
    lists = block.column("windows")
    listed = lists.flatten().to_numpy(zero_copy_only=False)
    size = np.diff(lists.offsets.to_numpy()) if lists.null_count == 0 else \
        np.array([len(x) if x.is_valid else 0 for x in lists])
    grams, ends = long(window_hashes(hashes, length)), np.cumsum(size)
    found = []
    for k in np.flatnonzero(size).tolist():
        own = grams[bounds[k]:max(bounds[k], bounds[k + 1] - length + 1)]
        found.append(bounds[k] + np.flatnonzero(np.isin(own, listed[ends[k] - size[k]:ends[k]])))
    return np.concatenate(found) if found else np.empty(0, np.int64)


def _windows(docs: DataFrame, shorter: int | None, length: int, final: int) -> DataFrame:
    """``(window, doc_id)`` for the candidate windows of one level.

    On the first level these are the sampled windows; later those that hold a
    window of the level before, listed in the column ``windows``.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_BYTES) if shorter is None else texts_of(batches):
            words, bounds = split_words(block.column("text"))
            hashes = hash_words(words)
            if shorter is None:
                starts = sampled_windows(hashes, bounds, length, final)
            else:
                near = _covering(_listed(block, hashes, bounds, shorter), len(hashes), length - shorter, 1)
                starts = np.flatnonzero(near & _inside(bounds, length))
            grams = window_hashes(hashes, length)[starts]
            of = np.searchsorted(bounds, starts, side="right") - 1
            pairs = np.unique(np.stack([long(grams), of], 1), axis=0) if len(starts) else np.empty((0, 2), np.int64)
            ids = block.column("doc_id").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(ids[pairs[:, 1]], pa.int64())],
                                             ["window", "doc_id"])

    return docs.mapInArrow(emit, "window long, doc_id long")


def repeated_windows(docs: DataFrame, length: int = 50, start: int = 25) -> DataFrame:
    """Per document, the hashes of its windows that also start in a smaller ``doc_id``.

    Levels end early when no window repeats any more.
    """
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    found, shorter = docs, None
    for size in levels(length, start):
        windows = _windows(found, shorter, size, length)
        first = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where(
            "first < last").select("window", "first")
        hit = windows.join(first, "window")
        if size == length:
            hit = hit.where("doc_id > first")
        lists = stored(hit.groupBy("doc_id").agg(F.collect_list("window").alias("windows")), "windows")
        if size < length:
            found, shorter = squeezed(parted(docs, lists)[0]).join(lists, "doc_id"), size
    return lists


def remove_passages(docs: DataFrame, length: int = 50, start: int = 25) -> DataFrame:
    """Cut repeated passages out of every document's ``text``.

    A word goes if one of the windows of ``length`` words that cover it also
    starts in a document with a smaller id, judged on the whole input.  The
    rest of the text keeps its blanks.  Adds ``n_words`` and ``n_removed``.
    Null texts stay null with no words.  Rows without an id, and texts shorter
    than a window, stay as they are.  Rows that share an id count as one
    document, so they don't remove each other's words.
    """
    docs = docs.drop("n_words", "n_removed", "windows")
    schema = StructType([*docs.schema.fields]).add("n_words", "long").add("n_removed", "long")

    def cut(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in found:
            texts = block.column("text")
            words, bounds = split_words(texts)
            count = np.diff(bounds)
            removed, kept = np.zeros(len(texts), np.int64), texts
            starts = _listed(block, hash_words(words), bounds, length) if block.column("windows").null_count < len(
                texts) else []
            if len(starts):
                gone = _covering(starts, len(words), 0, length)
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[bounds])
                kept = texts.to_pylist()
                for k in np.flatnonzero(removed).tolist():
                    kept[k] = _without(kept[k], gone[bounds[k]:bounds[k + 1]])
                kept = pa.array(kept, pa.string())
            columns = {n: c for n, c in zip(block.schema.names, block.columns) if n != "windows"}
            columns |= {"text": kept, "n_words": pa.array(count, pa.int64()), "n_removed": pa.array(removed)}
            yield pa.RecordBatch.from_arrays([columns[f.name] for f in schema], schema.names)

    lists = repeated_windows(docs, length, start)
    listed, others = parted(docs, lists)
    listed = squeezed(listed).join(lists, "doc_id", "left").select(*docs.columns, "windows")
    others = others.withColumn("windows", F.lit(None).cast("array<long>"))
    return listed.mapInArrow(lambda found: cut(texts_of(found)), schema).union(
        others.mapInArrow(lambda found: cut(blocks(found, "text", BLOCK_BYTES)), schema))


def _without(text: str, gone: np.ndarray) -> str:
    """``text`` without the marked words and the blanks after them."""
    data = np.frombuffer(text.encode(), np.uint8)
    blank = (data == 32) | (data >= 9) & (data <= 13)
    begins = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    keep = np.repeat(np.concatenate([[True], ~gone]), np.diff(np.concatenate([[0], begins, [len(data)]])))
    return data[keep].tobytes().decode()


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word counts and a digest of the words it keeps."""
    words = F.btrim(F.regexp_replace("text", f"{BLANKS}+", " "), F.lit(" "))
    return remove_passages(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce(words, F.lit("")), 256).alias("kept_sha256"))
