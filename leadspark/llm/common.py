"""Helpers the corpus operators share: written tables and word arrays."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir

#: What separates words: the ASCII blanks, as a regular-expression class.
BLANKS = r"[\x20\x09-\x0D]"
BLOCK_BYTES = 8 << 20


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Cuts the lineage: a lost executor costs its running tasks, not the steps
    before this one.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parted(docs: DataFrame, ids: DataFrame, most_bits: int = 1 << 28) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts: rows whose ``doc_id`` may be in ``ids``, and rows where it is not.

    Joining only the first part with ``ids`` keeps most texts out of the
    shuffle.  A bitmap of hashed ids decides; it has 16 to 32 bits an id and
    at most ``most_bits`` (32 MB), so it can be broadcast at any size.  Beyond
    that more rows fall into the first part, and results stay the same.
    """
    page = 1 << 15
    size = min(most_bits, max(page, 1 << (16 * ids.count()).bit_length()))
    name = next(n for n in ("bits" + "_" * k for k in range(len(docs.columns) + 1)) if n not in docs.columns)
    at = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(size).cast("long"))
    bits = ids.select(F.floor(at / page).alias("page"), (at % page).alias("bit")).groupBy("page").agg(
        F.bitmap_construct_agg("bit").alias("map"))
    marked = docs.join(F.broadcast(bits.select(F.struct("page", "map").alias(name))),
                       F.floor(at / page) == F.col(name)["page"], "left")
    byte = F.conv(F.hex(F.substr(F.col(name)["map"], F.floor(at % page / 8).cast("int") + 1, F.lit(1))), 16, 10)
    found = F.coalesce((F.getbit(byte.cast("int"), (at % 8).cast("int")) == 1) & F.col("doc_id").isNotNull(), F.lit(False))
    return marked.where(found).select(*docs.columns), marked.where(~found).select(*docs.columns)


def give_back() -> None:
    """Return freed memory to the system.

    A Python worker lives on after its task and serves later stages.  What it
    has freed but still holds would add up beside the executor's own heap.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def blocks(batches: Iterable[pa.RecordBatch], column: str,
           max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds at most ``max_bytes`` each.

    A single longer text is a block of its own.
    """
    give_back()
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0)
                         .to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end
    give_back()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts, and where each text's words begin and end.

    Words are runs of anything but ASCII blanks.  A null text has no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    count = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return words.filter(filled), count[lists.offsets.to_numpy()]


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()),
                         np.uint64, len(coded.dictionary))
    return hashes[coded.indices.to_numpy()]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` consecutive items from each position on.

    Horner's rule by doubling: a window of 2n is its first half times a power
    plus its second half, so the work grows with log(length).
    """
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    base = 0x9E3779B97F4A7C15
    n, done, have = len(hashes) - length + 1, 0, np.zeros(len(hashes) + 1, np.uint64)
    part, width = hashes, 1
    while True:
        if length & width:
            power = np.uint64(pow(base, width, 1 << 64))
            keep = len(hashes) - done - width + 1
            have = have[:keep] * power + part[done:done + keep]
            done += width
        if width * 2 > length:
            return mix(have[:n])
        power = np.uint64(pow(base, width, 1 << 64))
        part, width = part[:-width] * power + part[width:], width * 2


def long(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed type."""
    return x.view(np.int64)
