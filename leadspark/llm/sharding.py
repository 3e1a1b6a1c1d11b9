"""Shards of equal bytes: exact histograms find the boundaries, one exchange moves the rows.

Documents are ordered by a 63-bit key: a hash of the text, then a hash of the
id.  Equal texts are neighbours in that order, and a group of copies of any
size can still be divided.  The boundaries between shards are found by
counting the exact bytes below candidate keys over all partitions and
narrowing the candidates around each target until it is met.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read, stored

ID_BITS = 24
TOP = (1 << 63) - 1
PROBES = 4096


def _size(text, overhead: int):
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(overhead)


def _below(keyed: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each of the sorted probes."""

    def count(batches):
        size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            place = np.searchsorted(probes, batch["key"].to_numpy(), side="right")
            size += np.bincount(place, batch["size"], len(size)).astype(np.int64)
            rows += np.bincount(place, minlength=len(rows))
        some = np.flatnonzero(rows)
        yield pd.DataFrame({"place": some, "size": size[some], "n": rows[some]})

    sums = (keyed.mapInPandas(count, "place long, size long, n long")
            .groupBy("place").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).toPandas())
    size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
    size[sums["place"]], rows[sums["place"]] = sums["size"], sums["n"]
    return np.cumsum(size)[:-1], np.cumsum(rows)[:-1]


def find_splitters(keyed: DataFrame, total: int, parts: int, tolerance: float,
                   group_tolerance: float) -> np.ndarray:
    """Keys that cut the order into ``parts`` ranges of equal bytes.

    Each boundary ends within ``tolerance`` of a part from its target, or at
    the nearest key if one key holds more than that.  It moves to the edge of
    a group of equal texts if that costs at most ``group_tolerance`` of a part.
    """
    target = np.arange(1, parts) * (total / parts)
    low, high = np.zeros(parts - 1, np.int64), np.full(parts - 1, TOP, np.int64)
    below_low, below_high = np.zeros(parts - 1), np.full(parts - 1, float(total))
    allowed = tolerance * total / parts
    while True:
        off = np.minimum(target - below_low, below_high - target)
        open_ = np.unique(np.stack([low, high], 1)[(off > allowed) & (high - low > 1)], axis=0)
        if not len(open_):
            break
        each = max(8, PROBES // len(open_))
        probes = np.unique(np.concatenate(
            [np.arange(a + 1, b, max(1, (b - a) // each), dtype=np.int64) for a, b in open_.tolist()]))
        size, _ = _below(keyed, probes)
        at = np.searchsorted(size, target, side="right")  # probes with at most the target below
        lower, upper = np.maximum(at - 1, 0), np.minimum(at, len(probes) - 1)
        closer = (at > 0) & (probes[lower] > low)
        low, below_low = np.where(closer, probes[lower], low), np.where(closer, size[lower], below_low)
        closer = (at < len(probes)) & (probes[upper] < high)
        high, below_high = np.where(closer, probes[upper], high), np.where(closer, size[upper], below_high)
    cut = np.where(target - below_low <= below_high - target, low, high)
    if len(cut):
        edges = np.concatenate([cut >> ID_BITS << ID_BITS, ((cut - 1 >> ID_BITS) + 1) << ID_BITS])
        edges = np.unique(edges[edges > 0])
        size, _ = _below(keyed, edges)
        for i, t in enumerate(target):
            best = int(np.argmin(np.abs(size - t)))
            if abs(size[best] - t) <= group_tolerance * total / parts:
                cut[i] = edges[best]
    return np.maximum.accumulate(cut)


def shard_by_bytes(docs: DataFrame, shards: int, overhead: int = 8, tolerance: float = 0.001,
                   group_tolerance: float = 0.01, range_bytes: int = 64 << 20) -> DataFrame:
    """Every document with its ``shard`` and its gapless ``slot`` there.

    Shards hold near-equal bytes, a document counting its text plus
    ``overhead``.  A shard larger than ``range_bytes`` is ordered in several
    ranges, so no task sorts a whole shard.  A null text counts as empty.
    Rows that repeat both id and text stay together.  An empty table gives an
    empty result.  Input columns named ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    key = F.shiftleft(F.shiftrightunsigned(F.xxhash64("text"), 64 - 63 + ID_BITS), ID_BITS).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ID_BITS))
    keyed = stored(docs.select(key.alias("key"), _size(F.col("text"), overhead).alias("size")), "shard-keys")
    total = keyed.agg(F.sum("size")).first()[0] or 0
    ranges = max(1, -(-total // (shards * range_bytes)))
    cuts = find_splitters(keyed, total, shards * ranges, tolerance, group_tolerance) if total else \
        np.zeros(shards * ranges - 1, np.int64)
    distinct = np.unique(cuts)
    rows = np.zeros(len(cuts), np.int64)
    if total:
        rows = _below(keyed, distinct)[1][np.searchsorted(distinct, cuts)]
    first_row = np.concatenate([[0], rows])
    shard = np.arange(len(first_row)) // ranges
    starts = docs.sparkSession.createDataFrame(
        [(i, int(s), int(r - first_row[s * ranges])) for i, (s, r) in enumerate(zip(shard, first_row))],
        "_range int, shard int, _first long")

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(), side="right").astype(np.int32))

    place = Window.partitionBy("_range").orderBy("_key", "doc_id")
    return (docs.withColumn("_key", key).withColumn("_range", range_of("_key"))
            .withColumn("_place", F.row_number().over(place) - 1)
            .join(F.broadcast(starts), "_range")  # one row per range, as many as the driver holds anyway
            .withColumn("slot", F.col("_first") + F.col("_place"))
            .drop("_key", "_range", "_place", "_first"))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, with checksums of the sharded texts."""
    return shard_by_bytes(read(spark, folder, "documents"), 24).select(
        "doc_id", _size(F.col("text"), 8).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
