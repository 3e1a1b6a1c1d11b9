"""Ordered scans per key that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task, so a key holding a third of the rows becomes one huge task.  The
helpers here split each key's rows into chunks of the ordering column
(``chunk = (order - lo) div width``), scan inside each ``(key, chunk)``, and
carry the chunk totals across chunks with a second, much smaller window over
one summary row per ``(key, chunk)``.  The result equals the plain window.

The ordering column must be integral (``seq``) and unique within a key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of chunks the whole ordering range is cut into.
TARGET_CHUNKS = 1024
_CHUNK = "_chunk"


@dataclass(frozen=True)
class Chunking:
    lo: int
    width: int

    def chunk(self, order: str) -> Column:
        return F.expr(f"(`{order}` - ({self.lo}L)) div ({self.width}L)")


def chunking(df: DataFrame, order: str,
             target_chunks: int = TARGET_CHUNKS) -> Chunking:
    """Chunk width so that the ordering range splits into ``target_chunks``."""
    row = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    if row is None or row["lo"] is None:
        return Chunking(0, 1)
    span = int(row["hi"]) - int(row["lo"]) + 1
    return Chunking(int(row["lo"]), max(1, -(-span // target_chunks)))


def with_chunk(df: DataFrame, order: str, ch: Chunking) -> DataFrame:
    """Add the chunk column that several scans can share: rows dealt by key and
    chunk for the first one then stay where they are for the others."""
    return df.withColumn(_CHUNK, ch.chunk(order))


def _attach(d: DataFrame, summary: DataFrame, keys: list[str],
            cols: list[str], null_keys: bool = True) -> DataFrame:
    s = summary.select(*[F.col(k).alias(f"_s_{k}") for k in keys + [_CHUNK]],
                       *cols)
    same = (lambda a, b: a.eqNullSafe(b)) if null_keys else (lambda a, b: a == b)
    cond = reduce(lambda a, b: a & b, [same(d[k], s[f"_s_{k}"]) for k in keys + [_CHUNK]])
    out = d.join(s, cond, "left")
    return out.drop(*[f"_s_{k}" for k in keys + [_CHUNK]])


def ordinal_within(df: DataFrame, keys: list[str], order: str, out: str,
                   ch: Chunking | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its key by order."""
    ch = ch or chunking(df, order)
    d = df.withColumn(_CHUNK, ch.chunk(order))
    local = Window.partitionBy(*keys, _CHUNK).orderBy(order)
    d = d.withColumn("_local", F.row_number().over(local))
    counts = d.groupBy(*keys, _CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*keys).orderBy(_CHUNK)
              .rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.withColumn(
        "_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    d = _attach(d, counts, keys, ["_before"])
    return (d.withColumn(out, (F.col("_before") + F.col("_local")).cast("int"))
            .drop("_local", "_before", _CHUNK))


def carry_last(df: DataFrame, keys: list[str], order: str, cols: list[str],
               inclusive: bool, prefix: str,
               ch: Chunking | None = None, null_keys: bool = True) -> DataFrame:
    """Add ``prefix + col``: the last non-null value of each col within the
    key, over rows before this one (``inclusive=False``) or up to and
    including it (``inclusive=True``).  NULL when there is none.

    Rows of a table from :func:`with_chunk` keep their chunk column.  Without
    ``null_keys``, values are not carried across the chunks of a null key, and
    the rows move at most once.
    """
    shared = _CHUNK in df.columns
    d = df if shared else with_chunk(df, order, ch or chunking(df, order))
    local = (Window.partitionBy(*keys, _CHUNK).orderBy(order)
             .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    d = d.withColumns({f"_loc_{c}": F.last(c, ignorenulls=True).over(local) for c in cols})
    summary = d.groupBy(*keys, _CHUNK).agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_chk_{c}")
        for c in cols])
    before = (Window.partitionBy(*keys).orderBy(_CHUNK)
              .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.withColumns({
        f"_in_{c}": F.last(f"_chk_{c}", ignorenulls=True).over(before) for c in cols})
    d = _attach(d, summary, keys, [f"_in_{c}" for c in cols], null_keys)
    d = d.withColumns({prefix + c: F.coalesce(f"_loc_{c}", f"_in_{c}") for c in cols})
    return d.drop(*[] if shared else [_CHUNK], *[f"_loc_{c}" for c in cols],
                  *[f"_in_{c}" for c in cols])


def running_max_before(df: DataFrame, keys: list[str], order: str, col: str,
                       out: str, ch: Chunking | None = None) -> DataFrame:
    """Add ``out``: the maximum of ``col`` over the key's earlier rows."""
    ch = ch or chunking(df, order)
    d = df.withColumn(_CHUNK, ch.chunk(order))
    local = (Window.partitionBy(*keys, _CHUNK).orderBy(order)
             .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("_loc_max", F.max(col).over(local))
    summary = d.groupBy(*keys, _CHUNK).agg(F.max(col).alias("_chk_max"))
    before = (Window.partitionBy(*keys).orderBy(_CHUNK)
              .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.withColumn("_in_max", F.max("_chk_max").over(before))
    d = _attach(d, summary, keys, ["_in_max"])
    return (d.withColumn(out, F.greatest("_loc_max", "_in_max"))
            .drop(_CHUNK, "_loc_max", "_in_max"))


def dense_positions(df: DataFrame, order: str, out: str,
                    target_rows: int = 1 << 14) -> DataFrame:
    """Add ``out``: the 0-based position of each row in the whole table by
    ``order`` (unique), without a global single-partition window.

    Rows are bucketed by ``order``; a bucket's rows are numbered inside the
    bucket and offset by the sizes of the buckets before it.  The bucket
    table has about ``rows / target_rows`` entries and is broadcast.
    """
    stats = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"),
                   F.count(F.lit(1)).alias("n")).first()
    if stats is None or not stats["n"]:
        return df.withColumn(out, F.lit(None).cast("long"))
    lo, hi, n = int(stats["lo"]), int(stats["hi"]), int(stats["n"])
    span = hi - lo + 1
    width = min(span, max(1, -(-span * target_rows // n)))
    bucket = F.expr(f"(`{order}` - ({lo}L)) div ({width}L)")
    d = df.withColumn("_bucket", bucket)
    sizes = d.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(whole), F.lit(0))).drop("_n")
    d = d.join(F.broadcast(offsets), "_bucket")
    local = Window.partitionBy("_bucket").orderBy(order)
    return (d.withColumn(out, F.col("_offset") + F.row_number().over(local) - 1)
            .drop("_bucket", "_offset"))
