"""Near-duplicate documents from bottom-k sketches.

One hash function orders all word shingles, and a document's sketch keeps its
smallest values.  Similar documents share most of their sketch, and so also runs
of successive sketch values.  Inverted lists of such runs bring documents together,
and the sketch of the union estimates their similarity.  Only texts of documents
with a likely partner are then moved, for their full shingle sets to confirm or
refute it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import blocks, hash_words, long, parted, read, split_words, stored, window_hashes
from .components import components

#: Values in a sketch.
SKETCH = 64
#: How far an estimate may fall short: five standard deviations at a similarity of 0.8.
MARGIN = 0.25
#: Shingles that one task compares at a time; larger candidate groups are divided.
GROUP_SHINGLES = 4_000_000
#: Documents of an inverted list whose sketches one task compares at a time; longer lists are divided.
LIST_DOCS = 20_000


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes.

    A text with fewer words is one shingle; one without words has none.
    """
    found, bounds = split_words(pc.ascii_lower(texts))
    hashes = hash_words(found)
    grams = long(window_hashes(hashes, words))
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= words:
            sets.append(np.unique(grams[start:end - words + 1]))
        else:
            sets.append(long(window_hashes(hashes[start:end], max(1, end - start))))
    return sets


def _lists(sets: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate(sets) if sets else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum([len(s) for s in sets])]), pa.int32()),
                                    pa.array(flat, pa.int64()))


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Size, digest and sketch of every document's shingle set."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            sets = shingle_sets(block.column("text"), words)
            digests = [xxhash.xxh3_128_hexdigest(s.tobytes()) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.string()),
                 _lists([s[:SKETCH] for s in sets])], ["doc_id", "n_shingles", "digest", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, digest string, sketch array<long>")


def inverted_lists(sketched: DataFrame, percent: int) -> DataFrame:
    """``value`` and ``doc_id``: each document under the runs of values that follow each other in its sketch.

    The runs are as long as similar documents surely share one: three values
    from a similarity of 0.75 on, two from 0.6 on.  In sets of up to eight
    shingles a single difference can break every such run, so these sets are
    also listed by runs one shorter.
    """
    length = 3 if percent >= 75 else 2 if percent >= 60 else 1

    def runs(size: int) -> F.Column:
        return F.when(F.size("sketch") >= size, F.transform(
            F.sequence(F.lit(0), F.size("sketch") - size),
            lambda at: F.xxhash64(*(F.get("sketch", at + k) for k in range(size))))).otherwise(F.array().cast("array<bigint>"))

    keys = runs(length)
    if length > 1:
        keys = F.when(F.size("sketch") <= 8, F.concat(keys, runs(length - 1))).otherwise(keys)
    return sketched.select(F.explode(keys).alias("value"), "doc_id")


def likely_pairs(pairs: DataFrame, brief: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sketches allow for the similarity limit."""
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (padded(batch.column(c).to_pylist()) for c in ("one", "other"))
            likely = union_estimates(one, other) >= percent / 100 - MARGIN
            yield batch.select(["a", "b"]).filter(pa.array(likely))

    of = lambda key, name: brief.select(F.col("doc_id").alias(key), F.col("sketch").alias(name))
    return pairs.join(of("a", "one"), "a").join(of("b", "other"), "b").mapInArrow(estimate, "a long, b long")


def likely_in_lists(lists: DataFrame, brief: DataFrame, percent: int, limit: int) -> DataFrame:
    """Links ``(a, b)`` that join all documents of each list that are likely similar, directly or through others.

    Lists with the same members are compared once.  Long lists are cut into
    blocks of about ``limit`` documents, and every two blocks meet in one task.
    """
    member = F.xxhash64("doc_id").cast("decimal(38,0)")
    same = lists.groupBy("value").agg(F.count("*").alias("n"), F.sum(member).alias("sign"))
    kept = same.groupBy("n", "sign").agg(F.min("value").alias("value")).withColumn("blocks", F.ceil(F.col("n") * 2 / limit).cast("long"))
    block, blocks = F.pmod(F.xxhash64("doc_id"), F.col("blocks")), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    meeting = F.transform(blocks, lambda k: F.xxhash64("value", F.least(k, block), F.greatest(k, block)))
    placed = stored(lists.join(kept, "value").select("doc_id", F.explode(meeting).alias("place")), "placed-lists")
    parts = -(-4 * placed.count() // limit)

    def link(part: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, own in part.sort_values(["place", "doc_id"]).groupby("place"):
            ids = own["doc_id"].to_numpy()
            found.append(pd.DataFrame({"a": ids, "b": ids[link_sets(list(own["sketch"]), percent, exact=False)]}))
        return pd.concat(found)

    return (placed.join(brief, "doc_id").groupBy(F.pmod("place", F.lit(parts)).alias("part"))
            .applyInPandas(link, "a long, b long").where("a <> b"))


def candidate_groups(sketched: DataFrame, percent: int, limit: int = LIST_DOCS) -> DataFrame:
    """``node`` and ``root`` of documents that are likely similar, directly or through others.

    Each list's documents are first compared with its smallest one, which
    joins most copies.  Lists that still hold documents of different groups
    are then compared in full.
    """
    brief = sketched.select("doc_id", F.transform("sketch", lambda v: F.shiftright(v, 32).cast("int")).alias("sketch"))
    values = inverted_lists(sketched, percent)
    shared = values.groupBy("value").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    lists = stored(values.join(shared.select("value", "first"), "value"), "lists")
    pairs = lists.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct()
    near = stored(likely_pairs(pairs, brief, percent), "likely-pairs")
    roots = components(near)
    placed = lists.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    open_ = placed.groupBy("value").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n")).where(
        "low < high and n > 2")
    rest = stored(lists.select("value", "doc_id").join(open_.select("value"), "value"), "open-lists")
    return roots if rest.isEmpty() else components(near.union(likely_in_lists(rest, brief, percent, limit)))


def padded(sets) -> np.ndarray:
    """Sketches as rows of equal length, filled up with the largest value."""
    rows = np.full((len(sets), SKETCH), np.iinfo(np.int64).max)
    for k, s in enumerate(sets):
        rows[k, :min(SKETCH, len(s))] = s[:SKETCH]
    return rows


def union_estimates(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one padded sketch, or of each row, to the same row of others.

    It is the share of the union's own sketch that both sides hold.
    """
    both = np.sort(np.concatenate([np.broadcast_to(one, others.shape), others], axis=1), axis=1)
    shared = np.concatenate([both[:, 1:] == both[:, :-1], np.zeros((len(both), 1), bool)], axis=1)
    shared &= both < np.iinfo(np.int64).max
    new = np.concatenate([np.ones((len(both), 1), bool), both[:, 1:] != both[:, :-1]], axis=1)
    new &= both < np.iinfo(np.int64).max
    within = np.cumsum(new, axis=1) <= SKETCH
    return (shared & within).sum(axis=1) / np.maximum(1, (new & within).sum(axis=1))


def link_sets(sets: list[np.ndarray], percent: int, exact: bool = True) -> np.ndarray:
    """The first member of each set's component under the similarity limit.

    If not ``exact``, the sets are sketches and their estimates decide.
    A breadth-first search over the links; sets already reached are never
    compared again, so a group of n near copies takes about n comparisons.
    """
    count, size = len(sets), np.array([len(s) for s in sets])
    sketch = padded(sets)
    kept = np.minimum(size, SKETCH)
    values, codes = np.unique(sketch, return_inverse=True)
    codes = codes.reshape(sketch.shape)
    root, open_ = np.full(count, -1), np.ones(count, bool)
    members = order = starts = None

    def index():
        """Inverted lists of the sketch values over the sets still open."""
        members = np.flatnonzero(open_)
        flat = codes[members].ravel()
        order = np.argsort(flat, kind="stable")
        return members, order // SKETCH, np.searchsorted(flat[order], np.arange(len(values) + 1))

    for first in range(count):
        if not open_[first]:
            continue
        open_[first], root[first], queue = False, first, [first]
        while queue:
            one = queue.pop()
            if members is None or open_.sum() * 2 < len(members):
                members, order, starts = index()
            own = codes[one, :kept[one]]
            length = starts[own + 1] - starts[own]
            ends = np.cumsum(length)
            if not len(ends) or not ends[-1]:
                continue
            at = np.arange(ends[-1]) + np.repeat(starts[own] - ends + length, length)
            overlap = np.bincount(order[at], minlength=len(members))
            near = members[(overlap * 2 >= np.minimum(kept[members], kept[one])) & open_[members]]
            near = near[union_estimates(sketch[one], sketch[near]) >= percent / 100 - MARGIN] if len(near) else near
            if not exact:
                open_[near], root[near] = False, first
                queue.extend(near.tolist())
                continue
            for other in near.tolist():
                shared = len(np.intersect1d(sets[one], sets[other], assume_unique=True))
                if 100 * shared >= percent * (size[one] + size[other] - shared):
                    open_[other], root[other] = False, first
                    queue.append(other)
    return root


def _linked(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links ``(a, b)`` among the members of each part of ``(doc_id, part, grp)``."""
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in ("doc_id", "part", "grp")),
                                              _lists(shingle_sets(block.column("text"), words))],
                                             ["doc_id", "part", "grp", "shingles"])

    def link(part: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in part.sort_values(["grp", "doc_id"]).groupby("grp"):
            ids = group["doc_id"].to_numpy()
            found.append(pd.DataFrame({"a": ids, "b": ids[link_sets(list(group["shingles"]), percent)]}))
        return pd.concat(found)

    return (docs.join(members, "doc_id").select("doc_id", "part", "grp", "text")
            .mapInArrow(shingles, "doc_id long, part long, grp long, shingles array<long>")
            .groupBy("part").applyInPandas(link, "a long, b long").where("a <> b"))


def confirmed_links(docs: DataFrame, groups: DataFrame, words: int, percent: int,
                    limit: int = GROUP_SHINGLES) -> DataFrame:
    """Links that join exactly the documents connected by similarity.

    ``groups`` has ``doc_id``, ``grp`` and ``n_shingles``.  Groups within the
    limit are compared whole, many to a task.  A larger group is divided into
    blocks that all hold its first document.  Most near copies are then
    connected through it; the rest is compared with every block once more, so
    no pair between separate components is left out.
    """
    size = groups.groupBy("grp").agg(F.sum("n_shingles").alias("total"), F.min("doc_id").alias("pivot"))
    groups = stored(groups.join(size, "grp").withColumn("blocks", F.ceil(F.col("total") / limit).cast("int")), "groups")
    docs, _ = parted(docs, groups)
    total = groups.where("blocks = 1").agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(1, -(-4 * total // limit))
    whole = groups.where("blocks = 1").select("doc_id", F.pmod(F.xxhash64("grp"), F.lit(parts)).alias("part"), "grp")
    large = groups.where("blocks > 1")
    links = _linked(docs, whole, words, percent)
    if large.isEmpty():
        return links
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks").cast("long"))
    of_block = lambda *more: F.xxhash64("grp", "block", *more)
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)
    divided = large.withColumn("block", F.explode(
        F.when(F.col("doc_id") == F.col("pivot"), everywhere).otherwise(F.array(block))))
    first = stored(_linked(docs, divided.select("doc_id", of_block().alias("part"), "grp"), words, percent), "links")
    root = components(first)
    main = large.where("doc_id = pivot").join(root.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "grp", F.coalesce("root", "doc_id").alias("main"))
    rest = large.join(root.withColumnRenamed("node", "doc_id"), "doc_id", "left").join(main, "grp").where(
        F.coalesce("root", "doc_id") != F.col("main")).select("doc_id", "grp", "blocks", "n_shingles")
    slices = rest.groupBy("grp").agg(F.ceil(F.sum("n_shingles") / limit).cast("long").alias("slices"))
    own = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("slices"))
    numbered = F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)
    left = rest.join(slices, "grp").withColumn("slice", own).withColumn("block", F.explode(everywhere))
    right = large.withColumn("block", block).join(slices, "grp").withColumn("slice", F.explode(numbered))
    again = left.select("doc_id", "grp", "block", "slice").union(right.select("doc_id", "grp", "block", "slice")).distinct()
    second = _linked(docs, again.select("doc_id", of_block("slice").alias("part"), "grp"), words, percent)
    return links.union(first).union(second)


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Two documents are linked if their sets of lower-cased ``words``-word
    shingles have a Jaccard similarity of at least ``percent`` / 100.  Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable
    over links) and ``kept`` (whether that is the document's own id).
    Documents with equal sets are compared once.  Null texts and texts without
    words are linked with nothing and kept, as are rows without an id.  Rows
    that share an id count as one document.
    """
    described = stored(sketches(docs, words), "sketches")
    known = described.where("digest is not null and doc_id is not null")
    first = known.groupBy("digest").agg(F.min("doc_id").alias("first"))
    distinct = stored(known.join(first.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi"), "distinct-sketches")
    candidates = candidate_groups(distinct, percent)
    groups = candidates.union(candidates.select("root", "root").distinct()).toDF("doc_id", "grp").join(
        distinct.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")), "doc_id")
    roots = components(confirmed_links(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text"),
                                       groups, words, percent))
    component = F.coalesce("root", "first", "doc_id")
    return (described.select("doc_id", "n_shingles", "digest").join(first, "digest", "left")
            .join(roots.withColumnRenamed("node", "first"), "first", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, by two-word shingles."""
    return near_copies(read(spark, folder, "documents").select("doc_id", "text"), words=2)
