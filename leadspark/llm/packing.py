"""Packing token sequences into rows of fixed length.

Documents become token pieces no longer than a row.  Each partition packs its
own pieces best-fit and emits the rows that are nearly full.  The others go
on as single items: a tree of further best-fit rounds merges them.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import blocks, read, split_words, stored

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
#: Items that one best-fit call packs at most; it bounds a task's memory.
GROUP = 200_000
#: Words a Python worker remembers the ids of.
REMEMBERED = 600_000


class WordTokenizer:
    """A tokenizer that never joins words, with the ids of known words kept.

    Since blanks separate tokens and are dropped, a text's ids are those of
    its words in a row.  So each distinct word is encoded once.
    """

    #: Words whose split into letters, digits and signs needs no tables.
    PLAIN = re.compile(r"[!-&(-;=-~À-ÖØ-öø-ÿ]+")
    PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        self.model = self.full.model
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        signs = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}
        self.signs = {b: signs[b] for b in range(256)}
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(1 << 20, np.uint32)
        self.starts = np.zeros(REMEMBERED * 2, np.int64)

    def encode_word(self, word: str) -> list[int]:
        if not self.PLAIN.fullmatch(word):
            return self.full.encode(word, add_special_tokens=False).ids
        parts = self.PARTS.findall(word.lower())
        if not word.isascii():
            parts = [p.encode().decode("latin-1").translate(self.signs) for p in parts]
        return [token.id for part in parts for token in self.model.tokenize(part)]

    def places(self, words: list[str]) -> np.ndarray:
        """Where the ids of each of the distinct words are kept."""
        if len(self.known) + len(words) > REMEMBERED:
            self.forget()
        if len(words) + len(self.known) >= len(self.starts):
            self.starts = np.zeros(2 * len(words), np.int64)
        known, starts = self.known, self.starts
        found = [known.get(word, -1) for word in words]
        new, at = [], len(known)
        for k, place in enumerate(found):
            if place < 0:
                ids = self.encode_word(words[k])
                new += ids
                found[k] = known[words[k]] = at
                starts[at + 1] = starts[at] + len(ids)
                at += 1
        end = int(starts[at])
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty(max(end, len(self.ids)), np.uint32)])
        self.ids[end - len(new):end] = new
        return np.array(found, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, and where each text's ids begin and end."""
        words, bounds = split_words(texts)
        coded = words.dictionary_encode()
        place = self.places(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        length = self.starts[place + 1] - self.starts[place]
        ends = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(self.starts[place] - ends[:-1], length) + np.arange(ends[-1])]
        return ids, ends[bounds]


@cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """The documents' token ids, an end id after each, cut into pieces.

    Only documents longer than ``capacity`` are cut.  A null text is empty and
    gives a piece that holds the end id alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer).encode
        for block in blocks(batches, "text"):
            ids, ends = encode(block.column("text"))
            rows = []
            for k in range(block.num_rows):
                own = np.append(ids[ends[k]:ends[k + 1]], np.uint32(END_ID)).astype("<u4")
                rows += [(k, n, s, own[s:s + capacity]) for n, s in enumerate(range(0, len(own), capacity))]
            of, piece, start, parts = zip(*rows)
            columns = [block.column("doc_id").take(pa.array(of)), pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array([len(p) for p in parts], pa.int64()),
                       pa.array([zlib.crc32(p) for p in parts], pa.int64())]
            if with_ids:
                columns.append(pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    names = [c.split()[0] for c in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items, longest first, each into the fullest row that still takes it.

    Returns each item's row (named by its first item), its offset there and
    the row's final fill.  The rows with room form a bit set over the free
    space, so finding the fullest one costs the same for any number of rows.
    """
    row, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free, by_room, room = 0, [[] for _ in range(capacity + 1)], {}
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        above = free >> length
        if above:
            left = length + (above & -above).bit_length() - 1
            into = by_room[left].pop()
            if not by_room[left]:
                free ^= 1 << left
        else:
            left, into = capacity, k
        row[k], offset[k] = into, capacity - left
        left -= length
        room[into] = left
        if left:
            if not by_room[left]:
                free |= 1 << left
            by_room[left].append(into)
    return row, offset, capacity - np.array([room[r] for r in row.tolist()], np.int64)


def _packed(items: pd.DataFrame, capacity: int) -> pd.DataFrame:
    row, offset, fill = best_fit(items["length"].to_numpy(), capacity)
    return items.assign(row=items["item"].to_numpy()[row], offset=offset, fill=fill)


def pack(pieces: DataFrame, capacity: int, nearly_full: float = 0.995) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length``.

    Rounds go on while they still lower the number of rows noticeably, so
    items that fit no other end the work instead of filling one task.
    """
    pieces = pieces.withColumn("item", F.monotonically_increasing_id())
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) \
        + ", row long, offset long, fill long"

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += len(batch)
            if count >= GROUP:
                yield _packed(pd.concat(held, ignore_index=True), capacity)
                held, count = [], 0
        if held:
            yield _packed(pd.concat(held, ignore_index=True), capacity)

    placed = stored(pieces.mapInPandas(local, schema), "packed-pieces")
    level, left = placed, None
    while True:
        under = level.where((F.col("fill") < nearly_full * capacity) & (F.col("row") == F.col("item"))).select(
            F.col("row").alias("item"), F.col("fill").alias("length"))
        count = under.count()
        if count < 2 or left is not None and count > 0.99 * left:
            break
        groups, left = -(-count // GROUP), count
        level = stored(under.withColumn("part", F.pmod(F.xxhash64("item", F.lit(count)), F.lit(groups)))
                       .groupBy("part").applyInPandas(
                           lambda items: _packed(items[["item", "length"]], capacity),
                           "item long, length long, row long, offset long, fill long"), "packed-rows")
        moved = level.select(F.col("item").alias("row"), F.col("row").alias("_row"), F.col("offset").alias("_by"))
        placed = placed.join(moved, "row", "left").withColumns({
            "row": F.coalesce("_row", "row"), "offset": F.col("offset") + F.coalesce("_by", F.lit(0))}).drop("_row", "_by")
        if groups == 1:
            break
    return placed.withColumnRenamed("row", "sequence_id").drop("item", "fill")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 4096,
                   with_ids: bool = False) -> DataFrame:
    """Tokenize documents and pack them into as few sequences as possible.

    One row per piece: its document, its number and start there, its length,
    the checksum of its ids, its sequence and its offset in it.  ``with_ids``
    adds the ids.  Offsets in a sequence have no gaps.  An empty table gives
    an empty result; columns besides ``doc_id`` and ``text`` are ignored.
    """
    path = str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER)
    pieces = token_pieces(docs, path, capacity, with_ids)
    if not with_ids:
        return pack(stored(pieces, "token-pieces"), capacity)
    pieces = stored(pieces.withColumn("key", F.monotonically_increasing_id()), "token-pieces")
    return pack(pieces.drop("ids"), capacity).join(pieces.select("key", "ids"), "key").drop("key")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    return pack_documents(read(spark, folder, "documents"))
