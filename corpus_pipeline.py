"""A training corpus from raw documents: filter, deduplicate, decontaminate, pack.

Every stage takes the session, the documents that the stage before kept and
the folder of the other tables.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.llm.benchmark import find_benchmark_items
from leadspark.llm.common import read, stored
from leadspark.llm.language import UNKNOWN, fit_languages, identify_languages
from leadspark.llm.near_copies import near_copies
from leadspark.llm.packing import pack_documents
from leadspark.llm.passages import remove_passages


def identify(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the language found; texts without any language go."""
    found = identify_languages(docs, fit_languages(docs)).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return docs.join(near_copies(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing left go."""
    return (remove_passages(docs).where("n_removed = 0 or n_removed < n_words")
            .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
                        .cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    leaks = find_benchmark_items(docs, read(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens; each piece has its token ids and its place."""
    return pack_documents(docs, with_ids=True)


STAGES = [("language", identify), ("near copies", drop_near_copies), ("passages", cut_passages),
          ("benchmark", drop_leaks), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each stage's result is written and read again."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
