"""Leads that re-enter the same person.

Leads that share an email or a phone number match, and matches chain.  Every key
links its leads to the smallest one, and rounds of star contractions join the
links to groups.  Their number grows with the logarithm of the longest chain.  No
task holds a group or all leads of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text
from .leads import materialize

#: Digits that a phone number needs to count as one.
LEAST_DIGITS = 7


def contact_keys(leads: DataFrame) -> DataFrame:
    """``id`` and ``key`` for each usable email and phone number of each lead."""
    email = text.normalize_email(text.js_trim(F.col("email")))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    keys = F.array(F.when(F.length(email) - F.length(F.replace(email, F.lit("@"))) == 1, F.concat(F.lit("email "), email)),
                   F.when(F.length(digits) >= LEAST_DIGITS, F.concat(F.lit("phone "), digits)))
    return leads.select("id", F.explode(F.array_compact(keys)).alias("key"))


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links lead to, for all but the roots.

    ``links`` has the columns ``a`` and ``b``.  Each round hangs a node's
    larger neighbours on its smallest one, and then its smaller ones.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        sign = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if sign == before:
            return edges.toDF("node", "root")
        before = sign
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select("v", "m").union(least.select("u", "m"))
        edges = materialize(small.toDF("u", "v").distinct())


def duplicate_leads(leads: DataFrame) -> DataFrame:
    """Every lead of a group of two or more, and the group's lead to keep: the earliest, of equals the smallest id."""
    keys = contact_keys(leads)
    first = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    roots = connected(keys.join(first, "key").select(F.col("id").alias("a"), F.col("first").alias("b")))
    members = roots.union(roots.select("root", "root").distinct())
    groups = members.join(leads.select(F.col("id").alias("node"), "created_at"), "node").groupBy("root").agg(
        F.min(F.struct("created_at", "node"))["node"].alias("kept_id"), F.count("*").alias("group_size"))
    return members.join(groups, "root").select(
        F.col("node").alias("lead_id"), "kept_id", (F.col("node") == F.col("kept_id")).alias("is_kept"), "group_size")
