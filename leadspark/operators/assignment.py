"""Least-loaded assignment of new leads, and the agents' load tracker.

Assigning leads one at a time (lowest load, then oldest last assignment,
then smallest id; the pick's load rises by one and its last assignment
becomes the newest) has a closed form, so a whole batch is assigned without
a loop:

* every active agent with starting load ``c0`` offers one slot at each load
  level ``c0, c0+1, ...``;
* slots are taken in the order ``(level, c0 DESC, t0, id)``: at any level,
  agents that first reach it still carry their old timestamp and go before
  the agents that climbed to it by being picked;
* rank the ``A`` agents from 0 by ``(c0 DESC, t0, id)``.  For each distinct
  starting load ``v``, the ``m`` agents with ``c0 <= v`` form a band that
  begins at slot ``start = sum(v - c0)``; lead number ``n`` falls in the last
  band with ``start <= n`` and goes to rank ``A - m + (n - start) mod m`` at
  level ``v + (n - start) div m``.

Leads are numbered by ``seq`` with :func:`scans.dense_positions` (no global
window).  The band lookup is a range join done as an equi-join on bins of
``n`` against a broadcast table whose size is bounded by the number of bands
plus a fixed number of bins; the agent lookup is a broadcast equi-join on
rank after a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from . import scans

EPOCH = "1970-01-01 00:00:00"
BAND_BINS = 4096


def agent_state(users: DataFrame, tracker: DataFrame) -> DataFrame:
    """Active agents with starting load ``c0``, timestamp ``t0`` and, when the
    tracker carries it, the seq of their last pick (``last_seq``)."""
    agents = users.where((F.col("role") == F.lit("agent"))
                         & (F.col("is_active") == F.lit(True))).select(
        F.col("id").alias("agent_id"), F.col("name").alias("agent_name"),
        F.col("email").alias("agent_email"))
    cols = ["agent_id", "lead_count", "last_assigned_at"]
    if "last_assigned_seq" in tracker.columns:
        cols.append("last_assigned_seq")
    t = tracker.select(*cols)
    if "last_assigned_seq" not in t.columns:
        t = t.withColumn("last_assigned_seq", F.lit(None).cast("long"))
    return agents.join(t, "agent_id", "left").select(
        "agent_id", "agent_name", "agent_email",
        F.coalesce("lead_count", F.lit(0)).cast("long").alias("c0"),
        F.coalesce("last_assigned_at", F.to_timestamp(F.lit(EPOCH))).alias("t0"),
        "last_assigned_seq")


def assign(requests: DataFrame, users: DataFrame, tracker: DataFrame) -> DataFrame:
    """Add ``agent_id``, ``agent_name``, ``agent_email`` and ``load_after`` to
    each request (one row per unique ``seq``), picking in ``seq`` order."""
    agents = agent_state(users, tracker)
    n_agents = agents.count()
    if n_agents == 0:
        return (requests.withColumn("agent_id", F.lit(None).cast("string"))
                .withColumn("agent_name", F.lit(None).cast("string"))
                .withColumn("agent_email", F.lit(None).cast("string"))
                .withColumn("load_after", F.lit(None).cast("int")))
    # Agents picked earlier in a running stream carry last_assigned_seq and
    # are newer than every stored timestamp.
    rank_order = [F.desc("c0"), F.col("last_assigned_seq").isNotNull().asc(),
                  F.asc("last_assigned_seq"), F.asc("t0"), F.asc("agent_id")]
    # These windows order the staff only, never the leads.
    ranked = agents.withColumn("rank", F.row_number().over(Window.orderBy(*rank_order)) - 1)
    bands = (agents.groupBy(F.col("c0").alias("v")).agg(F.count(F.lit(1)).alias("k"),
                                                        F.sum("c0").alias("s")))
    upto = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    bands = (bands.withColumn("m", F.sum("k").over(upto))
             .withColumn("start", F.col("m") * F.col("v") - F.sum("s").over(upto))
             .withColumn("next_start", F.lead("start").over(Window.orderBy("v")))
             .select("v", "m", "start", "next_start"))

    numbered = scans.dense_positions(requests, "seq", "_n")
    n_rows = requests.agg(F.count("seq")).first()[0]
    width = max(1, -(-n_rows // BAND_BINS))
    last_bin = max(0, (n_rows - 1) // width)
    # Each band is listed once per bin of n it overlaps; the final band runs
    # to the last lead.  Rows: at most bands + 2 * BAND_BINS.
    band_bins = bands.select(
        "*", F.explode(F.sequence(
            F.least(F.floor(F.col("start") / width), F.lit(last_bin)).cast("long"),
            F.when(F.col("next_start").isNull(), F.lit(last_bin))
            .otherwise(F.least(F.floor((F.col("next_start") - 1) / width),
                               F.lit(last_bin))).cast("long"))).alias("_bin"))
    band_bins = band_bins.where(F.col("_bin") >= 0)
    placed = (numbered.withColumn("_bin", (F.col("_n") / F.lit(width)).cast("long"))
              .join(F.broadcast(band_bins), "_bin")
              .where((F.col("_n") >= F.col("start"))
                     & (F.col("next_start").isNull() | (F.col("_n") < F.col("next_start")))))
    off = F.col("_n") - F.col("start")
    placed = placed.select(
        *[F.col(c) for c in requests.columns],
        (F.lit(n_agents) - F.col("m") + F.pmod(off, F.col("m"))).alias("_rank"),
        (F.col("v") + F.floor(off / F.col("m")) + 1).alias("_load_after"))
    pick = ranked.select(F.col("rank").alias("_rank"), "agent_id", "agent_name", "agent_email")
    return (placed.join(pick, "_rank")
            .withColumn("load_after", F.col("_load_after").cast("int"))
            .drop("_rank", "_load_after"))


def bump_tracker(tracker: DataFrame, assignments: DataFrame,
                 keep_seq: bool = False) -> DataFrame:
    """Add each agent's new assignments to its load and set its last
    assignment time to the ts of its highest-seq assignment."""
    per = (assignments.where(F.col("agent_id").isNotNull()).groupBy("agent_id")
           .agg(F.count(F.lit(1)).alias("_k"),
                F.max_by("ts", "seq").alias("_last"),
                F.max("seq").alias("_last_seq")))
    t = tracker
    if "last_assigned_seq" not in t.columns:
        t = t.withColumn("last_assigned_seq", F.lit(None).cast("long"))
    out = t.join(per, "agent_id", "full").select(
        "agent_id",
        (F.coalesce("lead_count", F.lit(0)) + F.coalesce("_k", F.lit(0)))
        .cast("int").alias("lead_count"),
        F.when(F.col("_k").isNotNull(), F.col("_last"))
        .otherwise(F.col("last_assigned_at")).alias("last_assigned_at"),
        F.coalesce("_last_seq", "last_assigned_seq").alias("last_assigned_seq"))
    return out if keep_seq else out.drop("last_assigned_seq")


def lower_loads(tracker: DataFrame, decrements: DataFrame) -> DataFrame:
    """Lower each agent's stored load by its number of decrements, floored at
    0 (each step is floored, which for decrements equals flooring once).
    Agents without a tracker row get none."""
    per = decrements.groupBy("agent_id").agg(F.count(F.lit(1)).alias("_k"))
    return (tracker.join(per, "agent_id", "left")
            .withColumn("lead_count", F.when(F.col("_k").isNull(), F.col("lead_count"))
                        .otherwise(F.greatest(F.col("lead_count") - F.col("_k"), F.lit(0)))
                        .cast("int"))
            .drop("_k"))


def open_counts(leads: DataFrame, users: DataFrame) -> DataFrame:
    """Recomputed tracker rows for every agent, active or not."""
    open_leads = (leads.where(F.col("assigned_to").isNotNull()
                              & ~F.coalesce(F.col("status").isin(
                                  schemas.OPEN_STATUSES_EXCLUDED), F.lit(False)))
                  .groupBy(F.col("assigned_to").alias("agent_id"))
                  .agg(F.count(F.lit(1)).alias("_n"), F.max("created_at").alias("_m")))
    agents = users.where(F.col("role") == F.lit("agent")).select(F.col("id").alias("agent_id"))
    return agents.join(open_leads, "agent_id", "left").select(
        "agent_id", F.coalesce("_n", F.lit(0)).cast("int").alias("lead_count"),
        F.col("_m").alias("last_assigned_at"))


def resync_tracker(tracker: DataFrame, leads: DataFrame, users: DataFrame) -> DataFrame:
    fresh = open_counts(leads, users)
    kept = tracker.select("agent_id", "lead_count", "last_assigned_at").join(
        fresh.select("agent_id"), "agent_id", "left_anti")
    return fresh.unionByName(kept)


def insert_if_absent(tracker: DataFrame, leads: DataFrame, users: DataFrame) -> DataFrame:
    base = tracker.select("agent_id", "lead_count", "last_assigned_at")
    new = open_counts(leads, users).join(base.select("agent_id"), "agent_id", "left_anti")
    return base.unionByName(new)


def running_load(tracker: DataFrame, creates: DataFrame, patch_decrements: DataFrame,
                 delete_decrements: DataFrame) -> DataFrame:
    """Replay load changes per agent in phase order (creates, patches,
    deletes) and seq order within a phase, flooring at 0 after every step.

    Within a phase every change has the same sign, so each step has a closed
    form from the agent's position in that phase (``ordinal_within``, which
    stays parallel for a hot agent) and the load at the phase's start:
    ``+1`` steps give ``max(c + i, i - 1)`` and ``-1`` steps ``max(0, c - i)``.
    """
    start = tracker.select("agent_id", F.col("lead_count").cast("long").alias("_c0"))
    phases = []
    for phase, df, delta in ((1, creates, 1), (2, patch_decrements, -1),
                             (3, delete_decrements, -1)):
        d = df.where(F.col("agent_id").isNotNull()).select("seq", "agent_id")
        d = scans.ordinal_within(d, ["agent_id"], "seq", "_i")
        phases.append(d.withColumn("_phase", F.lit(phase)).withColumn("delta", F.lit(delta)))
    counts = {}
    for p, d in zip((1, 2, 3), phases):
        counts[p] = d.groupBy("agent_id").agg(F.count(F.lit(1)).alias(f"_n{p}"))
    agents = (phases[0].select("agent_id").unionByName(phases[1].select("agent_id"))
              .unionByName(phases[2].select("agent_id")).dropDuplicates())
    s = agents.join(start, "agent_id", "left").withColumn("_c0", F.coalesce("_c0", F.lit(0)))
    for p in (1, 2, 3):
        s = s.join(counts[p], "agent_id", "left").withColumn(
            f"_n{p}", F.coalesce(f"_n{p}", F.lit(0)))
    s = s.withColumn("_c1", F.when(F.col("_n1") > 0,
                                   F.greatest(F.col("_c0") + F.col("_n1"), F.col("_n1") - 1))
                     .otherwise(F.col("_c0")))
    s = s.withColumn("_c2", F.when(F.col("_n2") > 0,
                                   F.greatest(F.col("_c1") - F.col("_n2"), F.lit(0)))
                     .otherwise(F.col("_c1")))
    allc = phases[0].unionByName(phases[1]).unionByName(phases[2]).join(
        s.select("agent_id", "_c0", "_c1", "_c2"), "agent_id")
    i = F.col("_i")
    load = (F.when(F.col("_phase") == 1, F.greatest(F.col("_c0") + i, i - 1))
            .when(F.col("_phase") == 2, F.greatest(F.col("_c1") - i, F.lit(0)))
            .otherwise(F.greatest(F.col("_c2") - i, F.lit(0))))
    return allc.select("seq", "agent_id", F.col("delta").cast("int"),
                       load.cast("int").alias("load_after"))
