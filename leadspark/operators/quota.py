"""Per-client request quotas over a request log.

Each quota keeps, per client, a window that opens at the first request it
counts and lasts 15 minutes; the next window opens at the first counted
request at or after the end (by ``ts``, in ``seq`` order, so late rows join
the current window).  Every counted request adds one and is throttled when
its window's count exceeds the limit.  The api quota counts every /api
request; the auth quota counts the /api/auth requests the api quota allowed.

A request that opens a window is never earlier than any request before it, so
only a client's peaks matter: the latest ``ts`` seen so far.  A peak 15 minutes
after the one before opens a window for certain.  Every other peak points to
the one that would open the next window, and following these pointers from the
certain openers gives the rest.  Pointers are looked up in cells of 15 minutes,
and long chains are shortened by joins that double the step, so no task holds
a client's requests, not even those of a client that never pauses.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from . import scans
from .leads import materialize

WINDOW_US = schemas.QUOTA_WINDOW_MINUTES * 60 * 1_000_000


def path_class(path: Column) -> Column:
    """'auth' under /api/auth, 'api' under /api, else NULL (case-insensitive,
    query string ignored)."""
    p = F.lower(F.substring_index(path, "?", 1))
    auth = (p == F.lit("/api/auth")) | p.startswith("/api/auth/")
    api = (p == F.lit("/api")) | p.startswith("/api/")
    return F.when(auth, F.lit("auth")).when(api, F.lit("api"))


def window_folder(window_us: int = WINDOW_US):
    """A fold over one client's counted requests in seq order.

    The returned function maps ``(ts_us, limit, end, count)`` to
    ``(throttled flags, end, count)`` so a caller can continue the fold
    across micro-batches.  It is built as a closure so that Spark ships it to
    the Python workers by value.
    """
    def fold(ts_us, limit, end=None, count=0):
        out = np.zeros(len(ts_us), dtype=bool)
        for i, t in enumerate(ts_us):
            if end is None or t >= end:
                end = int(t) + window_us
                count = 0
            count += 1
            out[i] = count > limit
        return out, end, count
    return fold


def _peaks(counted: DataFrame) -> DataFrame:
    """Add ``_peak``, the client's latest time up to each row, and its ``_cell`` of one window length."""
    ch = scans.chunking(counted.select("seq"), "seq")
    d = scans.running_max_before(counted, ["client"], "seq", "_tsu", "_before", ch)
    d = d.withColumn("_peak", F.greatest("_tsu", "_before")).drop("_before")
    return materialize(d.withColumn("_cell", F.floor(F.col("_peak") / WINDOW_US)))


def _pointers(peaks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Peaks that open a window for certain (``client``, ``at``), and for the
    others' sake each peak's ``next`` opener, should it open one itself."""
    peaks = peaks.select("client", F.col("_cell").alias("cell"), F.col("_peak").alias("at")).distinct()
    by_cell = Window.partitionBy("client").orderBy("cell")
    cells = (peaks.groupBy("client", "cell").agg(F.min("at").alias("first"), F.max("at").alias("last"))
             .withColumns({"before": F.lag("last").over(by_cell), "after": F.lead("first").over(by_cell),
                           "after_cell": F.lead("cell").over(by_cell)})
             .withColumn("certain", F.coalesce(F.col("first") >= F.col("before") + WINDOW_US, F.lit(True))))
    # Each peak stands in its own cell, and its window's end in the next one.
    marks = peaks.select("client", F.inline(F.array(
        F.struct("cell", F.col("at").alias("time"), F.lit(None).cast("long").alias("opener")),
        F.struct((F.col("cell") + 1).alias("cell"), (F.col("at") + WINDOW_US).alias("time"), F.col("at").alias("opener")))))
    onwards = (Window.partitionBy("client", "cell").orderBy(F.desc("time"), F.asc_nulls_first("opener"))
               .rowsBetween(Window.unboundedPreceding, 0))
    ends = (marks.withColumn("here", F.min(F.when(F.col("opener").isNull(), F.col("time"))).over(onwards))
            .where("opener IS NOT NULL"))
    here = F.when(~(F.col("certain") & (F.col("here") == F.col("first"))), F.col("here"))
    there = F.when((F.col("after_cell") == F.col("cell") + 1) & (F.col("after") < F.col("last") + WINDOW_US), F.col("after"))
    steps = ends.join(cells, ["client", "cell"]).select(
        "client", F.col("opener").alias("at"), F.when(F.col("here").isNull(), there).otherwise(here).alias("next"))
    return cells.where("certain").select("client", F.col("first").alias("at")), steps.where("next IS NOT NULL")


def _follow(key, steps: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
    """All that one client's starts lead to, themselves included."""
    following = dict(zip(steps["at"].tolist(), steps["next"].tolist()))
    found = []
    for at in starts["at"].tolist():
        while at is not None:
            found.append(at)
            at = following.get(at)
    return pd.DataFrame({"client": pd.Series([key[0]] * len(found), dtype=object), "at": pd.Series(found, dtype="int64")})


def reachable(starts: DataFrame, steps: DataFrame, at_once: int = 500_000) -> DataFrame:
    """The ``client`` and ``at`` of all places that ``steps`` lead to from ``starts``, starts included.

    While there are more than ``at_once`` steps, pairs of steps are joined to
    steps of twice the length, and only those that begin where such a step
    ends are kept.  The rest is followed per client; then the places between
    are filled in, the longest steps first.
    """
    shorter = []
    steps = materialize(steps)
    while steps.count() > at_once:
        shorter.append(steps)
        second = steps.select("client", F.col("at").alias("next"), F.col("next").alias("far"))
        double = materialize(steps.join(second, ["client", "next"]).select("client", "at", F.col("far").alias("next")))
        steps = materialize(double.join(starts.union(double.select("client", "next")).distinct(),
                                        ["client", "at"], "left_semi"))
    found = steps.groupBy("client").cogroup(starts.groupBy("client")).applyInPandas(_follow, "client string, at long")
    found = materialize(found)
    for step in reversed(shorter):
        found = materialize(found.union(found.join(step, ["client", "at"]).select("client", "next")).distinct())
    return found


def _throttle(counted: DataFrame, limit: int, at_once: int) -> DataFrame:
    """Add ``_throttled`` to counted requests (seq, client, _tsu and others)."""
    peaks = _peaks(counted)
    starts, steps = _pointers(peaks)
    # A window reaches from its opener's cell into the next one at most.
    opened = (reachable(materialize(starts), steps, at_once)
              .withColumn("_cell", F.floor(F.col("at") / WINDOW_US))
              .select("client", F.inline(F.array(
                  F.struct("_cell", F.col("at").alias("own"), F.lit(None).cast("long").alias("earlier")),
                  F.struct((F.col("_cell") + 1).alias("_cell"), F.lit(None).cast("long").alias("own"),
                           F.col("at").alias("earlier")))))
              .groupBy("client", "_cell").agg(F.max("own").alias("own"), F.max("earlier").alias("earlier")))
    rows = peaks.join(opened, ["client", "_cell"]).withColumn(
        "_opened", F.when(F.col("own") <= F.col("_peak"), F.col("own")).otherwise(F.col("earlier")))
    # Spark keeps ``limit`` rows of a window per task before the shuffle.
    place = F.row_number().over(Window.partitionBy("client", "_opened").orderBy("seq"))
    last = (rows.select("client", "_opened", "seq").withColumn("_place", place).where(F.col("_place") == limit)
            .select("client", "_opened", F.col("seq").alias("_last")))
    return (rows.join(last, ["client", "_opened"], "left")
            .select(*counted.columns, F.coalesce(F.col("seq") > F.col("_last"), F.lit(False)).alias("_throttled")))


def request_quota(requests: DataFrame, api_limit: int = schemas.API_LIMIT,
                  auth_limit: int = schemas.AUTH_LIMIT, at_once: int = 500_000) -> DataFrame:
    """``allowed`` and the ``limiter`` that throttled it, for every request (one row per ``seq``).

    Limits are 1 or more.  ``at_once`` bounds the window pointers that are
    followed without joins; it changes the plan, not the result.
    """
    r = requests.select("seq", "client", F.unix_micros("ts").alias("_tsu"), path_class(F.col("path")).alias("_class"))
    api = materialize(_throttle(r.where(F.col("_class").isNotNull()), api_limit, at_once))
    to_auth = ~F.col("_throttled") & (F.col("_class") == "auth")
    auth = _throttle(api.where(to_auth).drop("_throttled"), auth_limit, at_once)
    limiter = lambda name: F.when(F.col("_throttled"), F.lit(name))
    decided = (r.where(F.col("_class").isNull()).select("seq", "client", F.lit(None).cast("string").alias("limiter"))
               .union(api.where(~to_auth).select("seq", "client", limiter("api")))
               .union(auth.select("seq", "client", limiter("auth"))))
    return decided.select("seq", "client", F.col("limiter").isNull().alias("allowed"), "limiter")
