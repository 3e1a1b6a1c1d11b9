"""Structured Streaming versions of intake, changes, sessions and quotas.

The command streams are file streams of Parquet command logs.  Each
micro-batch runs the batch jobs inside ``foreachBatch`` on the state that
:mod:`.progress` hands it, and writes its outputs and the new state under
folders named by its batch id.  A micro-batch that Spark repeats after a
failure overwrites its own output, repeated commands change nothing, and
commands that arrive late take the stream back to the state before them.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import leads as lead_ops
from ..operators import quota as quota_ops
from ..operators import sessions as session_ops
from ..sources import tables as src
from .progress import NOTHING, Step, chain, exists, is_folder, result, steps

#: What a micro-batch reads of one log at most, unless a single file is larger.
MICRO_BATCH_BYTES = 1 << 30


def command_stream(spark: SparkSession, folder: str, name: str,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one command log in order of arrival.

    The log is either a folder of part files, as Spark writes tables, or the
    files ``<name>*.parquet`` of ``folder``.  A micro-batch takes files of
    ``MICRO_BATCH_BYTES`` together, or ``files_per_trigger`` files: each runs
    dozens of Spark jobs, however small its files are.
    """
    path = src.table_path(folder, name)
    size = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", MICRO_BATCH_BYTES)
    stream = spark.readStream.schema(spark.read.parquet(path).schema).option(*size)
    if is_folder(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def _run(stream: DataFrame, handler, root: str) -> None:
    q = (stream.writeStream.foreachBatch(handler)
         .option("checkpointLocation", os.path.join(root, "checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()


# ------------------------------------------------------------------ intake


def stream_intake(spark: SparkSession, folder: str, root: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Create and assign leads as intake files arrive; returns the outcomes."""
    t = src.Tables(spark, folder)
    users = t.users
    stored_tracker = t.tracker.withColumn("last_assigned_seq", F.lit(None).cast("long"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        step = Step(spark, root, batch, batch_id)
        state = step.state("tracker")
        r = lead_ops.create_leads(step.rows, t.leads.limit(0), users,
                                  stored_tracker if state is None else state, keep_seq=True)
        step.write(r.outcomes, "outcomes")
        step.write(r.leads, "leads")
        step.write(r.events, "events")
        step.write(r.extra["outbox"], "outbox")
        step.write(r.rejects, "rejects")
        step.write(r.tracker, os.path.join("state", "tracker"))
        step.done()

    _run(command_stream(spark, folder, "lead_intake", files_per_trigger), handle, root)
    return result(spark, root, "outcomes")


# ----------------------------------------------------------------- changes


def latest_version(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest complete version of a table that ``stream_changes`` has written under ``root``."""
    return spark.read.parquet(os.path.join(root, "versions", str(_versions(spark, root) - 1), name))


def _versions(spark: SparkSession, root: str) -> int:
    """How many versions are complete: the last of their tables has been written to its end."""
    count = 0
    while exists(spark, os.path.join(root, "versions", str(count), "activity_logs", "_SUCCESS")):
        count += 1
    return count


def stream_changes(spark: SparkSession, folder: str, root: str,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Apply patches and deletions in seq order, whichever log arrives first.

    A micro-batch applies the commands up to the lower progress of the two
    logs, and the others keep waiting, also across restarts.  When the input
    ends, the waiting ones are applied to a copy of the state, and the resulting
    ``leads``, ``activity_logs`` and tracker loads are written as a new version
    (see ``latest_version``).  Returns the outcome of every command so far.
    """
    t = src.Tables(spark, folder)
    users, base_leads = t.users, t.leads
    lead_cols = [f.name for f in schemas.LEADS.fields]
    patch_cols = [f.name for f in schemas.LEAD_PATCHES.fields]
    patches = command_stream(spark, folder, "lead_patches", files_per_trigger).select(
        F.lit("patch").alias("kind"), *patch_cols)
    deletes = command_stream(spark, folder, "lead_deletes", files_per_trigger).select(
        F.lit("delete").alias("kind"), "seq", "ts", "actor_id", "lead_id",
        *[F.lit(None).cast("string").alias(c) for c in patch_cols[4:]])

    def current_leads(overlay: DataFrame | None) -> DataFrame:
        if overlay is None:
            return base_leads
        return (base_leads.join(overlay.select("id"), "id", "left_anti")
                .unionByName(overlay.where(~F.col("_deleted")).select(*lead_cols)))

    def apply(ready: DataFrame, overlay: DataFrame | None, tracker: DataFrame | None) -> dict[str, DataFrame]:
        """Outcomes, events and rejects of the commands, and the state after them."""
        ready = lead_ops.materialize(ready)
        tracker = t.tracker if tracker is None else tracker
        pat = ready.where(F.col("kind") == "patch").select(*patch_cols)
        dele = ready.where(F.col("kind") == "delete").select("seq", "ts", "actor_id", "lead_id")
        named = ready.select(F.col("lead_id").alias("id")).distinct()
        current = lead_ops.materialize(current_leads(overlay).join(named, "id", "left_semi"))
        first = lead_ops.delete_leads(dele, current, users, t.activity_logs.limit(0),
                                      tracker).extra["deleted_at"]
        pr = lead_ops.patch_leads(pat, current, users, tracker, deleted_at=first)
        patched = lead_ops.materialize(pr.leads)
        dr = lead_ops.delete_leads(dele, patched, users, t.activity_logs.limit(0), pr.tracker)
        out = (pr.outcomes.select("seq", F.lit("patch").alias("kind"), "outcome", "lead_id")
               .unionByName(dr.outcomes.select("seq", F.lit("delete").alias("kind"),
                                               "outcome", "lead_id")))
        gone = dr.outcomes.where(F.col("outcome") == "deleted").select(
            F.col("lead_id").alias("id"), F.lit(True).alias("_gone")).distinct()
        changed = patched.join(gone, "id", "left").withColumn(
            "_deleted", F.coalesce("_gone", F.lit(False))).drop("_gone")
        if overlay is not None:
            changed = overlay.join(changed.select("id"), "id", "left_anti").unionByName(changed)
        return {"outcomes": out, "events": pr.events.unionByName(dr.events), "rejects_patches": pr.rejects,
                "rejects_deletes": dr.rejects, "state/leads": changed, "state/tracker": dr.tracker}

    def handle(batch: DataFrame, batch_id: int) -> None:
        step = Step(spark, root, batch, batch_id)
        top = dict(batch.groupBy("kind").agg(F.max("seq")).collect())
        reached = {kind: max(top.get(kind, NOTHING), NOTHING if step.last is None else step.last[kind])
                   for kind in ("patch", "delete")}
        upto = min(reached.values())
        for part, df in apply(step.rows.where(F.col("seq") <= upto), step.state("leads"), step.state("tracker")).items():
            step.write(df, part)
        step.done(upto, **reached)

    _run(patches.unionByName(deletes), handle, root)
    found = steps(spark, root)
    last = max(found)
    state = lambda part: spark.read.parquet(os.path.join(root, "state", part, f"batch_id={last}"))
    waiting = src.distinct_seq(spark.read.parquet(os.path.join(root, "received")).drop("batch_id")
                               .where(F.col("seq") > found[last]["applied"]))
    end = {part: lead_ops.materialize(df) for part, df in apply(waiting, state("leads"), state("tracker")).items()}
    version = os.path.join(root, "versions", str(_versions(spark, root)))
    put = lambda df, name: df.write.mode("overwrite").parquet(os.path.join(version, name))
    put(current_leads(end["state/leads"]), "leads")
    put(end["state/tracker"], "agent_assignment_tracker")
    events = result(spark, root, "events").unionByName(end["events"]).select(*t.activity_logs.columns)
    removed = end["state/leads"].where("_deleted").select(F.col("id").alias("lead_id"))
    put(t.activity_logs.unionByName(events).join(removed, "lead_id", "left_anti").select(*t.activity_logs.columns),
        "activity_logs")
    return result(spark, root, "outcomes").unionByName(end["outcomes"])


# ---------------------------------------------------------------- sessions


def stream_sessions(spark: SparkSession, folder: str, root: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the session store from the login/logout stream.

    A micro-batch stores its accepted logins and logouts.  When the input ends,
    those since the last session store are applied to it in one go and the next
    store is written, so its size does not weigh on every micro-batch.
    """
    t = src.Tables(spark, folder)
    users = t.users

    def handle(batch: DataFrame, batch_id: int) -> None:
        step = Step(spark, root, batch, batch_id)
        r = session_ops.judge_events(step.rows, users)
        step.write(r["events"], "events")
        step.write(r["rejects"], "rejects")
        step.write(r["accepted"], os.path.join("state", "accepted"))
        step.done()

    _run(command_stream(spark, folder, "session_events", files_per_trigger), handle, root)
    store = lambda batch_id: os.path.join(root, "state", "sessions", f"batch_id={batch_id}")
    batches = chain(steps(spark, root))
    stored = next((k for k, b in enumerate(batches) if exists(spark, os.path.join(store(b), "_SUCCESS"))), len(batches))
    if stored:
        before = spark.read.parquet(store(batches[stored])) if stored < len(batches) else t.refresh_tokens
        accepted = result(spark, root, os.path.join("state", "accepted"), batches[:stored])
        session_ops.remaining_sessions(before, accepted).write.mode("overwrite").parquet(store(batches[0]))
    return spark.read.parquet(store(batches[0])).select(*session_ops.SESSION_COLS)


# ------------------------------------------------------------------ quotas

_WINDOWS = "client string, api_end long, api_count long, auth_end long, auth_count long"
_COLUMNS = [c.split()[0] for c in _WINDOWS.split(", ")]


def stream_request_quota(spark: SparkSession, folder: str, root: str,
                         files_per_trigger: int | None = None,
                         api_limit: int = schemas.API_LIMIT,
                         auth_limit: int = schemas.AUTH_LIMIT) -> DataFrame:
    """Per-client quota decisions from the request stream, each counted once."""
    fold = quota_ops.window_folder(quota_ops.WINDOW_US)

    def decide(rows: pd.DataFrame, windows: pd.DataFrame) -> pd.DataFrame:
        """Decisions on one client's requests, and a last row (without seq) with its windows after them."""
        if len(windows):
            client, *open_ = (None if pd.isna(x) else x for x in windows.iloc[0][_COLUMNS])
            api_end, api_n, auth_end, auth_n = open_
        else:
            client, api_end, api_n, auth_end, auth_n = rows["client"].iloc[0], None, 0, None, 0
        rows = rows.sort_values("seq")
        cls, ts = rows["_class"].to_numpy(), rows["_tsu"].to_numpy()
        limiter = np.array([None] * len(rows), dtype=object)
        counted = np.flatnonzero(pd.notna(cls))
        flags, api_end, api_n = fold(ts[counted], api_limit, api_end, api_n)
        limiter[counted[flags]] = "api"
        auth = counted[~flags & (cls[counted] == "auth")]
        flags, auth_end, auth_n = fold(ts[auth], auth_limit, auth_end, auth_n)
        limiter[auth[flags]] = "auth"
        whole = lambda values: pd.array(values, dtype="Int64")
        none = [None] * len(rows)
        return pd.DataFrame({"seq": whole([*rows["seq"], None]), "limiter": [*limiter, None], "client": client,
                             "api_end": whole([*none, api_end]), "api_count": whole([*none, api_n]),
                             "auth_end": whole([*none, auth_end]), "auth_count": whole([*none, auth_n])})

    def handle(batch: DataFrame, batch_id: int) -> None:
        step = Step(spark, root, batch, batch_id)
        windows = step.state("windows")
        windows = spark.createDataFrame([], _WINDOWS) if windows is None else windows
        found = lead_ops.materialize(step.rows.groupBy("client").cogroup(windows.groupBy("client")).applyInPandas(
            decide, "seq long, limiter string, " + _WINDOWS))
        step.write(found.where("seq is not null").select(
            "seq", "client", F.col("limiter").isNull().alias("allowed"), "limiter"), "decisions")
        step.write(found.where("seq is null").select(*_COLUMNS), os.path.join("state", "windows"))
        step.done()

    _run(command_stream(spark, folder, "requests", files_per_trigger).select(
        "seq", "client", F.unix_micros("ts").alias("_tsu"), quota_ops.path_class(F.col("path")).alias("_class")), handle, root)
    return result(spark, root, "decisions")
