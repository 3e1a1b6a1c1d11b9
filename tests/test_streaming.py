"""Streams fed in several files equal the batch jobs on the whole table, and
a restart from the checkpoint adds nothing."""

import os
import shutil
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leadspark.operators import leads, quota, sessions
from leadspark.sources import tables as src
from leadspark.streaming import jobs
from leadspark.streaming.progress import result

STORED = ["users", "leads", "activity_logs", "agent_assignment_tracker", "refresh_tokens"]


def split_copy(source: str, log: str, parts: int = 3, folder: str | None = None, same_time: bool = False) -> str:
    """A new folder with the stored tables and ``log`` cut into ``parts``
    files by seq; one row of each part is repeated in the next part.  With
    ``same_time`` all files have one modification time, as after a copy."""
    if folder is None:
        folder = tempfile.mkdtemp(prefix="stream-in-")
        for name in STORED:
            shutil.copy(os.path.join(source, f"{name}.parquet"), folder)
    table = pq.read_table(os.path.join(source, f"{log}.parquet")).sort_by("seq")
    n = table.num_rows
    cuts = [0] + [n * (i + 1) // parts for i in range(parts)]
    for i in range(parts):
        chunk = table.slice(cuts[i], cuts[i + 1] - cuts[i])
        if i > 0 and cuts[i] > 0:
            chunk = pa.concat_tables([table.slice(cuts[i] - 1, 1), chunk])
        name = f"{log}.parquet" if i == 0 else f"{log}_{i}.parquet"
        pq.write_table(chunk, os.path.join(folder, name))
        if same_time:
            os.utime(os.path.join(folder, name), (1_700_000_000, 1_700_000_000))
        else:
            time.sleep(1.1)
    return folder


@pytest.fixture(scope="module")
def whole(spark, sf001):
    return src.Tables(spark, sf001)


def test_stream_request_quota_equals_batch(spark, sf001, whole):
    folder = split_copy(sf001, "requests", same_time=True)
    root = tempfile.mkdtemp(prefix="stream-out-")
    got = jobs.stream_request_quota(spark, folder, root, files_per_trigger=1)
    want = quota.request_quota(whole.requests)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
    again = jobs.stream_request_quota(spark, folder, root)
    assert again.count() == got.count()


def test_stream_intake_equals_batch(spark, sf001, whole):
    folder = split_copy(sf001, "lead_intake", same_time=True)
    root = tempfile.mkdtemp(prefix="stream-out-")
    got = jobs.stream_intake(spark, folder, root, files_per_trigger=1)
    want = leads.create_leads(whole.lead_intake, whole.leads, whole.users, whole.tracker)
    assert sorted(got.collect()) == sorted(want.outcomes.select(*got.columns).collect())
    again = jobs.stream_intake(spark, folder, root)
    assert again.count() == got.count()


def test_stream_sessions_equals_batch(spark, sf001, whole):
    folder = split_copy(sf001, "session_events", same_time=True)
    root = tempfile.mkdtemp(prefix="stream-out-")
    got = jobs.stream_sessions(spark, folder, root, files_per_trigger=1)
    want = sessions.apply_sessions(whole.session_events, whole.refresh_tokens,
                                   whole.users)["sessions"]
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("patch_files, delete_files", [(3, 1), (1, 3)])
def test_stream_changes_loses_no_command(spark, sf001, whole, patch_files, delete_files):
    folder = split_copy(sf001, "lead_patches", patch_files)
    split_copy(sf001, "lead_deletes", delete_files, folder)
    root = "file://" + tempfile.mkdtemp(prefix="stream-out-")
    late = [os.path.join(folder, f"lead_deletes_{k}.parquet") for k in range(1, delete_files)]
    for path in late:
        os.rename(path, path + ".later")
    jobs.stream_changes(spark, folder, root, files_per_trigger=1)
    for path in late:
        os.rename(path + ".later", path)
    got = jobs.stream_changes(spark, folder, root, files_per_trigger=1)
    first = leads.delete_leads(whole.lead_deletes, whole.leads, whole.users, whole.activity_logs,
                               whole.tracker).extra["deleted_at"]
    patched = leads.patch_leads(whole.lead_patches, whole.leads, whole.users, whole.tracker, deleted_at=first)
    deleted = leads.delete_leads(whole.lead_deletes, patched.leads, whole.users, whole.activity_logs,
                                 patched.tracker)
    want = patched.outcomes.select("seq", "outcome").union(deleted.outcomes.select("seq", "outcome"))
    assert sorted(got.select("seq", "outcome").collect()) == sorted(want.collect())
    after = jobs.latest_version(spark, root, "leads").select("id", "status", "assigned_to")
    assert sorted(after.collect(), key=str) == sorted(
        deleted.leads.select("id", "status", "assigned_to").collect(), key=str)


def test_small_files_share_a_micro_batch(spark, sf001):
    folder = split_copy(sf001, "lead_intake", same_time=True)
    root = tempfile.mkdtemp(prefix="stream-out-")
    assert jobs.stream_intake(spark, folder, root).count() > 0
    assert [d for d in os.listdir(os.path.join(root, "received")) if d.startswith("batch_id=")] == ["batch_id=0"]


def test_stream_sessions_goes_on_from_its_store(spark, sf001, whole):
    """Later files, the last of which comes before the one with lower seqs."""
    folder = split_copy(sf001, "session_events", 4, same_time=True)
    root = tempfile.mkdtemp(prefix="stream-out-")
    files = [os.path.join(folder, f"session_events_{k}.parquet") for k in (1, 3, 2)]
    for path in files:
        os.rename(path, path + ".later")
    jobs.stream_sessions(spark, folder, root)
    for path in files:
        os.rename(path + ".later", path)
        got = jobs.stream_sessions(spark, folder, root)
    want = sessions.apply_sessions(whole.session_events, whole.refresh_tokens, whole.users)
    assert sorted(got.collect()) == sorted(want["sessions"].collect())
    for part in ("events", "rejects"):
        found = result(spark, root, part)
        assert sorted(found.collect(), key=str) == sorted(want[part].select(*found.columns).collect(), key=str)
