"""Small cases of single rules, with the results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from leadspark.functions import details, text
from leadspark.operators import sessions
from leadspark.sources import archive


def test_details_must_be_one_json_object(spark):
    # Made-up payloads, whole and damaged.
    cases = {'{"name":"a"}': True, ' { } ': True, '{"a":{"b":[1]}}': True, None: True, '{"name":"a"}{"x":1}': False,
             '{"name":"a"} junk }': False, '{"name":"a"': False, "[1]": False, "": False, "7": False}
    df = spark.createDataFrame([(k,) for k in cases], "d string").withColumn("m", details.object_map(F.col("d")))
    got = {r["d"]: r["ok"] for r in df.select("d", details.parse_ok(F.col("d"), F.col("m")).alias("ok")).collect()}
    assert got == cases


def test_trailing_backslash_makes_the_last_wildcard_plain(spark):
    df = spark.createDataFrame([("ab%",), ("xab%",), ("abc",), ("ab",)], "c string")
    assert [r["c"] for r in df.where(text.contains_like(F.col("c"), "ab\\")).collect()] == ["ab%", "xab%"]


def test_token_of_unknown_and_known_user_is_valid(spark):
    now = dt.datetime(2026, 7, 1)
    stored = spark.createDataFrame([("t", "a", now), ("t", "b", now)], "token string, user_id string, expires_at timestamp")
    users = spark.createDataFrame([("b", "B", "b@x.example", "agent", True)],
                                  "id string, name string, email string, role string, is_active boolean")
    got = sessions.valid_sessions(stored, users, stored.select("token"), dt.datetime(2026, 6, 30)).collect()
    assert [(r["token"], r["user_id"]) for r in got] == [("t", "b")]


def test_archive_rerun_drops_days_without_rows(spark, tmp_path):
    rows = [("1", dt.datetime(2026, 7, 1)), ("2", dt.datetime(2026, 7, 2))]
    logs = spark.createDataFrame(rows, "id string, created_at timestamp")
    assert archive.archive_activity(logs, str(tmp_path / "log")).count() == 2
    assert [tuple(r) for r in archive.archive_activity(logs.where("id = '1'"), str(tmp_path / "log")).collect()] == [
        (dt.date(2026, 7, 1), 1)]
