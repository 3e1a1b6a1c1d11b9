"""Each query with reference SQL returns the same rows as DuckDB running it."""

import datetime as dt
import math
import os

import duckdb
import pytest

from leadspark import schemas
from leadspark.operators.reference import reference_sql
from leadspark.plans import command_jobs, queries


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for name in list(schemas.STORED):
        c.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet("
                  f"'{os.path.join(sf001, name + '.parquet')}')")
    return c


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, sf001, con, name):
    job = getattr(queries, name, None) or getattr(command_jobs, name)
    df = job(spark, sf001)
    got = _rows(df.collect())
    want = _rows(con.execute(reference_sql()[name]).fetchall())
    assert len(got) == len(want)
    assert got == want
