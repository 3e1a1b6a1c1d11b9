"""JSON payloads: what counts as one object, and how it is shown.  The payloads are made up."""

import json

import pytest
from pyspark.sql import functions as F

from leadspark.functions import details

TEXTS = {
    '{"name":"a"}': "a",
    ' {"name" : "a"} ': "a",
    '{"name":"a","name":"b"}': "b",
    '{"name":null}': None,
    "{}": None,
    '{"name":"a"},"x":1': False,
    '{"name":"a"},{"name":"b"}': False,
    '{"name":"a"}]': False,
    '{"name":"a"},"end of details"],["x"': False,
    '["a"]': False,
    '"a"': False,
    "1": False,
    "null": False,
    "": False,
    '{"name":': False,
    '{"name":"a"} x': False,
}


@pytest.fixture(scope="module")
def parsed(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    m = details.object_map(F.col("text"))
    return {r["text"]: r for r in rows.select("text", m.isNotNull().alias("ok"), details.field(m, "name").alias("name")).collect()}


@pytest.mark.parametrize("text", TEXTS)
def test_only_one_whole_object_parses(parsed, text):
    want = TEXTS[text]
    assert parsed[text]["ok"] == (want is not False)
    assert parsed[text]["name"] == (want or None)


def test_nested_values_are_indented_in_key_order(spark):
    value = {"b": [1, {"long": "é\"x", "a": None}, []], "a": {}, "name": {"to": {"x": [True]}, "at": "z"}}
    got = spark.createDataFrame([(json.dumps(value),)], "text string").select(
        details.timeline(F.lit("LEAD_UPDATED"), details.object_map(F.col("text")))).first()[0]

    def ordered(v):
        if isinstance(v, dict):
            return {k: ordered(v[k]) for k in sorted(v, key=lambda k: (len(k.encode()), k.encode()))}
        return [ordered(x) for x in v] if isinstance(v, list) else v
    assert got == json.dumps(ordered(value), indent=2, ensure_ascii=False)
