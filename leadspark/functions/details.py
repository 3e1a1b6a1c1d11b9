"""Audit payloads: the JSON text in ``activity_logs.details``.

Parsing uses Spark's VARIANT type (``try_parse_json``), cast to a map of
variants when the text is one JSON object.  All of it is built-in
expressions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .display import ARROW, DASH

# Payload keys of the known actions, with the output column each fills.
PAYLOAD_FIELDS = [
    ("name", "name"),
    ("source", "source"),
    ("status", "status"),
    ("agentId", "agent_id"),
    ("agentName", "agent_name"),
    ("from", "from_value"),
    ("to", "to_value"),
    ("leadId", "lead_ref"),
    ("leadName", "lead_name"),
    ("email", "email"),
    ("role", "role"),
]

# Objects inside objects are indented down to this depth; deeper ones stay on one line.
NESTING = 3


def object_map(details: Column) -> Column:
    """``map<string, variant>`` of a JSON object text; NULL when the text is
    not exactly one JSON object (or is NULL).  Of a repeated key the last
    value stays, which the session setting made here allows.

    The text is parsed as the first of two list items, the second being the
    text's own hash.  Text that closes the list early, or holds more than one
    value, gives other items.
    """
    own = F.hex(F.xxhash64(details))
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), details, F.lit(',"'), own, F.lit('"]'))), "$", "array<variant>")
    whole = (F.size(items) == 2) & (F.try_variant_get(F.get(items, 1), "$", "string") == own)
    return F.when(whole & F.schema_of_variant(F.get(items, 0)).startswith("OBJECT"),
                  F.try_variant_get(F.get(items, 0), "$", "map<string,variant>"))


def parse_ok(details: Column, m: Column) -> Column:
    """NULL details count as ``{}``; other text must be one JSON object
    (``m`` is its :func:`object_map`)."""
    return details.isNull() | m.isNotNull()


def value_text(v: Column) -> Column:
    """A payload value as text: strings raw, JSON null as NULL, other values
    as their JSON text."""
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
            .when(F.schema_of_variant(v) == F.lit("STRING"), v.cast("string"))
            .otherwise(F.to_json(v)))


def field(m: Column, key: str) -> Column:
    return value_text(F.try_element_at(m, F.lit(key)))


def sorted_entries(m: Column) -> Column:
    """Entries ordered as the database stores JSON objects: by key byte
    length, then by key bytes."""
    return F.array_sort(
        F.map_entries(m),
        lambda l, r: (F.when(F.octet_length(l["key"]) < F.octet_length(r["key"]), -1)
                      .when(F.octet_length(l["key"]) > F.octet_length(r["key"]), 1)
                      .when(l["key"] < r["key"], -1)
                      .when(l["key"] > r["key"], 1)
                      .otherwise(0)))


def _display_value(v: Column) -> Column:
    """How a browser template prints a value: strings raw, null as null,
    objects as [object Object], other values as JSON text."""
    kind = F.schema_of_variant(v)
    return (F.when(F.is_variant_null(v), F.lit("null"))
            .when(kind == F.lit("STRING"), v.cast("string"))
            .when(kind.startswith("OBJECT"), F.lit("[object Object]"))
            .otherwise(F.to_json(v)))


def _template_value(m: Column, key: str) -> Column:
    v = F.try_element_at(m, F.lit(key))
    return F.when(v.isNull(), F.lit("undefined")).otherwise(_display_value(v))


def _json_string(s: Column) -> Column:
    """``s`` as a quoted, escaped JSON string."""
    j = F.to_json(F.array(s))
    return j.substr(F.lit(2), F.length(j) - 2)


def _empty(m: Column) -> Column:
    return m.isNull() | (F.size(F.map_keys(m)) == 0)


def summary(action: Column, m: Column) -> Column:
    """Feed summary: ``from → to`` for status changes, else the first two
    ``key: value`` pairs; ``—`` when empty or unparseable.  ``m`` is the
    :func:`object_map` of the details, computed once per row by the caller."""
    pairs = F.transform(
        F.slice(sorted_entries(m), 1, 2),
        lambda e: F.concat(e["key"], F.lit(": "), _display_value(e["value"])))
    return (F.when(_empty(m), F.lit(DASH))
            .when(action == F.lit("STATUS_CHANGED"),
                  F.concat(_template_value(m, "from"), F.lit(ARROW),
                           _template_value(m, "to")))
            .otherwise(F.array_join(pairs, ", ")))


def _indented(v: Column, depth: int = 1) -> Column:
    """A value as JSON whose inner lines are indented by two spaces a level."""
    if depth > NESTING:
        return F.to_json(v)
    kind = F.schema_of_variant(v)
    items = F.transform(F.try_variant_get(v, "$", "array<variant>"), lambda item: _indented(item, depth + 1))
    return (F.when(kind.startswith("OBJECT"), _object_text(F.try_variant_get(v, "$", "map<string,variant>"), depth))
            .when(kind.startswith("ARRAY"), _block(items, "[]", depth)).otherwise(F.to_json(v)))


def _block(lines: Column, ends: str, depth: int) -> Column:
    """Lines between brackets, one level deeper than ``depth``; just the brackets if there are none."""
    inner, outer = "\n" + "  " * (depth + 1), "\n" + "  " * depth
    return F.when(F.size(lines) == 0, F.lit(ends)).otherwise(
        F.concat(F.lit(ends[0] + inner), F.array_join(lines, "," + inner), F.lit(outer + ends[1])))


def _object_text(m: Column, depth: int = 0) -> Column:
    return _block(F.transform(sorted_entries(m), lambda e: F.concat(
        _json_string(e["key"]), F.lit(": "), _indented(e["value"], depth + 1))), "{}", depth)


def timeline(action: Column, m: Column) -> Column:
    """Timeline text: ``from → to`` for status changes, else the object as
    JSON indented by two spaces; ``—`` when empty or unparseable.  ``m`` is
    the :func:`object_map` of the details."""
    return (F.when(_empty(m), F.lit(DASH))
            .when(action == F.lit("STATUS_CHANGED"),
                  F.concat(_template_value(m, "from"), F.lit(ARROW),
                           _template_value(m, "to")))
            .otherwise(_object_text(m)))
