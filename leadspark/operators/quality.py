"""Validation, cleaning and constraint checks as table jobs.

A rejected row lists every rule it failed.  All rules are built-in column
expressions; the checks run as one pass over each table, plus one
aggregation per uniqueness rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import text

NAME_MAX = 100
PHONE_MIN, PHONE_MAX = 5, 30
NOTES_MAX = 2000


def _errors(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names whose failure condition holds, in rule order."""
    return F.array_compact(F.array(*[
        F.when(F.coalesce(bad, F.lit(False)), F.lit(name)) for name, bad in checks]))


def _name_bad(c: Column, required: bool) -> Column:
    n = text.code_points(text.js_trim(c))
    bad = (n < 1) | (n > NAME_MAX)
    return F.when(c.isNull(), F.lit(required)).otherwise(bad)


def _present_bad(c: Column, bad: Column) -> Column:
    return F.when(c.isNull(), F.lit(False)).otherwise(bad)


def lead_field_errors(mode: str) -> Column:
    """Failed lead fields in rule order; ``mode`` is create or patch."""
    c = F.col
    checks = [
        ("name", _name_bad(c("name"), mode == "create")),
        ("email", _present_bad(c("email"), ~text.is_valid_email(c("email")))),
        ("phone", _present_bad(c("phone"), (text.code_points(c("phone")) < PHONE_MIN)
                               | (text.code_points(c("phone")) > PHONE_MAX))),
        ("source", _present_bad(c("source"), ~c("source").isin(schemas.SOURCES))),
        ("status", _present_bad(c("status"), ~c("status").isin(schemas.STATUSES))),
        ("notes", _present_bad(c("notes"), text.code_points(c("notes")) > NOTES_MAX)),
    ]
    return _errors(checks)


def user_field_errors(mode: str) -> Column:
    c = F.col
    required = mode == "create"
    checks = [
        ("name", _name_bad(c("name"), required)),
        ("email", F.when(c("email").isNull(), F.lit(required))
         .otherwise(~text.is_valid_email(c("email")))),
        ("role", F.when(c("role").isNull(), F.lit(required))
         .otherwise(~c("role").isin(schemas.ROLES))),
    ]
    return _errors(checks)


def _validated(df: DataFrame, mode: str, errors: Column) -> DataFrame:
    return (df.select(F.lit(mode).alias("mode"), "seq", errors.alias("errors"))
            .select("mode", "seq", (F.size("errors") == 0).alias("valid"), "errors"))


def validate_leads(intake: DataFrame, patches: DataFrame) -> DataFrame:
    return _validated(intake, "create", lead_field_errors("create")).unionByName(
        _validated(patches, "patch", lead_field_errors("patch")))


def validate_users(intake: DataFrame, patches: DataFrame) -> DataFrame:
    return _validated(intake, "create", user_field_errors("create")).unionByName(
        _validated(patches, "patch", user_field_errors("patch")))


def normalize_contacts(leads: DataFrame, empty_to_null: bool = False) -> DataFrame:
    name = text.js_trim(F.col("name"))
    email = text.normalize_email(F.col("email"))
    phone = F.col("phone")
    if empty_to_null:
        name, email, phone = (F.nullif(name, F.lit("")), F.nullif(email, F.lit("")),
                              F.nullif(phone, F.lit("")))
    return leads.select("id", name.alias("name"), email.alias("email"),
                        phone.alias("phone"))


def _blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def check_contact_formats(leads: DataFrame) -> DataFrame:
    email, phone = F.col("email"), F.col("phone")
    return leads.select(
        "id",
        F.coalesce(text.has_visible_char(F.col("name")), F.lit(False)).alias("name_ok"),
        (_blank(email) | email.rlike(text.FORM_EMAIL)).alias("email_ok"),
        (_blank(phone) | phone.rlike(text.FORM_PHONE)).alias("phone_ok"))


LISTS = {
    ("users", "role"): schemas.ROLES,
    ("leads", "status"): schemas.STATUSES,
    ("leads", "source"): schemas.SOURCES,
}
UNIQUE = {"users": ["email"], "refresh_tokens": ["token"]}
FINDING_COLS = ["table_name", "row_key", "rule", "column_name"]


def _row_rules(name: str, df: DataFrame) -> DataFrame:
    """not_null, too_long and not_in_list findings of one table, one pass."""
    key = df.columns[0]
    rules: list[Column] = []
    for col in schemas.REQUIRED.get(name, []):
        rules.append(F.when(F.col(col).isNull(),
                            F.struct(F.lit("not_null").alias("rule"),
                                     F.lit(col).alias("column_name"))))
    for col, limit in schemas.LENGTH_LIMITS.get(name, {}).items():
        rules.append(F.when(F.length(col) > limit,
                            F.struct(F.lit("too_long").alias("rule"),
                                     F.lit(col).alias("column_name"))))
    for (tname, col), values in LISTS.items():
        if tname == name:
            rules.append(F.when(F.col(col).isNotNull() & ~F.col(col).isin(values),
                                F.struct(F.lit("not_in_list").alias("rule"),
                                         F.lit(col).alias("column_name"))))
    found = df.select(F.col(key).cast("string").alias("row_key"),
                      F.explode(F.array_compact(F.array(*rules))).alias("f"))
    return found.select(F.lit(name).alias("table_name"), "row_key",
                        F.col("f.rule").alias("rule"),
                        F.col("f.column_name").alias("column_name"))


def _repeats(name: str, df: DataFrame, col: str, rule: str) -> DataFrame:
    """Rows whose ``col`` value is held by several rows (partial aggregation
    first, then a join of the repeated values back to their rows)."""
    key = df.columns[0]
    dup = (df.where(F.col(col).isNotNull()).groupBy(col)
           .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    if col == key:
        # The repeated value names its rows; one finding for each of them.
        rows = dup.select(F.explode(F.array_repeat(key, F.col("_n").cast("int"))).alias(key))
    else:
        rows = df.join(dup.select(F.col(col).alias("_v")), F.col(col) == F.col("_v"), "left_semi")
    return rows.select(F.lit(name).alias("table_name"),
                       F.col(key).cast("string").alias("row_key"),
                       F.lit(rule).alias("rule"), F.lit(col).alias("column_name"))


def constraint_findings(name: str, df: DataFrame) -> DataFrame:
    parts = [_row_rules(name, df), _repeats(name, df, df.columns[0], "duplicate_key")]
    for col in UNIQUE.get(name, []):
        parts.append(_repeats(name, df, col, "duplicate_unique"))
    return reduce(DataFrame.unionByName, parts)


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [constraint_findings(n, tables[n]) for n in schemas.STORED]
    return reduce(DataFrame.unionByName, parts).dropDuplicates(FINDING_COLS)


REFERENCES = [
    ("leads", "assigned_to", "users", "id"),
    ("leads", "created_by", "users", "id"),
    ("activity_logs", "lead_id", "leads", "id"),
    ("activity_logs", "user_id", "users", "id"),
    ("refresh_tokens", "user_id", "users", "id"),
    ("agent_assignment_tracker", "agent_id", "users", "id"),
]


def find_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null references without a parent: one anti join per reference."""
    parts = []
    for child, col, parent, pcol in REFERENCES:
        c = tables[child]
        p = tables[parent].select(F.col(pcol).alias("_p")).where(F.col("_p").isNotNull())
        miss = (c.where(F.col(col).isNotNull())
                .join(p, F.col(col) == F.col("_p"), "left_anti"))
        parts.append(miss.select(F.lit(child).alias("child_table"),
                                 F.lit(col).alias("child_column"),
                                 F.col(c.columns[0]).cast("string").alias("row_key"),
                                 F.col(col).alias("missing")))
    return reduce(DataFrame.unionByName, parts)
