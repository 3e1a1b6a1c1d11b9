"""Role-scoped search, filtering, sorting and paging of leads and users.

Filters are plain Column predicates, so equality filters reach the Parquet
scan as pushed filters and unused columns are pruned.  Paged lists sort with
a unique tie-break (the id), take the page with ``TakeOrderedAndProject``
(each task keeps only its own top rows), and join the staff names only onto
the rows of the page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import text
from . import joins

SORT_KEYS = ["name", "email", "status", "source", "created_at", "updated_at"]
MAX_LEAD_PAGE = 100


def viewer_role(users: DataFrame, viewer_id: str) -> str | None:
    """The viewer's stored role, or None when unknown or inactive.

    A single-row lookup on the staff table; the role then becomes a literal
    predicate, so the owner filter is pushed into the leads scan.
    """
    row = (users.where((F.col("id") == F.lit(viewer_id))
                       & (F.col("is_active") == F.lit(True)))
           .select("role").limit(1).first())
    return None if row is None else row["role"]


def scope_predicate(role: str | None, viewer_id: str) -> Column:
    if role is None:
        return F.lit(False)
    if role == "agent":
        return F.coalesce(F.col("assigned_to") == F.lit(viewer_id), F.lit(False))
    return F.lit(True)


def scope_leads(leads: DataFrame, users: DataFrame, viewer_id: str) -> DataFrame:
    """Leads the viewer may see: agents their own, admins and managers all."""
    return leads.where(scope_predicate(viewer_role(users, viewer_id), viewer_id))


def search_predicate(term: str | None, literal: bool = False) -> Column:
    """Name, email or phone contains ``term`` ignoring case."""
    if term is None or term == "":
        return F.lit(True)
    match = text.contains_literal if literal else text.contains_like
    return (match(F.col("name"), term) | match(F.col("email"), term)
            | match(F.col("phone"), term))


def search_leads(leads: DataFrame, term: str | None, literal: bool = False) -> DataFrame:
    return leads.where(search_predicate(term, literal))


def check_status(status: str | None) -> None:
    if status is not None and status not in schemas.STATUSES:
        raise ValueError(f"unknown status {status!r}")


def filter_leads(leads: DataFrame, users: DataFrame, viewer_id: str,
                 term: str | None = None, status: str | None = None,
                 source: str | None = None) -> DataFrame:
    """Scope, text search and optional status/source equality, unpaged."""
    check_status(status)
    df = leads
    if status is not None:
        df = df.where(F.col("status") == F.lit(status))
    if source is not None:
        df = df.where(F.col("source") == F.lit(source))
    df = df.where(search_predicate(term, False))
    return scope_leads(df, users, viewer_id)


def check_page(page: int, limit: int, max_limit: int | None = None) -> None:
    if not isinstance(page, int) or page < 1:
        raise ValueError(f"page must be an integer from 1, got {page!r}")
    if not isinstance(limit, int) or limit < 1 or (
            max_limit is not None and limit > max_limit):
        raise ValueError(f"invalid limit {limit!r}")


def sort_columns(sort_by: str | None, sort_order: str | None) -> list[Column]:
    key = sort_by if sort_by in SORT_KEYS else "created_at"
    order = "DESC" if sort_order is None else sort_order
    if order not in ("ASC", "DESC", "asc", "desc"):
        raise ValueError(f"invalid sort order {sort_order!r}")
    c = F.col(key)
    first = c.asc_nulls_last() if order.upper() == "ASC" else c.desc_nulls_first()
    return [first, F.col("id").asc()]


def take_page(df: DataFrame, order: list[Column], page: int, limit: int) -> DataFrame:
    """Rows at sorted positions (page-1)*limit+1 .. page*limit, numbered.

    ``orderBy().limit()`` plans as a top-k per task plus one merge of at most
    ``page*limit`` rows per task, never a full sort of the table.
    """
    upto = page * limit
    top = df.orderBy(*order).limit(upto)
    numbered = top.withColumn("_rank", F.row_number().over(Window.orderBy(*order)))
    return (numbered.where(F.col("_rank") > (page - 1) * limit)
            .withColumn("position", (F.col("_rank") - (page - 1) * limit).cast("int"))
            .drop("_rank"))


def _names(users: DataFrame, prefix: str, cols=("name", "email")) -> DataFrame:
    return joins.users_view(users, prefix, cols)


def enrich_leads(leads: DataFrame, users: DataFrame) -> DataFrame:
    """Owner's and creator's current names and emails on every lead."""
    owner = _names(users, "assigned_to")
    creator = _names(users, "created_by")
    return (leads.join(owner, F.col("assigned_to") == F.col("assigned_to_id"), "left")
            .join(creator, F.col("created_by") == F.col("created_by_id"), "left")
            .select("id", "name", "status", "assigned_to", "assigned_to_name",
                    "assigned_to_email", "created_by", "created_by_name",
                    "created_by_email"))


def list_leads(leads: DataFrame, users: DataFrame, viewer_id: str,
               term: str | None = None, status: str | None = None,
               source: str | None = None, sort_by: str | None = None,
               sort_order: str | None = None, page: int = 1,
               limit: int = 10) -> DataFrame:
    check_page(page, limit, MAX_LEAD_PAGE)
    order = sort_columns(sort_by, sort_order)
    rows = filter_leads(leads, users, viewer_id, term, status, source)
    paged = take_page(rows, order, page, limit)
    owner = _names(users, "assigned_to")
    creator = _names(users, "created_by", ("name",))
    return (paged.join(owner, F.col("assigned_to") == F.col("assigned_to_id"), "left")
            .join(creator, F.col("created_by") == F.col("created_by_id"), "left")
            .select("position", "id", "name", "status", "source", "created_at",
                    "assigned_to_name", "assigned_to_email", "created_by_name"))


def page_info(leads: DataFrame, users: DataFrame, viewer_id: str,
              term: str | None = None, status: str | None = None,
              source: str | None = None, page: int = 1,
              limit: int = 10) -> DataFrame:
    """Paging header; counts before any enriching join."""
    check_page(page, limit, MAX_LEAD_PAGE)
    total = filter_leads(leads, users, viewer_id, term, status, source).agg(
        F.count(F.lit(1)).cast("long").alias("total"))
    first = F.lit((page - 1) * limit + 1).cast("long")
    shown = first <= F.col("total")
    return total.select(
        "total", F.lit(page).cast("int").alias("page"),
        F.lit(limit).cast("int").alias("page_size"),
        F.ceil(F.col("total") / F.lit(limit)).cast("long").alias("total_pages"),
        F.when(shown, first).otherwise(F.lit(0)).cast("long").alias("first_row"),
        F.when(shown, F.least(F.lit(page * limit).cast("long"), F.col("total")))
        .otherwise(F.lit(0)).cast("long").alias("last_row"))


def recent_leads(leads: DataFrame, users: DataFrame, viewer_id: str,
                 k: int = 5) -> DataFrame:
    rows = scope_leads(leads, users, viewer_id)
    order = [F.col("created_at").desc_nulls_first(), F.col("id").asc()]
    paged = take_page(rows, order, 1, k)
    owner = _names(users, "assigned_to", ("name",))
    return (paged.join(owner, F.col("assigned_to") == F.col("assigned_to_id"), "left")
            .select("position", "id", "name", "status", "created_at",
                    "assigned_to_name"))


def lookup_leads(leads: DataFrame, users: DataFrame, requests: DataFrame) -> DataFrame:
    """Outcome and details for each distinct (viewer_id, lead_id) request."""
    req = requests.select("viewer_id", "lead_id").dropDuplicates()
    viewers = (users.where(F.col("is_active") == F.lit(True)).select(
        F.col("id").alias("_vid"), F.col("role").alias("_vrole")))
    lead_cols = leads.select(F.col("id").alias("_lid"), F.col("name").alias("_name"),
                             F.col("status").alias("_status"),
                             F.col("assigned_to").alias("_owner"),
                             F.col("created_by").alias("_creator"))
    owner = _names(users, "assigned_to")
    creator = _names(users, "created_by")
    j = (req.join(viewers, F.col("viewer_id") == F.col("_vid"), "left")
         .join(lead_cols, F.col("lead_id") == F.col("_lid"), "left"))
    outcome = (F.when(F.col("_vid").isNull(), F.lit("unauthorized"))
               .when(F.col("_lid").isNull(), F.lit("not_found"))
               .when((F.col("_vrole") == F.lit("agent"))
                     & ~F.coalesce(F.col("_owner") == F.col("viewer_id"), F.lit(False)),
                     F.lit("forbidden"))
               .otherwise(F.lit("ok")))
    j = (j.withColumn("outcome", outcome)
         .join(owner, F.col("_owner") == F.col("assigned_to_id"), "left")
         .join(creator, F.col("_creator") == F.col("created_by_id"), "left"))
    ok = F.col("outcome") == F.lit("ok")
    return j.select(
        "viewer_id", "lead_id", "outcome",
        *[F.when(ok, F.col(src)).alias(dst) for src, dst in [
            ("_name", "name"), ("_status", "status"),
            ("assigned_to_name", "assigned_to_name"),
            ("assigned_to_email", "assigned_to_email"),
            ("created_by_name", "created_by_name"),
            ("created_by_email", "created_by_email")]])


PUBLIC_USER = ["id", "name", "email", "role", "is_active", "created_at"]


def lookup_users(users: DataFrame, keys: DataFrame) -> DataFrame:
    """Match each key by user id, else by exact email (smallest id wins)."""
    k = keys.select(F.col("lookup_key")).dropDuplicates()
    pub = users.select(*PUBLIC_USER)
    by_id = pub.select(F.col("id").alias("_key"), *[F.col(c).alias(f"i_{c}") for c in PUBLIC_USER])
    by_email = (pub.groupBy(F.col("email").alias("_key"))
                .agg(F.min_by(F.struct(*PUBLIC_USER), F.col("id")).alias("_u"))
                .select("_key", *[F.col(f"_u.{c}").alias(f"e_{c}") for c in PUBLIC_USER]))
    j = (k.join(by_id, F.col("lookup_key") == by_id["_key"], "left").drop("_key")
         .join(by_email, F.col("lookup_key") == by_email["_key"], "left").drop("_key"))
    hit_id = F.col("i_id").isNotNull()
    cols = [F.when(hit_id, F.col(f"i_{c}")).otherwise(F.col(f"e_{c}")).alias(c)
            for c in PUBLIC_USER]
    found = hit_id | F.col("e_id").isNotNull()
    return j.select("lookup_key",
                    F.when(found, F.lit("ok")).otherwise(F.lit("not_found")).alias("outcome"),
                    *cols)


def search_users(users: DataFrame, role: str | None = None,
                 term: str | None = None) -> DataFrame:
    df = users
    if role is not None:
        df = df.where(F.col("role") == F.lit(role))
    if term:
        df = df.where(text.contains_literal(F.col("name"), term)
                      | text.contains_literal(F.col("email"), term))
    return df.select(*PUBLIC_USER)


def list_users(users: DataFrame, role: str | None = None, page: int = 1,
               limit: int = 20) -> DataFrame:
    check_page(page, limit)
    df = users if role is None else users.where(F.col("role") == F.lit(role))
    order = [F.col("created_at").desc_nulls_first(), F.col("id").asc()]
    return take_page(df.select(*PUBLIC_USER), order, page, limit).select(
        "position", *PUBLIC_USER)
