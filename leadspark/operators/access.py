"""Access checks of every command against the actor's stored role."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from .leads import actor_outcome, with_actor


def authorize_commands(users: DataFrame, logs: dict[str, DataFrame]) -> DataFrame:
    """Label each distinct (source, seq) unknown_user, inactive, forbidden or
    ok from the stored role and the roles each command table permits."""
    parts = []
    for source, df in logs.items():
        permitted = schemas.PERMITTED_ROLES[source]
        c = with_actor(df.select("seq", "actor_id"), users)
        parts.append(c.select(F.lit(source).alias("source"), "seq",
                              F.coalesce(actor_outcome(permitted), F.lit("ok"))
                              .alias("outcome")))
    return reduce(DataFrame.unionByName, parts)
