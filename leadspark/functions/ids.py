"""Deterministic UUID-shaped ids.

An id is the SHA-256 of a namespace, the command's seq and a kind, cut into
the 8-4-4-4-12 shape.  A retried batch therefore produces the same ids, and
ids of different namespaces or kinds never collide in practice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_like(namespace: str, seq: Column, kind: str = "") -> Column:
    h = F.sha2(F.concat_ws(":", F.lit(namespace), seq.cast("string"),
                           F.lit(kind)), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.substring(h, 13, 4), F.substring(h, 17, 4),
                       F.substring(h, 21, 12))
