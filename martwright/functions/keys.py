"""Hashes and surrogate keys derived from column values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.columns import ColumnOrName, to_column


def md5_hash(column: ColumnOrName) -> Column:
    """Return the MD5 hex digest of the value cast to a string, preserving nulls."""
    return F.md5(to_column(column).cast("string"))


def surrogate_key(*fields: ColumnOrName) -> Column:
    """Build a deterministic key: the MD5 of the fields cast to strings and joined with ``-``.

    Nulls become empty strings and separators inside values are not escaped, so ``(null)`` and
    ``('')`` collide, as do ``('a-b', 'c')`` and ``('a', 'b-c')``. Cast floating-point fields
    to decimal first if the key must match across systems.
    """
    if not fields:
        raise ValueError("a surrogate key needs at least one field")
    key_parts = [
        F.coalesce(to_column(field).cast("string"), F.lit("")) for field in fields
    ]
    return F.md5(F.concat_ws("-", *key_parts))
