"""Joins that preserve parallelism when join keys are skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.columns import Names, to_column, to_names
from martwright.session import is_broadcastable, get_min_task_rows, has_small_input

# Every key outside the 1,000 most frequent accounts for under 0.1% of the rows.
MAX_HOT_KEYS = 1_000
SAMPLED_ROWS_PER_HOT_KEY = 200

LOOKUP_JOINS = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Names,
    how: str = "left",
    *,
    is_unique: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with at most one row per key, without shuffling hot keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which an aggregated lookup does not. Instead, hot keys (including null) are detected by
    sampling ``rows``. Rows with hot keys use a broadcast join, and all other rows use a regular
    join. Sampling affects only the join strategy, never the result. Both sides may be read more
    than once, so they must be deterministic. Set ``is_unique`` to skip sampling when the join key
    is known to be unique in ``rows`` too.
    """
    if how not in LOOKUP_JOINS:
        raise ValueError(f"a lookup is one of the joins {LOOKUP_JOINS}, not {how!r}")
    keys = to_names(on)
    is_hot = (
        None
        if is_unique or has_small_input(rows)
        else _build_hot_key_predicate(rows, lookup, keys)
    )
    if is_hot is None:
        return rows.join(lookup, keys, how)
    hot_joined = rows.where(is_hot).join(F.broadcast(lookup.where(is_hot)), keys, how)
    return rows.where(~is_hot).join(lookup, keys, how).union(hot_joined)


def semi_join(rows: DataFrame, other: DataFrame, on: Names) -> DataFrame:
    """Return the rows whose join key exists in ``other``. Handles skew on both sides."""
    keys = to_names(on)
    return lookup_join(
        rows, other.select(*map(to_column, keys)).distinct(), keys, "left_semi"
    )


def has_hot_keys(rows: DataFrame, on: Names) -> bool:
    """Return whether sampling finds a key (including null) with too many rows for one task."""
    return (
        not has_small_input(rows)
        and _build_hot_key_predicate(rows, rows, to_names(on)) is not None
    )


def prefilter_for_join(table: DataFrame, batch: DataFrame, on: Names) -> DataFrame:
    """Prefilter ``table`` for a join to ``batch``, keeping at least all matching rows.

    Spark cannot broadcast the preserved side of a join, so joining even a tiny batch to a large
    table shuffles the whole table. A semi join drops unmatched rows first, without a shuffle.
    """
    if has_small_input(table) or not is_broadcastable(batch):
        return table
    return table.join(batch, to_names(on), "left_semi")


def _build_hot_key_predicate(
    rows: DataFrame, lookup: DataFrame, keys: list[str]
) -> Column | None:
    """Return a predicate for up to MAX_HOT_KEYS keys over the per-task row threshold, or None."""
    columns = [to_column(key) for key in keys]
    # Equal keys must have the same hash on both sides, even if their types differ.
    common_schema = rows.select(columns).union(lookup.select(columns)).schema
    key_hash = F.xxhash64(
        *(column.cast(field.dataType) for column, field in zip(columns, common_schema))
    )

    threshold = get_min_task_rows(rows.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    counts = (
        rows.select(columns)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("hash"))
        .count()
    )
    hot_keys = counts.where(F.col("count") > threshold * fraction).orderBy(
        F.desc("count")
    )
    hashes = [row["hash"] for row in hot_keys.limit(MAX_HOT_KEYS).collect()]
    return key_hash.isin(hashes) if hashes else None
