"""Incremental load strategies, implemented as DataFrame transformations with no writes.

Conditions use the aliases ``target`` and ``source``, as in ``"target.day >= DATE'2024-04-01'"``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.columns import (
    Expression,
    Names,
    all_of,
    any_of,
    is_true,
    quote,
    to_column,
    to_expression,
    to_names,
)
from martwright.operators.skew import (
    has_hot_keys,
    lookup_join,
    prefilter_for_join,
    semi_join,
)
from martwright.session import get_min_task_rows, run_concurrently

IS_NEW, _CHANGED = "_is_new", "_changed"


@dataclass(frozen=True)
class MergeResult:
    """A table after an incremental load, with inserts held separately for id assignment."""

    kept: DataFrame
    inserted: DataFrame

    def rows(self) -> DataFrame:
        """Return the full table. Columns missing from the source are null in the inserted rows."""
        return self.kept.unionByName(self.inserted, allowMissingColumns=True)


@dataclass(frozen=True, kw_only=True)
class MergeOptions:
    """Options for row matching and change detection in a merge.

    Attributes:
        predicates: Conditions that must hold, in addition to key equality, for two rows to match.
        update_columns: The columns to compare and update. Defaults to all source columns.
        null_safe: Whether a change to or from null counts as a difference.
        update_when: An update condition that replaces the column comparison.
        action_column: A column in which to record ``inserted``, ``updated`` or ``unchanged``.
    """

    predicates: Sequence[Expression] = ()
    update_columns: Names = ()
    null_safe: bool = False
    update_when: Expression | None = None
    action_column: str | None = None


class KeyProfile(NamedTuple):
    """Results of the duplicate-key and skew checks needed to run a merge safely.

    Attributes:
        repeats: The source has a duplicate non-null key. If false, the merge cannot be ambiguous.
        is_skewed: A key on either side, including null, has too many rows for one task.
    """

    repeats: bool
    is_skewed: bool


def merge(
    target: DataFrame,
    source: DataFrame,
    unique_key: Names,
    options: MergeOptions = MergeOptions(),
) -> MergeResult:
    """Upsert the source into the target: update changed rows and insert unmatched source rows.

    Null keys never match, and no rows match if ``unique_key`` is empty. No rows are deleted. The
    source must have no ambiguous keys; see :func:`find_ambiguous_keys`.

    This uses a left join and an anti join rather than one full outer join, so a source small
    enough to broadcast is merged without shuffling the target, and Spark can split the skewed
    partitions of a larger join.
    """
    keys = to_names(unique_key)
    if keys:
        existing = _apply_updates(target, source, keys, options)
        inserted = _get_unmatched_rows(target, source, keys, options.predicates)
    else:
        existing = target.withColumn(_CHANGED, F.lit(False))
        inserted = source
    if options.action_column:
        action = F.when(F.col(_CHANGED), "updated").otherwise("unchanged")
        existing = existing.withColumn(options.action_column, action)
        inserted = inserted.withColumn(options.action_column, F.lit("inserted"))
    return MergeResult(existing.drop(_CHANGED), inserted)


def get_merge_changes(
    target: DataFrame,
    source: DataFrame,
    unique_key: Names,
    options: MergeOptions = MergeOptions(),
    *,
    is_skewed: bool = True,
) -> DataFrame:
    """Return the source rows that :func:`merge` would apply, with inserts flagged by IS_NEW.

    An update appears once for each target row that it changes. Target-only predicates are pushed
    down to the target scan, so stored rows that cannot match are not compared.

    If ``is_skewed`` is false (see :func:`profile_keys`), this uses one outer join, so the source
    is computed once. Spark cannot split skewed partitions on the inner side of such a join, so
    otherwise updates and inserts are found with separate joins.
    """
    keys = to_names(unique_key)
    condition = _match(keys, options.predicates)
    is_update = _is_update(target, source, options)
    if not is_skewed:
        filtered_target = prefilter_for_join(target, source, keys).alias("target")
        joined = source.alias("source").join(filtered_target, condition, "left")
        is_new = _target_col(keys[0]).isNull()
        return joined.where(is_new | is_update).select("source.*", is_new.alias(IS_NEW))
    joined = target.alias("target").join(source.alias("source"), condition)
    updates = joined.where(is_update).select("source.*")
    inserts = _get_unmatched_rows(target, source, keys, options.predicates)
    return updates.withColumn(IS_NEW, F.lit(False)).unionByName(
        inserts.withColumn(IS_NEW, F.lit(True))
    )


def delete_insert(
    target: DataFrame, source: DataFrame, unique_key: Names
) -> MergeResult:
    """Delete the target rows whose key is in the source, and insert all source rows.

    Duplicate keys are allowed on both sides. Rows with a null key are never deleted.
    """
    keys = to_names(unique_key)
    if not keys:
        return MergeResult(target, source)
    source_keys = source.select(*map(to_column, keys)).distinct()
    retained = lookup_join(target, source_keys, keys, "left_anti")
    return MergeResult(retained.select(*map(to_column, target.columns)), source)


def insert_overwrite(
    target: DataFrame, source: DataFrame, predicates: Sequence[Expression] = ()
) -> MergeResult:
    """Delete the target rows for which all predicates are true, and insert all source rows.

    Without predicates, every target row is deleted. A row is kept if a predicate evaluates to null.
    """
    return MergeResult(
        target.alias("target").where(~is_true(all_of(predicates))), source
    )


def find_missed_updates(
    target: DataFrame, source: DataFrame, unique_key: Names
) -> DataFrame:
    """Return the keys whose rows differ only by nulls and so need a null-safe merge to update.

    ``stale_columns`` is a comma-separated list of the columns that differ.
    """
    keys = to_names(unique_key)
    change_detected = any_of(_differs(name, null_safe=False) for name in source.columns)
    changed_names = (
        F.when(_differs(name, null_safe=True), name) for name in source.columns
    )
    stale_columns = F.concat_ws(",", *changed_names)
    joined = target.alias("target").join(source.alias("source"), _match(keys, ()))
    missed_updates = joined.where(~is_true(change_detected) & (stale_columns != ""))
    return missed_updates.select(
        *map(_target_col, keys), stale_columns.alias("stale_columns")
    )


def profile_keys(target: DataFrame, source: DataFrame, unique_key: Names) -> KeyProfile:
    """Check for duplicate source keys and for skew on either side.

    Source keys are counted in one pass while target keys are sampled concurrently.
    """
    spark = source.sparkSession
    keys = to_names(unique_key)
    n_rows = F.col("_rows")
    key_counts = source.groupBy(*map(to_column, keys)).agg(F.count("*").alias("_rows"))
    key_stats = key_counts.agg(
        F.count_if(_has_non_null_key(keys) & (n_rows > 1)),
        F.count_if(n_rows > get_min_task_rows(spark)),
    )
    (n_duplicate_keys, n_hot_keys), target_is_skewed = run_concurrently(
        spark, [key_stats.first, partial(has_hot_keys, target, keys)]
    )
    return KeyProfile(
        repeats=n_duplicate_keys > 0, is_skewed=n_hot_keys > 0 or target_is_skewed
    )


def find_ambiguous_keys(
    target: DataFrame,
    source: DataFrame,
    unique_key: Names,
    predicates: Sequence[Expression] = (),
) -> DataFrame:
    """Return the keys for which multiple source rows, even exact duplicates, match the target.

    ``source_rows`` is the count of those rows and ``n_versions`` is their distinct count.
    """
    keys = to_names(unique_key)
    versions = source.groupBy(*map(to_column, source.columns)).agg(
        F.count("*").alias("_copies")
    )
    candidates = semi_join(target, source, keys).alias("target")
    if predicates:
        versions = versions.alias("source").join(
            candidates, _match(keys, predicates), "left_semi"
        )
    duplicate_keys = (
        versions.groupBy(*map(to_column, keys))
        .agg(F.sum("_copies").alias("source_rows"), F.count("*").alias("n_versions"))
        .where(F.col("source_rows") > 1)
    )
    return duplicate_keys.join(
        candidates.select(*map(to_column, keys)).distinct(), keys
    )


def _apply_updates(
    target: DataFrame, source: DataFrame, keys: list[str], options: MergeOptions
) -> DataFrame:
    """Apply the source's updates to the target rows and flag updated rows with _CHANGED."""
    updatable_cols = _get_updatable_columns(source, options)

    def get_merged_column(name: str) -> Column:
        if name.lower() not in updatable_cols:
            return _target_col(name)
        return (
            F.when(F.col(_CHANGED), _source_col(name))
            .otherwise(_target_col(name))
            .alias(name)
        )

    flagged_source = source.withColumn("_found", F.lit(True)).alias("source")
    return (
        target.alias("target")
        .join(flagged_source, _match(keys, options.predicates), "left")
        .withColumn(_CHANGED, F.col("_found") & _is_update(target, source, options))
        .select(*map(get_merged_column, target.columns), _CHANGED)
    )


def _get_updatable_columns(source: DataFrame, options: MergeOptions) -> set[str]:
    return {name.lower() for name in to_names(options.update_columns) or source.columns}


def _is_update(target: DataFrame, source: DataFrame, options: MergeOptions) -> Column:
    """Build the condition under which a source row updates its matching target row."""
    updatable_cols = _get_updatable_columns(source, options)
    missing_cols = updatable_cols - set(map(str.lower, target.columns))
    if missing_cols:
        raise ValueError(f"the target has no columns {sorted(missing_cols)} to update")
    if options.update_when is not None:
        return to_expression(options.update_when)
    return any_of(_differs(name, options.null_safe) for name in sorted(updatable_cols))


def _get_unmatched_rows(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    predicates: Sequence[Expression],
) -> DataFrame:
    # Rows with a null key bypass the join, which would shuffle them all to one task.
    with_key = source.where(_has_non_null_key(keys))
    null_key = source.where(~_has_non_null_key(keys))
    filtered_target = prefilter_for_join(target, with_key, keys).alias("target")
    unmatched = with_key.alias("source").join(
        filtered_target, _match(keys, predicates), "left_anti"
    )
    return unmatched.unionByName(null_key)


def _has_non_null_key(keys: list[str]) -> Column:
    return all_of(to_column(key).isNotNull() for key in keys)


def _match(keys: list[str], predicates: Sequence[Expression]) -> Column:
    return all_of(
        [*(_target_col(key) == _source_col(key) for key in keys), *predicates]
    )


def _differs(name: str, null_safe: bool) -> Column:
    old, new = _target_col(name), _source_col(name)
    return ~old.eqNullSafe(new) if null_safe else old != new


def _target_col(name: str) -> Column:
    return F.col(f"target.{quote(name)}")


def _source_col(name: str) -> Column:
    return F.col(f"source.{quote(name)}")
