"""Grouping, deduplication, value counts, pivoting and unpivoting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from martwright.columns import ColumnOrName, Names, to_column, to_names
from martwright.functions.aggregates import pivot
from martwright.functions.casts import spark_type

MAX_LISTED_VALUES = 10_000


def group_by_leading(df: DataFrame, n_columns: int) -> GroupedData:
    """Group by the first ``n_columns`` columns."""
    if not 0 < n_columns <= len(df.columns):
        raise ValueError(f"cannot group by {n_columns} of {len(df.columns)} columns")
    return df.groupBy(*map(to_column, df.columns[:n_columns]))


def get_latest_per_key(df: DataFrame, key: Names, version: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version``. Null keys compare equal.

    This uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    latest = F.max_by(F.struct(*map(to_column, df.columns)), to_column(version))
    return (
        df.groupBy(*map(to_column, to_names(key)))
        .agg(latest.alias("_row"))
        .select("_row.*")
    )


def count_column_values(
    df: DataFrame,
    column: ColumnOrName,
    *,
    rank_by: Column | None = None,
    descending: bool = True,
    max_records: int | None = None,
) -> DataFrame:
    """Count the rows for each distinct value, including null, as ``value`` and ``n_rows``.

    Results are ordered by the aggregate ``rank_by``, which defaults to the row count. Ties are
    broken by ascending value with nulls last. ``max_records`` limits the result to the top values.
    """
    rank = F.count("*") if rank_by is None else rank_by
    value_counts = df.groupBy(to_column(column).alias("value")).agg(
        F.count("*").alias("n_rows"), rank.alias("_rank")
    )
    direction = F.desc_nulls_last if descending else F.asc_nulls_last
    ranked = value_counts.orderBy(direction("_rank"), F.asc_nulls_last("value"))
    return (ranked if max_records is None else ranked.limit(max_records)).drop("_rank")


def list_column_values(
    df: DataFrame | None,
    column: ColumnOrName,
    default: Sequence[Any] = (),
    max_values: int = MAX_LISTED_VALUES,
    **rank_options: Any,
) -> list[Any]:
    """Collect the values from :func:`count_column_values` into a list for building queries.

    Returns ``default`` if ``df`` is ``None`` or empty. Raises ``ValueError`` rather than
    truncating if there are more than ``max_values`` values.
    """
    if df is None:
        return list(default)
    rows = (
        count_column_values(df, column, **rank_options).limit(max_values + 1).collect()
    )
    if len(rows) > max_values:
        raise ValueError(f"the column has more than {max_values} distinct values")
    return [row["value"] for row in rows] or list(default)


def dynamic_pivot(
    df: DataFrame,
    group_by: Names,
    column: str,
    max_values: int = MAX_LISTED_VALUES,
    **options: Any,
) -> DataFrame:
    """Pivot to one row per group and one column per non-null value of ``column``, sorted by value.

    ``options`` are passed to :func:`martwright.functions.pivot`. The input is scanned twice.
    Raises ``ValueError`` if there would be more than ``max_values`` pivoted columns.
    """
    keys = [to_column(key) for key in to_names(group_by)]
    pivot_col = to_column(column)
    non_null_df = df.where(pivot_col.isNotNull())
    values = list_column_values(
        non_null_df,
        column,
        max_values=max_values,
        rank_by=F.min(pivot_col),
        descending=False,
    )
    if not values:
        return df.select(keys).distinct()
    return df.groupBy(keys).agg(*pivot(column, values, **options))


def unpivot(
    df: DataFrame,
    *,
    keep: Iterable[str] = (),
    remove: Iterable[str] = (),
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot columns into name/value rows, casting the values to ``cast_to``.

    Columns in ``keep`` are repeated on every row and those in ``remove`` are dropped; both are
    matched case-insensitively. All others are unpivoted in a single scan. Null values are kept.
    """
    keep_names = {name.lower() for name in keep}
    drop_names = {name.lower() for name in remove}
    id_cols = [to_column(name) for name in df.columns if name.lower() in keep_names]
    unpivot_names = [
        name for name in df.columns if name.lower() not in keep_names | drop_names
    ]
    value_type = spark_type(cast_to)
    if not unpivot_names:
        null_name = F.lit(None).cast("string")
        null_value = F.lit(None).cast(value_type)
        return df.select(
            *id_cols, null_name.alias(field_name), null_value.alias(value_name)
        ).limit(0)
    value_cols = [
        to_column(name).cast(value_type).alias(name) for name in unpivot_names
    ]
    return df.unpivot(id_cols, value_cols, field_name, value_name)
