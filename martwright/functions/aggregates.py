"""Aggregate expressions for use in ``DataFrame.agg``."""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.columns import ColumnOrName, to_column
from martwright.functions.text import slugify_name


def any_value(column: ColumnOrName, repeatable: bool = True) -> Column:
    """Return a non-null value per group: the minimum if ``repeatable``, else an arbitrary one."""
    return (
        F.min(to_column(column)) if repeatable else F.any_value(to_column(column), True)
    )


def bool_or(flag: ColumnOrName) -> Column:
    """Return whether any value in the group is true, or null if all values are null."""
    return F.bool_or(to_column(flag))


def pivot(
    column: ColumnOrName,
    values: Sequence[Any],
    *,
    agg: Callable[[Column], Column] = F.sum,
    compare: Callable[[Column, Column], Column] = operator.eq,
    then_value: Any = 1,
    else_value: Any = 0,
    prefix: str = "",
    suffix: str = "",
    slug_names: bool = False,
) -> list[Column]:
    """Build one conditional aggregate per value, named ``prefix + value + suffix``.

    Each applies ``agg`` to ``then_value`` for rows where ``compare(column, value)`` is true and
    ``else_value`` for all others; both may be columns. The defaults count matching rows. Pass
    ``else_value=None`` to exclude non-matching rows from counts and averages, and an aggregate
    such as ``F.count_distinct`` for distinct values.

    Unlike ``GroupedData.pivot``, this supports any comparison (e.g. ``F.ilike``) and shuffles once.
    """
    names = [f"{prefix}{value}{suffix}" for value in values]
    if slug_names:
        names = [slugify_name(name) for name in names]
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(
            f"several pivot values would share the column names {duplicates}"
        )
    column = to_column(column)
    return [
        agg(
            F.when(compare(column, F.lit(value)), then_value).otherwise(else_value)
        ).alias(name)
        for value, name in zip(values, names)
    ]
