"""Helpers for normalizing column names and expressions, and for combining conditions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Expression = Column | str
Names = str | Sequence[str]


def quote(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_column(column: ColumnOrName) -> Column:
    """Convert to a Column, treating a string as an exact column name."""
    return F.col(quote(column)) if isinstance(column, str) else column


def to_expression(expression: Expression) -> Column:
    """Convert to a Column, parsing a string as a Spark SQL expression."""
    return F.expr(expression) if isinstance(expression, str) else expression


def to_names(names: Names) -> list[str]:
    """Normalize a single name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def all_of(conditions: Iterable[Expression]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(and_, map(to_expression, conditions), F.lit(True))


def any_of(conditions: Iterable[Expression]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(or_, map(to_expression, conditions), F.lit(False))


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false so that it is safe to negate."""
    return F.coalesce(condition, F.lit(False))
