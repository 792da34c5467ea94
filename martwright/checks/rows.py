"""Row-level checks. A row passes if its rule evaluates to null."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column

from martwright.checks.base import RowCheck
from martwright.columns import Expression, any_of, quote, to_column, to_expression


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    name = "not_null"
    column: str

    def broken(self) -> Column:
        return to_column(self.column).isNull()


@dataclass(frozen=True)
class NotEmptyString(RowCheck):
    """Check that the column contains no empty strings."""

    name = "not_empty_string"
    column: str

    def broken(self) -> Column:
        return to_column(self.column) == ""


@dataclass(frozen=True)
class AcceptedRange(RowCheck):
    """Check that values are in range. Each bound is a literal, a column or ``None`` (unbounded)."""

    name = "accepted_range"
    column: str
    min_value: Any = None
    max_value: Any = None
    inclusive: bool = True

    def broken(self) -> Column:
        value, conditions = to_column(self.column), []
        if self.min_value is not None:
            conditions.append(
                value < self.min_value if self.inclusive else value <= self.min_value
            )
        if self.max_value is not None:
            conditions.append(
                value > self.max_value if self.inclusive else value >= self.max_value
            )
        return any_of(conditions)


@dataclass(frozen=True)
class ExpressionIsTrue(RowCheck):
    """Check that the expression is not false for any row.

    If ``column`` is set, ``expression`` is a SQL fragment appended to it, such as ``>= 1``.
    """

    name = "expression_is_true"
    expression: Expression
    column: str | None = None

    def broken(self) -> Column:
        predicate = (
            f"{quote(self.column)} {self.expression}"
            if self.column
            else self.expression
        )
        return ~to_expression(predicate)


@dataclass(frozen=True)
class ColumnsEqual(RowCheck):
    """Check that two columns are equal. A null on one side is a mismatch only if ``null_safe``."""

    name = "columns_equal"
    column: str
    expected: str
    null_safe: bool = False

    def broken(self) -> Column:
        actual = to_column(self.column)
        expected = to_column(self.expected)
        return ~actual.eqNullSafe(expected) if self.null_safe else actual != expected
