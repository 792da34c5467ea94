"""Checks that compare adjacent rows in ordered sequences of any length."""

from __future__ import annotations

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.checks.base import Check
from martwright.columns import (
    Expression,
    Names,
    is_true,
    to_column,
    to_expression,
    to_names,
)
from martwright.functions.dates import dateadd
from martwright.functions.text import slugify_name
from martwright.operators.ordering import add_next_row, add_previous_value

# Required comparison between a range's upper bound and the next range's lower bound.
GAP_RULES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


@dataclass(frozen=True)
class SequentialValues(Check):
    """Check that sorted non-null values increase by ``interval``, in ``datepart`` units if set.

    Violations are the out-of-sequence values with ``previous_<column>``. Both duplicates and gaps
    fail the check.
    """

    name = "sequential_values"
    column: str
    interval: float = 1
    datepart: str | None = None

    def _violations(self, df: DataFrame) -> DataFrame:
        value = to_column(self.column)
        previous_name = f"previous_{slugify_name(self.column)}"
        values = df.select(value).where(value.isNotNull())
        with_previous = add_previous_value(
            values, previous_name, self.column, order_by=self.column
        )
        previous = F.col(previous_name)
        if self.datepart:
            value = value.cast("timestamp_ntz")
            expected = dateadd(self.datepart, self.interval, previous)
        else:
            expected = F.try_add(previous, F.lit(self.interval))
        return with_previous.where(previous.isNotNull() & ~value.eqNullSafe(expected))


@dataclass(frozen=True)
class MutuallyExclusiveRanges(Check):
    """Check that each range is valid and does not overlap the next one in its partition.

    Ranges are ordered by lower bound, upper bound and ``tie_break``, and only adjacent ranges are
    compared. Any comparison involving a null bound fails.

    Attributes:
        lower_bound: Column or SQL expression for the start of the range.
        upper_bound: Column or SQL expression for the end of the range.
        partition_by: Columns to partition the ranges by. If empty, the table is one partition.
        gaps: Whether gaps between adjacent ranges are ``allowed``, ``not_allowed`` or ``required``.
        zero_length_allowed: Whether a range's lower and upper bounds may be equal.
        tie_break: Columns that break ties between equal ranges and identify them in violations.
    """

    name = "mutually_exclusive_ranges"
    lower_bound: Expression
    upper_bound: Expression
    partition_by: Names = ()
    gaps: str = "allowed"
    zero_length_allowed: bool = False
    tie_break: Names = ()

    def __post_init__(self) -> None:
        if self.gaps not in GAP_RULES:
            raise ValueError(
                f"gaps must be one of {list(GAP_RULES)}, not {self.gaps!r}"
            )

    def neighbours(self, df: DataFrame) -> DataFrame:
        """Return each range with ``next_lower_bound`` and ``is_last`` for use by :meth:`broken`."""
        partition_keys = to_names(self.partition_by)
        tie_breakers = to_names(self.tie_break)
        ranges = df.select(
            *map(to_column, partition_keys + tie_breakers),
            to_expression(self.lower_bound).alias("lower_bound"),
            to_expression(self.upper_bound).alias("upper_bound"),
        )
        order_by = ["lower_bound", "upper_bound", *tie_breakers]
        next_row = F.col("_next")
        return (
            add_next_row(ranges, "_next", "lower_bound", order_by, partition_keys)
            .withColumn("next_lower_bound", next_row["lower_bound"])
            .withColumn("is_last", next_row.isNull())
            .drop("_next")
        )

    def broken(self) -> Column:
        """Return a predicate that flags violations in the output of :meth:`neighbours`."""
        lower = F.col("lower_bound")
        upper = F.col("upper_bound")
        is_valid_range = lower <= upper if self.zero_length_allowed else lower < upper
        meets_gap_rule = GAP_RULES[self.gaps](upper, F.col("next_lower_bound"))
        return ~is_true(is_valid_range & (F.col("is_last") | meets_gap_rule))

    def _violations(self, df: DataFrame) -> DataFrame:
        return self.neighbours(df).where(self.broken()).drop("is_last")
