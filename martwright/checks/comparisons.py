"""Checks that compare the table under test (A) with a reference table (B)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.checks.base import Check
from martwright.columns import to_column
from martwright.operators.sets import IN_FIRST, IN_SECOND, flag_row_membership


def row_counts(df_a: DataFrame, df_b: DataFrame) -> DataFrame:
    """Return one row with both row counts and the failure counts for the two row count checks."""
    counts = df_a.agg(F.count("*").alias("a"), F.lit(0).alias("b")).union(
        df_b.agg(F.lit(0).alias("a"), F.count("*").alias("b"))
    )
    diff = F.sum("a") - F.sum("b")
    return counts.agg(
        F.sum("a").alias("count_a"),
        F.sum("b").alias("count_b"),
        F.abs(diff).alias("diff_count"),
        F.when(diff < 0, 0)
        .otherwise(F.greatest(diff, F.lit(1)))
        .alias("row_count_delta"),
    )


@dataclass(frozen=True)
class EqualRowCount(Check):
    """Check that both tables have the same row count.

    The result is always one row with both counts. The failure count is its ``diff_count``.
    """

    name = "equal_rowcount"
    other: DataFrame

    def count_failures(self, violations: DataFrame) -> DataFrame:
        return violations.select(F.col("diff_count").alias("failures"))

    def _violations(self, df: DataFrame) -> DataFrame:
        return row_counts(df, self.other).drop("row_count_delta")


@dataclass(frozen=True)
class FewerRowsThan(Check):
    """Check that the table has fewer rows than ``other``.

    The result is always one row with both counts. The failure count is its ``row_count_delta``:
    the number of extra rows, or 1 if the counts are equal.
    """

    name = "fewer_rows_than"
    other: DataFrame

    def count_failures(self, violations: DataFrame) -> DataFrame:
        return violations.select(F.col("row_count_delta").alias("failures"))

    def _violations(self, df: DataFrame) -> DataFrame:
        return row_counts(df, self.other).drop("diff_count")


@dataclass(frozen=True)
class Equality(Check):
    """Check that both tables have the same distinct rows in ``columns`` (default: all of A's).

    Violations are the symmetric difference, labelled by ``which_diff``. The failure count is the
    number of violations plus the absolute difference between the A-only and B-only counts.
    """

    name = "equality"
    other: DataFrame
    columns: Sequence[str] = ()

    def count_failures(self, violations: DataFrame) -> DataFrame:
        only_a = F.count_if(F.col("which_diff") == "a_minus_b")
        only_b = F.count_if(F.col("which_diff") == "b_minus_a")
        return violations.agg(
            (only_a + only_b + F.abs(only_a - only_b)).alias("failures")
        )

    def _violations(self, df: DataFrame) -> DataFrame:
        columns = [to_column(name) for name in self.columns or df.columns]
        membership = flag_row_membership(df.select(columns), self.other.select(columns))
        diff_label = F.when(F.col(IN_FIRST), "a_minus_b").otherwise("b_minus_a")
        unmatched = membership.where(F.col(IN_FIRST) != F.col(IN_SECOND))
        return unmatched.select(diff_label.alias("which_diff"), *columns)


@dataclass(frozen=True)
class CardinalityEquality(Check):
    """Check that ``column`` and ``field`` in table ``to`` have equal value counts, including null.

    Violations are the (value, ``num_rows``) pairs found in only one table.
    """

    name = "cardinality_equality"
    column: str
    to: DataFrame
    field: str

    def _violations(self, df: DataFrame) -> DataFrame:
        def tag_source(source_df: DataFrame, value: Column, is_a: bool) -> DataFrame:
            return source_df.select(value.alias("value"), F.lit(is_a).alias("is_a"))

        combined = tag_source(df, to_column(self.column), True).union(
            tag_source(self.to, to_column(self.field), False)
        )
        counts = combined.groupBy("value").agg(
            F.count_if("is_a").alias("a"), F.count_if(~F.col("is_a")).alias("b")
        )
        mismatches = counts.where(F.col("a") != F.col("b")).select(
            F.col("value").alias(self.column),
            F.explode(F.array("a", "b")).alias("num_rows"),
        )
        return mismatches.where(F.col("num_rows") > 0)
