"""Checks for uniqueness, accepted values and referential integrity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.checks.base import Check
from martwright.columns import Expression, to_column, to_expression
from martwright.operators.skew import lookup_join


@dataclass(frozen=True)
class Unique(Check):
    """Check that non-null values are unique. Violations are duplicate values with ``n_rows``."""

    name = "unique"
    column: str

    def _violations(self, df: DataFrame) -> DataFrame:
        return _find_duplicates(
            df.where(to_column(self.column).isNotNull()), [self.column]
        )


@dataclass(frozen=True)
class UniqueCombination(Check):
    """Check that the columns form a unique composite key. Nulls are treated as equal."""

    name = "unique_combination"
    columns: Sequence[str]

    @property
    def subject(self) -> str:
        return ", ".join(self.columns)

    def _violations(self, df: DataFrame) -> DataFrame:
        return _find_duplicates(df, self.columns).drop("n_rows")


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that every non-null value is in ``values``.

    Violations are the invalid values (``value_field``) with their row counts (``n_rows``).
    """

    name = "accepted_values"
    column: str
    values: Sequence[Any]

    def _violations(self, df: DataFrame) -> DataFrame:
        value = to_column(self.column)
        invalid_rows = df.where(value.isNotNull() & ~value.isin(list(self.values)))
        return invalid_rows.groupBy(value.alias("value_field")).agg(
            F.count("*").alias("n_rows")
        )


@dataclass(frozen=True)
class NotAcceptedValues(Check):
    """Check that the column contains none of ``values``.

    Violations are the distinct disallowed values found (``value_field``).
    """

    name = "not_accepted_values"
    column: str
    values: Sequence[Any]

    def _violations(self, df: DataFrame) -> DataFrame:
        value = to_column(self.column)
        invalid_rows = df.where(value.isin(list(self.values)))
        return invalid_rows.select(value.alias("value_field")).distinct()


@dataclass(frozen=True)
class Relationships(Check):
    """Check referential integrity: every non-null value must exist in ``field`` of table ``to``.

    Violations are the orphan rows. ``to_where`` filters the parent table and ``where`` filters the
    child table.
    """

    name = "relationships"
    column: str
    to: DataFrame
    field: str
    to_where: Expression | None = None

    def failures(self, df: DataFrame) -> DataFrame:
        children = self._children(self.rows_in_scope(df))
        key_counts = children.groupBy(to_column(self.column)).agg(
            F.count("*").alias("_rows")
        )
        # Avoid an anti join: Spark may push it below the aggregation, reintroducing hot-key skew.
        parent_keys = self._parent_keys().withColumn("_found", F.lit(True))
        orphans = key_counts.join(parent_keys, self.column, "left").where(
            "_found IS NULL"
        )
        return orphans.agg(F.zeroifnull(F.sum("_rows")).alias("failures"))

    def _violations(self, df: DataFrame) -> DataFrame:
        orphans = lookup_join(
            self._children(df), self._parent_keys(), self.column, "left_anti"
        )
        return orphans.select(*map(to_column, df.columns))

    def _children(self, df: DataFrame) -> DataFrame:
        return df.where(to_column(self.column).isNotNull())

    def _parent_keys(self) -> DataFrame:
        parents = (
            self.to
            if self.to_where is None
            else self.to.where(to_expression(self.to_where))
        )
        return parents.select(to_column(self.field).alias(self.column)).distinct()


def _find_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    key_counts = df.groupBy(*map(to_column, columns)).agg(F.count("*").alias("n_rows"))
    return key_counts.where(F.col("n_rows") > 1)
