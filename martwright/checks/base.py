"""Base classes for data-quality checks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.columns import Expression, is_true, to_expression


@dataclass(frozen=True)
class Check(ABC):
    """A data-quality rule for a table. The optional ``where`` predicate filters the input rows."""

    name: ClassVar[str]
    where: Expression | None = field(default=None, kw_only=True)

    @property
    def subject(self) -> str | None:
        """The column name or names that identify this check in a report."""
        return getattr(self, "column", None)

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the rule's violations for inspection."""
        return self._violations(self.rows_in_scope(df))

    def failures(self, df: DataFrame) -> DataFrame:
        """Return a single row with the ``failures`` count, which is 0 if the check passes."""
        return self.count_failures(self.violations(df))

    def count_failures(self, violations: DataFrame) -> DataFrame:
        """Return the :meth:`failures` result from precomputed violations."""
        return violations.agg(F.count("*").alias("failures"))

    def rows_in_scope(self, df: DataFrame) -> DataFrame:
        """Apply the ``where`` filter, if set."""
        return df if self.where is None else df.where(to_expression(self.where))

    @abstractmethod
    def _violations(self, df: DataFrame) -> DataFrame: ...


class ScanCheck(Check):
    """A check expressed as one aggregate, so a suite can batch many into a single table scan."""

    @abstractmethod
    def failure_count(self) -> Column:
        """Return an aggregate expression that counts failures over the rows in scope."""


class RowCheck(ScanCheck):
    """A check evaluated independently for each row. Its violations are the failing rows."""

    @abstractmethod
    def broken(self) -> Column:
        """Return a predicate that is true for failing rows. False and null both pass."""

    def failure_count(self) -> Column:
        return F.count_if(self.broken())

    def _violations(self, df: DataFrame) -> DataFrame:
        return df.where(self.broken())


class SummaryCheck(ScanCheck):
    """A check on table-level aggregates. On failure, one violation row reports their values."""

    @abstractmethod
    def measures(self) -> list[Column]:
        """Return the aliased aggregate expressions to report."""

    @abstractmethod
    def _broken(self) -> Column: ...

    def fails(self) -> Column:
        """Return a non-null aggregate expression that is true if the check fails."""
        return is_true(self._broken())

    def failure_count(self) -> Column:
        return self.fails().cast("bigint")

    def _violations(self, df: DataFrame) -> DataFrame:
        summary = df.agg(*self.measures(), self.fails().alias("_fails"))
        return summary.where("_fails").drop("_fails")
