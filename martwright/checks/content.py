"""Column-level aggregate checks."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.checks.base import SummaryCheck
from martwright.columns import to_column
from martwright.functions.dates import (
    current_timestamp_in_utc,
    dateadd,
    timestamp_literal,
)


@dataclass(frozen=True)
class AtLeastOne(SummaryCheck):
    """Check that the column has at least one non-null value. An empty table fails."""

    name = "at_least_one"
    column: str

    def measures(self) -> list[Column]:
        return [F.count(to_column(self.column)).alias("n_values")]

    def _broken(self) -> Column:
        return F.count(to_column(self.column)) == 0


@dataclass(frozen=True)
class NotConstant(SummaryCheck):
    """Check that the column is not constant. Fails on exactly one distinct non-null value."""

    name = "not_constant"
    column: str

    def measures(self) -> list[Column]:
        return [F.min(to_column(self.column)).alias("only_value")]

    def _broken(self) -> Column:
        # Comparing min and max avoids shuffling the values, which a distinct count would require.
        return F.min(to_column(self.column)) == F.max(to_column(self.column))


@dataclass(frozen=True)
class NotNullProportion(SummaryCheck):
    """Check that the non-null proportion is within inclusive bounds. An empty table passes."""

    name = "not_null_proportion"
    column: str
    at_least: float
    at_most: float = 1.0

    def measures(self) -> list[Column]:
        return [self._share().alias("not_null_proportion")]

    def _broken(self) -> Column:
        return ~self._share().between(self.at_least, self.at_most)

    def _share(self) -> Column:
        return F.try_divide(F.count(to_column(self.column)), F.count("*"))


@dataclass(frozen=True)
class Recency(SummaryCheck):
    """Check freshness: the latest value must be at most ``interval`` ``datepart`` units old.

    Age is relative to ``as_of``, which defaults to the current UTC time. An empty or all-null
    column passes.
    """

    name = "recency"
    column: str
    datepart: str
    interval: int
    as_of: datetime | str | None = None

    def measures(self) -> list[Column]:
        most_recent = F.max(to_column(self.column))
        return [most_recent.alias("most_recent"), self._threshold().alias("threshold")]

    def _broken(self) -> Column:
        return F.max(to_column(self.column)) < self._threshold()

    def _threshold(self) -> Column:
        now = (
            current_timestamp_in_utc()
            if self.as_of is None
            else timestamp_literal(self.as_of)
        )
        return dateadd(self.datepart, -self.interval, now)
