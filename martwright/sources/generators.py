"""Gapless series of numbers and calendar periods, generated in parallel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import (
    MICROSECONDS_PER_UNIT,
    normalize_date_part,
    dateadd,
    datediff,
    timestamp_literal,
)


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Return a ``generated_number`` column from 1 to ``upper_bound`` inclusive."""
    if upper_bound < 1:
        raise ValueError(f"the upper bound must be positive, not {upper_bound}")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def date_spine(
    spark: SparkSession, part: str, start: Column | date | str, end: Column | date | str
) -> DataFrame:
    """Generate ``date_<part>`` for each period from ``start`` up to but excluding that of ``end``.

    A bound may be an expression, such as ``orders.agg(F.min("day")).scalar()``, which is evaluated
    once; if it is null, the spine is empty. The column holds dates for days and longer parts, and
    timestamps for shorter ones.
    """
    part = normalize_date_part(part)
    bounds = (
        spark.sql("VALUES (0)")
        .select(_to_timestamp_ntz(start), _to_timestamp_ntz(end))
        .toDF("start", "end")
    )
    start_ts, num_periods = bounds.select(
        "start", datediff("start", "end", part)
    ).first()
    if num_periods is not None and num_periods < 1:
        raise ValueError(f"there is no whole {part} from {start_ts} to the end")
    period_ts = dateadd(part, F.col("id"), timestamp_literal(start_ts or date.min))
    value = period_ts if part in MICROSECONDS_PER_UNIT else period_ts.cast("date")
    return spark.range(num_periods or 0).select(value.alias(f"date_{part}"))


def _to_timestamp_ntz(bound: Column | date | str) -> Column:
    return (
        bound.cast("timestamp_ntz")
        if isinstance(bound, Column)
        else timestamp_literal(bound)
    )
