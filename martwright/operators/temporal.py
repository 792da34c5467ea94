"""As-of joins and daily active counts, implemented without range joins."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.columns import Names, all_of, to_column, to_names
from martwright.functions.aggregates import pivot
from martwright.functions.dates import dateadd
from martwright.operators.ordering import add_previous_value
from martwright.operators.sets import union_all
from martwright.sources.generators import date_spine
from martwright.storage import materialize_if_large


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    *,
    by: Names,
    on: str,
    tie_break: Names = (),
    within: tuple[int, str] | None = None,
) -> DataFrame:
    """Join each left row to the latest right row at or before its timestamp.

    Both sides need the join keys ``by`` and the time column ``on``; nulls in these never match.
    The remaining right columns are added to the result. Ties on time resolve to the right row with
    the greatest ``tie_break``. ``within``, e.g. ``(7, "day")``, is the inclusive maximum lookback.

    Both sides are unioned and sorted, and the right rows are forward-filled. This avoids
    generating candidate pairs and spreads a hot key across many tasks.
    """
    join_cols = [*to_names(by), on]
    value_cols = [name for name in right.columns if name not in join_cols]
    keys_not_null = all_of(to_column(name).isNotNull() for name in join_cols)
    candidates = right.where(keys_not_null).select(
        *map(to_column, join_cols),
        F.struct(*map(to_column, [on, *value_cols])).alias("_offer"),
        F.struct(*map(to_column, [on, *to_names(tie_break)])).alias("_rank"),
    )
    # Left rows have a null rank, so they sort after right rows with the same timestamp.
    combined = materialize_if_large(
        left.unionByName(candidates, allowMissingColumns=True)
    )
    filled = add_previous_value(combined, "_match", "_offer", [on, "_rank"], by)

    match, is_valid = F.col("_match"), keys_not_null
    if within:
        lookback, unit = within
        is_valid &= match[on] >= dateadd(unit, -lookback, on)
    return filled.where(F.col("_rank").isNull()).select(
        *map(to_column, left.columns),
        *(F.when(is_valid, match[name]).alias(name) for name in value_cols),
    )


def count_active_per_day(
    periods: DataFrame,
    distinct_cols: Mapping[str, str],
    *,
    valid_from: str,
    valid_to: str,
    start: date,
    end: date,
) -> DataFrame:
    """Count the distinct entities with an active period on each ``date_day`` in ``[start, end)``.

    ``distinct_cols`` maps each output column to the column whose distinct non-null values it
    counts. A period covers ``[valid_from, valid_to)`` and is open-ended if ``valid_to`` is null.
    Periods are not exploded into days: only their start and end dates are shuffled.
    """
    period_start = F.greatest(to_column(valid_from), F.lit(start))
    period_end = F.least(to_column(valid_to), F.lit(end))
    in_range = periods.where(
        to_column(valid_from).isNotNull() & (period_start < period_end)
    )
    changes = union_all(
        _coverage_changes(in_range, column, period_start, period_end).withColumn(
            "measure", F.lit(name)
        )
        for name, column in distinct_cols.items()
    )
    daily_changes = changes.groupBy("date_day").agg(
        *pivot("measure", list(distinct_cols), then_value=F.col("change"))
    )
    days = date_spine(periods.sparkSession, "day", start, end)
    # An unpartitioned window is safe here: there is one row per day, regardless of input size.
    window = Window.orderBy("date_day")
    totals = (
        F.sum(F.coalesce(to_column(name), F.lit(0))).over(window)
        for name in distinct_cols
    )
    return days.join(daily_changes, "date_day", "left").withColumns(
        dict(zip(distinct_cols, totals))
    )


def _coverage_changes(
    periods: DataFrame, entity_col: str, start: Column, end: Column
) -> DataFrame:
    """Return daily deltas: ``change`` is 1 when an entity becomes active and -1 when it stops."""
    boundaries = F.array(
        F.struct(start.alias("date_day"), F.lit(1).alias("opened")),
        F.struct(end.alias("date_day"), F.lit(-1).alias("opened")),
    )
    net_changes = (
        periods.where(to_column(entity_col).isNotNull())
        .select(to_column(entity_col).alias("holder"), F.inline(boundaries))
        .groupBy("holder", "date_day")
        .agg(F.sum("opened").alias("opened"))
    )
    # Aggregation leaves at most one row per entity per day, regardless of its number of periods.
    open_after = F.sum("opened").over(Window.partitionBy("holder").orderBy("date_day"))
    open_before = open_after - F.col("opened")
    change = (open_after > 0).cast("int") - (open_before > 0).cast("int")
    return net_changes.select("date_day", change.alias("change"))
