"""Resumable backfills that load a table one time slice at a time."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import closing, contextmanager
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martwright.columns import to_column
from martwright.functions.dates import (
    current_timestamp_in_utc,
    normalize_date_part,
    dateadd,
    datediff,
    timestamp_literal,
)
from martwright.operators.schema import conform_to_schema, evolve_schema
from martwright.session import submit
from martwright.sinks.warehouse import PendingLoad, Warehouse
from martwright.storage import pinned

log = logging.getLogger(__name__)

_SLICE = "slice_number_"


@dataclass(frozen=True)
class Backfill:
    """The time range and slicing options of a backfill.

    Attributes:
        timestamp_field: The column to slice on. The model must keep it, since its maximum value
            in the target is the high-water mark from which the next run resumes.
        start_date: The exclusive lower bound of the rows to load.
        stop_date: Only rows more than a millisecond before this date are loaded. By default, the
            cutoff is the start of the run.
        period: The length of a slice.
        source_is_by_time: Whether the source is partitioned or clustered by the timestamp, so that
            reading one slice prunes the others. If not, it is first staged, partitioned by slice.
        slices_per_scan: The number of slices staged per batch. This limits the staged data and the
            work lost on failure, at the cost of one source scan per batch.
    """

    timestamp_field: str
    start_date: date | str
    stop_date: date | str | None = None
    period: str = "week"
    source_is_by_time: bool = False
    slices_per_scan: int = 32

    def __post_init__(self) -> None:
        if not self.timestamp_field or not self.start_date:
            raise ValueError("a backfill needs a timestamp field and a start date")
        normalize_date_part(self.period)


@dataclass(frozen=True)
class Slice:
    """A time interval from ``start`` (exclusive) to ``end`` (inclusive)."""

    number: int
    start: datetime
    end: datetime


SliceModel = Callable[[DataFrame, Slice], DataFrame]


def unchanged(rows: DataFrame, _: Slice) -> DataFrame:
    """Return a slice's rows unchanged. This is the default model."""
    return rows


def get_period_boundaries(target: DataFrame, backfill: Backfill) -> DataFrame:
    """Return one row describing the remaining backfill range for ``target``.

    ``start_timestamp`` is the target's high-water mark, or the start date if it has none.
    ``num_periods`` is the number of slices needed to reach ``stop_timestamp``.
    """
    high_water_mark = F.max(to_column(backfill.timestamp_field)).cast("timestamp_ntz")
    stop = current_timestamp_in_utc()
    if backfill.stop_date:
        stop = dateadd("millisecond", -1, timestamp_literal(backfill.stop_date))
    bounds_df = target.agg(
        F.coalesce(high_water_mark, timestamp_literal(backfill.start_date)).alias(
            "start_timestamp"
        ),
        stop.alias("stop_timestamp"),
    )
    period_diff = datediff("start_timestamp", "stop_timestamp", backfill.period)
    return bounds_df.withColumn("num_periods", period_diff + 1)


def insert_by_period(
    warehouse: Warehouse,
    name: str,
    source: DataFrame,
    backfill: Backfill,
    model: SliceModel = unchanged,
    *,
    full_refresh: bool = False,
    max_slices: int | None = None,
    slices_in_flight: int = 8,
) -> dict[Slice, int]:
    """Run ``model`` on each slice of ``source``, append the results and return their row counts.

    The target table is the only state. Slices are committed atomically and in time order, so a
    run that fails or stops after ``max_slices`` can be resumed by running it again. Late-arriving
    rows at or before the high-water mark are only loaded by a ``full_refresh``.

    Pass only the columns that the model needs. Up to ``slices_in_flight`` slices are computed ahead
    of the commits. A slice without source rows is skipped.
    """
    if backfill.timestamp_field not in source.columns:
        raise ValueError(f"the source has no column {backfill.timestamp_field!r}")
    empty_df = model(source.limit(0), Slice(0, datetime.min, datetime.min)).limit(0)
    if backfill.timestamp_field not in empty_df.columns:
        raise ValueError(f"the model must keep the column {backfill.timestamp_field!r}")
    if full_refresh or not warehouse.is_table(name):
        warehouse.replace_table(name, empty_df)
    schema = evolve_schema(warehouse.read(name).schema, empty_df.schema)

    slices, stop = _plan_slices(warehouse.read(name), backfill, max_slices)
    row_counts = dict.fromkeys(slices, 0)
    if not slices:
        return row_counts

    def stage_slice(time_slice: Slice, rows: DataFrame) -> tuple[PendingLoad, int]:
        result_df = conform_to_schema(model(rows, time_slice), schema)
        observation = Observation()
        load = warehouse.prepare(
            name, result_df.observe(observation, F.count("*").alias("rows"))
        )
        return load, observation.get.get("rows", 0)

    bounded_df = source.where(
        to_column(backfill.timestamp_field) < timestamp_literal(stop)
    )
    for offset in range(0, len(slices), backfill.slices_per_scan):
        batch = slices[offset : offset + backfill.slices_per_scan]
        with _iter_slice_rows(
            bounded_df, backfill, slices[0].start, batch
        ) as slice_dfs:
            tasks = (
                partial(stage_slice, time_slice, df)
                for time_slice, df in slice_dfs.items()
            )
            with closing(
                _prepare_loads_in_order(warehouse.spark, tasks, slices_in_flight)
            ) as loads:
                for time_slice, (load, count) in zip(slice_dfs, loads):
                    warehouse.commit(load)
                    row_counts[time_slice] = count
                    log.info(
                        "%s: %d rows for the slice up to %s",
                        name,
                        count,
                        time_slice.end,
                    )
    log.info("%s: %d rows in %d slices", name, sum(row_counts.values()), len(slices))
    return row_counts


def _plan_slices(
    target: DataFrame, backfill: Backfill, max_slices: int | None
) -> tuple[list[Slice], datetime]:
    """Return the remaining slices and the exclusive stop timestamp.

    Every boundary is an offset from the start, so slices stay contiguous even after a short month.
    """

    def get_boundary(index: Column) -> Column:
        return dateadd(backfill.period, index, "start_timestamp")

    indices = F.sequence(F.lit(0), F.greatest("num_periods", F.lit(0)))
    bounds_df = get_period_boundaries(target, backfill)
    boundaries, stop = bounds_df.select(
        F.transform(indices, get_boundary), "stop_timestamp"
    ).first()
    slices = [
        Slice(index, *pair)
        for index, pair in enumerate(zip(boundaries, boundaries[1:]))
    ]
    return slices[:max_slices], stop


@contextmanager
def _iter_slice_rows(
    source: DataFrame, backfill: Backfill, origin: datetime, slices: Sequence[Slice]
) -> Iterator[dict[Slice, DataFrame]]:
    """Map each non-empty slice to its source rows, in time order. Slice 0 starts at ``origin``."""
    timestamp_col = to_column(backfill.timestamp_field)
    start = timestamp_literal(origin)

    def filter_to_range(first: Slice, last: Slice) -> DataFrame:
        lower_bound = timestamp_literal(first.start)
        upper_bound = timestamp_literal(last.end)
        return source.where(
            (timestamp_col > lower_bound) & (timestamp_col <= upper_bound)
        )

    if backfill.source_is_by_time:
        slice_dfs = {
            time_slice: filter_to_range(time_slice, time_slice) for time_slice in slices
        }
        yield {
            time_slice: df for time_slice, df in slice_dfs.items() if not df.isEmpty()
        }
        return
    # Each calendar period has exactly one slice boundary; a row is in the slice before or after it.
    period_index = datediff(start, timestamp_col, backfill.period)
    in_prev_slice = timestamp_col <= dateadd(backfill.period, period_index, start)
    indexed_df = filter_to_range(slices[0], slices[-1]).withColumn(
        _SLICE, period_index - in_prev_slice.cast("int")
    )
    with pinned(indexed_df.hint("rebalance", _SLICE), _SLICE) as staged_df:
        slice_numbers = {
            number for (number,) in staged_df.select(_SLICE).distinct().collect()
        }
        yield {
            time_slice: staged_df.where(F.col(_SLICE) == time_slice.number).drop(_SLICE)
            for time_slice in slices
            if time_slice.number in slice_numbers
        }


def _prepare_loads_in_order(
    spark: SparkSession,
    tasks: Iterable[Callable[[], tuple[PendingLoad, int]]],
    max_in_flight: int,
) -> Iterator[tuple[PendingLoad, int]]:
    """Prepare loads concurrently and yield them in order, discarding any that are not consumed."""
    pending: deque[Future[tuple[PendingLoad, int]]] = deque()
    with ThreadPoolExecutor(max_in_flight) as pool:
        try:
            for task in tasks:
                pending.append(submit(pool, spark, task))
                if len(pending) == max_in_flight:
                    yield pending.popleft().result()
            while pending:
                yield pending.popleft().result()
        finally:
            for future in pending:
                if future.exception() is None:
                    future.result()[0].discard()
