"""Streaming hourly counts of web events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import date_trunc, dateadd
from martwright.session import run_concurrently
from martwright.sinks.warehouse import Warehouse
from martwright.storage import pinned
from martwright.streaming.delivery import (
    MicroBatch,
    MergeOnReadTable,
    start_streaming_load,
)

HOURLY_COUNTS = MergeOnReadTable(
    "live.hourly_event_counts",
    keys=["hour_start", "event"],
    combine={"n_events": "sum(n_events)", "n_anonymous": "sum(n_anonymous)"},
)
QUARANTINED_EVENTS = "live.quarantined_events"
SEEN_EVENTS = "live.seen_events"


def count_events_hourly(
    warehouse: Warehouse,
    events: DataFrame,
    *,
    max_delay_hours: int = 24,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the number of distinct events per ``hour_start`` and ``event`` in HOURLY_COUNTS.

    Rows with the same ``event_id`` are exact duplicates, so they share their ``received_at``. Each
    new id is appended to SEEN_EVENTS with its received date, and a batch is deduplicated only
    against the dates it contains. Data may arrive out of order and arbitrarily late.

    Events that are not counted go to QUARANTINED_EVENTS with a ``reason``:

    ===========  ======================================================================
    ``no_time``  has no device timestamp
    ``future``   was created after it was received
    ``late``     was received more than ``max_delay_hours`` after it was created
    ===========  ======================================================================
    """
    created_at = F.col("created_at")
    received_at = F.col("received_at")
    received_on = F.coalesce(received_at.cast("date"), F.lit(date.max)).alias(
        "received_on"
    )
    quarantine_reason = (
        F.when(created_at.isNull(), "no_time")
        .when(created_at > received_at, "future")
        .when(created_at < dateadd("hour", -max_delay_hours, received_at), "late")
    )

    def process_batch(batch: MicroBatch) -> None:
        new_events = batch.rows.distinct()
        if warehouse.is_table(SEEN_EVENTS):
            batch_dates = batch.rows.agg(F.collect_set(received_on)).first()[0]
            seen_events = warehouse.read(SEEN_EVENTS).where(
                F.col("received_on").isin(batch_dates)
            )
            new_events = new_events.join(seen_events, "event_id", "left_anti")
        with pinned(
            new_events.withColumn("reason", quarantine_reason)
        ) as checked_events:
            _count_or_quarantine_events(batch, checked_events)
            # Record the ids last so that a replayed batch does not drop its events as duplicates.
            event_ids = checked_events.select(
                "event_id", received_on
            ).sortWithinPartitions("received_on")
            batch.append(SEEN_EVENTS, event_ids)

    HOURLY_COUNTS.publish(warehouse)
    projected_events = events.select(
        "event_id", "user_id", "event", created_at, received_at
    )
    return start_streaming_load(
        warehouse, "event_counts", projected_events, process_batch, every
    )


def _count_or_quarantine_events(batch: MicroBatch, events: DataFrame) -> None:
    valid_events = events.where("reason IS NULL").select(
        date_trunc("hour", "created_at").alias("hour_start"),
        "event",
        F.lit(1).alias("n_events"),
        F.isnull("user_id").cast("int").alias("n_anonymous"),
    )
    run_concurrently(
        batch.warehouse.spark,
        [
            lambda: batch.accumulate(HOURLY_COUNTS, valid_events),
            lambda: batch.append(
                QUARANTINED_EVENTS, events.where("reason IS NOT NULL")
            ),
        ],
    )
