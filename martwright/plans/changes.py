"""Transforms for the order change log and payment batches that arrive after the raw snapshot."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.merge import delete_insert
from martwright.operators.ordering import add_next_row, add_previous_value
from martwright.operators.reshape import get_latest_per_key
from martwright.sources.generators import date_spine
from martwright.storage import materialize_if_large


def get_latest_changes(order_changes: DataFrame) -> DataFrame:
    """Return the latest change per order, plus drafts (null id) deduplicated by ``change_id``."""
    keyed = order_changes.withColumn(
        "_draft", F.when(F.col("id").isNull(), F.col("change_id"))
    )
    return get_latest_per_key(keyed, ["id", "_draft"], "change_id").drop("_draft")


def get_latest_saved_orders(order_changes: DataFrame) -> DataFrame:
    """Return the latest change per order, excluding drafts."""
    return get_latest_per_key(
        order_changes.where(F.col("id").isNotNull()), "id", "change_id"
    )


def get_current_orders(raw_orders: DataFrame, order_changes: DataFrame) -> DataFrame:
    """Return the raw orders with the latest change for each order upserted."""
    updates = get_latest_saved_orders(
        order_changes.select(*raw_orders.columns, "change_id")
    )
    return delete_insert(raw_orders, updates.drop("change_id"), "id").rows()


def build_status_history(raw_orders: DataFrame, order_changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period that an order spent in a status.

    For an order in the snapshot, the first period has the snapshot status and a null ``change_id``
    and ``valid_from``. Every other period starts at the change that sets its status. A period ends
    when the next starts; ``valid_to`` is null for the latest. Updates that leave the status
    unchanged do not start a new period.
    """
    snapshot = raw_orders.select("id", "status")
    updates = order_changes.where(F.col("id").isNotNull())
    states = snapshot.unionByName(updates, allowMissingColumns=True).select(
        F.col("id").alias("order_id"),
        F.col("change_id").isNotNull().alias("is_change"),
        "change_id",
        F.col("changed_at").alias("valid_from"),
        # Wrap in a struct so a null status is carried forward and compared like any other value.
        F.struct("status").alias("state"),
    )
    order_by = ["is_change", "change_id"]
    lagged = add_previous_value(states, "before", "state", order_by, "order_id")
    periods = materialize_if_large(
        lagged.where("state IS DISTINCT FROM before").drop("before")
    )
    return add_next_row(periods, "next", "valid_from", order_by, "order_id").selectExpr(
        "order_id",
        "change_id",
        "state.status",
        "valid_from",
        "next.valid_from AS valid_to",
    )


def compute_daily_backlog(
    raw_orders: DataFrame, order_changes: DataFrame, statuses: Sequence[str]
) -> DataFrame:
    """Count orders by end-of-day status for each ``date_day`` spanned by the change log.

    Unlisted statuses are counted in ``n_other``. An order's status comes from its latest change to
    date, falling back to the snapshot. Orders are not exploded into days: the counts are running
    totals of status transitions.
    """
    day = F.col("changed_at").cast("date")
    buckets = [*statuses, "other"]
    bucket = F.when(F.col("status").isin(*statuses), F.col("status")).otherwise("other")
    latest_per_day = (
        order_changes.where(F.col("id").isNotNull())
        .groupBy("id", day.alias("date_day"))
        .agg(F.max(F.struct("change_id", bucket.alias("kind"))).alias("state"))
    )
    first_day = order_changes.agg(F.min(day)).scalar()
    null_change_id = F.lit(None).cast("bigint").alias("change_id")
    snapshot = raw_orders.select(
        "id",
        first_day.alias("date_day"),
        F.struct(null_change_id, bucket.alias("kind")).alias("state"),
    )
    # Changes are reduced to at most one row per order per day, regardless of update frequency.
    window = Window.partitionBy("id").orderBy("date_day", "state")
    transitions = snapshot.unionByName(latest_per_day).select(
        "date_day",
        F.max("state")
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("old"),
        F.max("state")
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("new"),
    )
    deltas = {
        f"n_{name}": F.count_if(F.col("new.kind") == name)
        - F.count_if(F.col("old.kind") == name)
        for name in buckets
    }
    daily = transitions.groupBy("date_day").agg(
        *(delta.alias(name) for name, delta in deltas.items())
    )
    after_last_day = order_changes.agg(F.date_add(F.max(day), 1)).scalar()
    days = date_spine(raw_orders.sparkSession, "day", first_day, after_last_day)
    # An unpartitioned window is safe here: there is one row per day, regardless of input size.
    totals = {
        name: F.sum(F.zeroifnull(name)).over(Window.orderBy("date_day"))
        for name in deltas
    }
    return days.join(daily, "date_day", "left").withColumns(totals)


def get_current_payments(
    raw_payments: DataFrame, payment_batches: DataFrame
) -> DataFrame:
    """Union the raw payments with all subsequent payment batches."""
    return raw_payments.unionByName(payment_batches.select(raw_payments.columns))


def iter_batches(batches: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame per ``batch_no``, oldest first, paginating through the batch numbers."""
    batch_col, page_size = F.col("batch_no"), 1_000
    batch_numbers = batches.select(batch_col).distinct().orderBy(batch_col)
    page = [batch_no for (batch_no,) in batch_numbers.take(page_size)]
    while page:
        yield from (batches.where(batch_col == batch_no) for batch_no in page)
        next_page = (
            batch_numbers.where(batch_col > page[-1]).take(page_size)
            if len(page) == page_size
            else []
        )
        page = [batch_no for (batch_no,) in next_page]
