"""Streaming upserts from the order change log into the orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.sinks.warehouse import Warehouse
from martwright.streaming.delivery import (
    MicroBatch,
    MergeOnReadTable,
    start_streaming_load,
)

_VALUE_COLUMNS = ("user_id", "order_date", "status", "channel")

# Inside a struct, an unchanged order's null change id sorts lowest instead of being ignored.
CURRENT_ORDERS = MergeOnReadTable(
    "live.orders",
    keys=["id"],
    combine={
        **{name: f"max_by({name}, struct(last_change_id))" for name in _VALUE_COLUMNS},
        "last_change_id": "max(last_change_id)",
    },
)


def upsert_orders(
    warehouse: Warehouse,
    order_changes: DataFrame,
    raw_orders: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of changes into CURRENT_ORDERS, which is initialized from ``raw_orders``.

    Each order stores its ``last_change_id``, so late and duplicate changes are safe. Drafts, which
    have no order id, are skipped.
    """
    if not warehouse.is_table(CURRENT_ORDERS.parts):
        default_columns = {
            "channel": F.lit(None).cast("string"),
            "last_change_id": F.lit(None).cast("bigint"),
        }
        warehouse.replace_table(
            CURRENT_ORDERS.parts, raw_orders.withColumns(default_columns)
        )
    CURRENT_ORDERS.publish(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        batch.accumulate(CURRENT_ORDERS, batch.rows)

    non_draft_changes = order_changes.where(F.col("id").isNotNull())
    changes = non_draft_changes.select(
        "id", *_VALUE_COLUMNS, F.col("change_id").alias("last_change_id")
    )
    return start_streaming_load(
        warehouse, "order_changes", changes, process_batch, every
    )
