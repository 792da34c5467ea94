"""Streaming validation and aggregation of payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.skew import lookup_join, prefilter_for_join
from martwright.plans.marts import PAYMENT_METHODS, aggregate_customer_payments
from martwright.plans.money import MONEY_TYPE
from martwright.plans.staging import STG_ORDERS, STG_PAYMENTS
from martwright.session import run_concurrently
from martwright.sinks.warehouse import Warehouse
from martwright.storage import pinned
from martwright.streaming.delivery import (
    MicroBatch,
    MergeOnReadTable,
    start_streaming_load,
)

CUSTOMER_TOTALS = MergeOnReadTable(
    "live.customer_totals",
    keys=["customer_id"],
    combine={
        "n_payments": "sum(n_payments)",
        "total_amount": f"sum(total_amount)::{MONEY_TYPE}",
    },
)
ACCEPTED_PAYMENTS = "live.accepted_payments"
QUARANTINED_PAYMENTS = "live.quarantined_payments"


def track_customer_totals(
    warehouse: Warehouse,
    raw_payments: DataFrame,
    raw_orders: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each customer's ``n_payments`` and ``total_amount`` in CUSTOMER_TOTALS."""
    orders = STG_ORDERS.transform(raw_orders)

    def process_batch(batch: MicroBatch) -> None:
        batch_totals = aggregate_customer_payments(
            prefilter_for_join(orders, batch.rows, "order_id"), batch.rows
        )
        batch.accumulate(CUSTOMER_TOTALS, batch_totals)

    CUSTOMER_TOTALS.publish(warehouse)
    payments = STG_PAYMENTS.transform(raw_payments).select("order_id", "amount")
    return start_streaming_load(
        warehouse, "customer_totals", payments, process_batch, every
    )


def validate_payments(
    warehouse: Warehouse,
    payments: DataFrame,
    known_orders: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Route each payment to ACCEPTED_PAYMENTS, or to QUARANTINED_PAYMENTS with its failed checks."""

    def process_batch(batch: MicroBatch) -> None:
        is_invalid = F.col("failed_checks").isNotNull()
        with pinned(with_failed_checks(batch.rows, known_orders)) as checked_payments:
            valid_payments = checked_payments.where(~is_invalid).drop("failed_checks")
            run_concurrently(
                warehouse.spark,
                [
                    lambda: batch.append(ACCEPTED_PAYMENTS, valid_payments),
                    lambda: batch.append(
                        QUARANTINED_PAYMENTS, checked_payments.where(is_invalid)
                    ),
                ],
            )

    return start_streaming_load(
        warehouse, "payment_checks", payments, process_batch, every
    )


def with_failed_checks(payments: DataFrame, known_orders: DataFrame) -> DataFrame:
    """Add ``failed_checks``: a comma-separated list of the rules a payment violates, or null.

    ``known_orders`` has an ``id`` column, which may contain duplicates.
    """
    order_ids = known_orders.selectExpr("id AS order_id", "true AS _known")
    order_lookup = prefilter_for_join(order_ids, payments, "order_id").distinct()
    rules = {
        "id_null": F.col("id").isNull(),
        "amount_null": F.col("amount").isNull(),
        "method_unlisted": ~F.col("payment_method").isin(*PAYMENT_METHODS),
        "order_unknown": F.col("order_id").isNotNull() & F.col("_known").isNull(),
    }
    failed_checks = F.concat_ws(
        ",", *(F.when(rule, name) for name, rule in rules.items())
    )
    return lookup_join(payments, order_lookup, "order_id").select(
        *payments.columns, F.nullif(failed_checks, F.lit("")).alias("failed_checks")
    )
