"""The customers and orders marts, built from the staging models.

Payments are pre-aggregated per order and orders per customer, so an order with millions of
payments or a customer with millions of orders enters its join as one row. The marts also handle
skew from duplicate ids, since tables loaded from CSV do not enforce uniqueness. When the ids are
known to be unique, set ``unique_ids`` to skip hot key detection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.aggregates import pivot
from martwright.operators.managed import Identity, ManagedColumn
from martwright.operators.skew import lookup_join
from martwright.plans.models import QueryModel, TableModel
from martwright.plans.money import MONEY_TYPE, convert_amount_to_cents, total
from martwright.plans.staging import STG_CUSTOMERS, STG_ORDERS, STG_PAYMENTS
from martwright.sinks.loads import TableSpec

# The shop's payment methods and order statuses.
PAYMENT_METHODS = ("credit_card", "coupon", "bank_transfer", "gift_card")
ORDER_STATUSES = ("placed", "shipped", "completed", "return_pending", "returned")

METHOD_AMOUNT_COLUMNS = tuple(f"{method}_amount" for method in PAYMENT_METHODS)


def aggregate_order_payments(
    payments: DataFrame, methods: Sequence[str] = PAYMENT_METHODS
) -> DataFrame:
    """Sum payments by ``order_id`` into ``<method>_amount`` columns and a total ``amount``."""
    method_totals = pivot(
        "payment_method",
        methods,
        agg=total,
        then_value=F.col("cents"),
        suffix="_amount",
    )
    return (
        convert_amount_to_cents(payments)
        .groupBy("order_id")
        .agg(*method_totals, total("cents").alias("amount"))
    )


def orders_model(
    orders: DataFrame,
    payments: DataFrame,
    methods: Sequence[str] = PAYMENT_METHODS,
    *,
    unique_ids: bool = False,
) -> DataFrame:
    """Join orders to :func:`aggregate_order_payments`; orders without payments get null amounts."""
    return lookup_join(
        orders,
        aggregate_order_payments(payments, methods),
        "order_id",
        is_unique=unique_ids,
    )


def sum_cents_per_order(payments: DataFrame) -> DataFrame:
    """Sum payments by ``order_id`` into ``cents``, which is null if all amounts are null."""
    return (
        convert_amount_to_cents(payments)
        .groupBy("order_id")
        .agg(F.sum("cents").alias("cents"))
    )


def add_order_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Left join orders to :func:`sum_cents_per_order`. Assumes order ids are unique."""
    return orders.join(sum_cents_per_order(payments), "order_id", "left")


def aggregate_customer_orders(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute first and latest order dates, order count and ``extra_aggs`` per ``customer_id``."""
    return orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("most_recent_order"),
        F.count("order_id").alias("number_of_orders"),
        *extra_aggs,
    )


def aggregate_customer_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute ``n_payments`` and ``total_amount`` per ``customer_id``.

    Payments with no matching order are grouped under a null ``customer_id``.
    """
    order_totals = (
        convert_amount_to_cents(payments)
        .groupBy("order_id")
        .agg(F.count("*").alias("n_payments"), F.sum("cents").alias("cents"))
    )
    return (
        order_totals.join(orders, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.sum("n_payments").alias("n_payments"),
            total("cents").alias("total_amount"),
        )
    )


def customers_model(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    *,
    unique_ids: bool = False,
) -> DataFrame:
    """Add order history and lifetime value to customers; those without orders get nulls."""
    order_totals = lookup_join(
        orders, sum_cents_per_order(payments), "order_id", is_unique=unique_ids
    )
    history = aggregate_customer_orders(
        order_totals, total("cents").alias("customer_lifetime_value")
    )
    return lookup_join(customers, history, "customer_id", is_unique=unique_ids)


_ROW_ID = ManagedColumn("id", "bigint", identity=Identity(start=1, step=1))

CUSTOMERS = TableModel(
    target="curated.customers",
    sources=(STG_CUSTOMERS.target, STG_ORDERS.target, STG_PAYMENTS.target),
    transform=customers_model,
    spec=TableSpec(cluster_by="customer_id", managed=[_ROW_ID]),
)

ORDERS = TableModel(
    target="curated.orders",
    sources=(STG_ORDERS.target, STG_PAYMENTS.target),
    transform=orders_model,
    spec=TableSpec(
        cluster_by="order_id",
        managed=[_ROW_ID],
        unique_key="order_id",
        strategy="merge",
        on_schema_change="append_new_columns",
    ),
    incremental=True,
)

RETURNED_ORDERS = QueryModel(
    target="curated.returned_orders",
    sources=(STG_ORDERS.target,),
    query="SELECT * FROM {stg_orders} WHERE status IN ('return_pending', 'returned')",
)

RETURN_PAYMENTS = QueryModel(
    target="curated.return_payments",
    sources=(RETURNED_ORDERS.target, STG_PAYMENTS.target),
    query=f"""
        SELECT returned.*, payment_id, payment_method, amount::{MONEY_TYPE} AS amount
        FROM {{returned_orders}} returned
        LEFT JOIN {{stg_payments}} paid ON paid.order_id = returned.order_id
    """,
)
