"""Jobs that build, refresh and validate the shop's staging views and marts."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.audit import DETAILS_TABLE, HEADER_TABLE
from martwright.checks import run_suite
from martwright.columns import all_of
from martwright.jobs._inputs import read_orders_and_payments, read_staged_customers
from martwright.operators.merge import find_missed_updates
from martwright.operators.projection import cast_columns
from martwright.operators.sets import union_all, union_relations
from martwright.plans import shop
from martwright.plans.changes import (
    get_current_orders,
    get_current_payments,
    compute_daily_backlog,
    build_status_history,
)
from martwright.plans.marts import (
    CUSTOMERS,
    ORDER_STATUSES,
    ORDERS,
    RETURN_PAYMENTS,
    RETURNED_ORDERS,
    customers_model,
    orders_model,
)
from martwright.plans.models import model_name, run_models
from martwright.plans.money import MONEY_TYPE
from martwright.plans.staging import STG_ORDERS, STG_PAYMENTS
from martwright.sinks.loads import load_incremental
from martwright.sinks.warehouse import Warehouse
from martwright.sources.tables import read_table
from martwright.storage import materialize_if_large

log = logging.getLogger(__name__)

DOLLAR_COLUMNS = {
    "stg_payments": "amount",
    "customers": "customer_lifetime_value",
    "orders": "amount",
}


def staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the three staging views and return their union, tagged with ``view_name``."""
    warehouse = _create_staged_warehouse(spark, data_dir)
    views = {
        model_name(view): warehouse.read(view.target) for view in shop.STAGING_MODELS
    }
    return union_relations(
        views, column_override={"amount": "decimal(18,2)"}, source_column="view_name"
    )


def customers_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customers mart with first and latest order, order count and lifetime value."""
    warehouse = _create_staged_warehouse(spark, data_dir)
    CUSTOMERS.build(warehouse)
    return warehouse.read(CUSTOMERS.target)


def customers_mart_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the customers mart against a preview built from updated data; return changed rows."""
    warehouse = _create_staged_warehouse(spark, data_dir)
    CUSTOMERS.build(warehouse)
    sources = read_staged_customers(
        spark, data_dir
    ), *_read_updated_orders_and_payments(spark, data_dir)
    preview = CUSTOMERS.try_out(f"{warehouse.prefix}customers_trial", *sources)
    compared_columns = (
        "first_order",
        "most_recent_order",
        "number_of_orders",
        "customer_lifetime_value",
    )
    is_unchanged = all_of(
        F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
        for name in compared_columns
    )
    diff_columns = (
        F.col(f"{side}.{name}").alias(f"{side}_{name.removeprefix('customer_')}")
        for name in compared_columns
        for side in ("old", "new")
    )
    joined = (
        warehouse.read(CUSTOMERS.target)
        .alias("old")
        .join(preview.alias("new"), "customer_id")
    )
    return joined.where(~is_unchanged).select("customer_id", *diff_columns)


def orders_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the orders mart with the amount paid per order, in total and by payment method."""
    warehouse = _create_staged_warehouse(spark, data_dir)
    ORDERS.build(warehouse)
    return warehouse.read(ORDERS.target)


def orders_mart_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge updated orders and payments into the orders mart, preserving existing row ids."""
    return _reload_orders_mart(spark, data_dir, full_refresh=False)


def orders_mart_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the orders mart from updated data, picking up changes that a merge misses."""
    return _reload_orders_mart(spark, data_dir, full_refresh=True)


def orders_mart_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders and columns that would remain stale after merging the updated data.

    Use this to decide when the orders mart needs a full refresh.
    """
    initial_orders = orders_model(
        *read_orders_and_payments(spark, data_dir), unique_ids=True
    )
    return find_missed_updates(
        initial_orders, _build_updated_orders_model(spark, data_dir), "order_id"
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's status intervals from its stored status and the change log."""
    read_source = partial(read_table, spark, data_dir)
    return build_status_history(read_source("raw_orders"), read_source("order_changes"))


def order_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by end-of-day status for each day of the order change log."""
    read_source = partial(read_table, spark, data_dir)
    return compute_daily_backlog(
        read_source("raw_orders"), read_source("order_changes"), ORDER_STATUSES
    )


def view_models_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the returns views in an audited run, then query them after appending new payments."""
    warehouse = Warehouse.scratch(spark)
    read_source = partial(read_table, spark, data_dir)
    payments = cast_columns(read_source("raw_payments"), {"amount": "bigint"})
    warehouse.replace_table(STG_ORDERS.source, read_source("raw_orders"))
    warehouse.replace_table(STG_PAYMENTS.source, payments)
    run_models(warehouse, [STG_ORDERS, STG_PAYMENTS, RETURNED_ORDERS, RETURN_PAYMENTS])
    load_incremental(warehouse, STG_PAYMENTS.source, read_source("payment_batches"))
    return warehouse.read(RETURN_PAYMENTS.target)


def shop_run_audited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five models and return the logged attempts with row counts and dollar totals."""
    warehouse = Warehouse.scratch(spark)
    shop.run(warehouse, data_dir)
    summaries = union_all(
        _summarize_model(model_name(model), warehouse.read(model.target))
        for model in shop.MODELS
    )
    runs = warehouse.read(HEADER_TABLE).select(
        "run_id", F.col("status").alias("run_status")
    )
    attempts = (
        warehouse.read(DETAILS_TABLE).join(runs, "run_id").join(summaries, "step_id")
    )
    return attempts.select(
        *("run_id", "step_id", "version_id", "status", "run_status"),
        *("step_start", "step_end", "row_count", "total_amount"),
    )


def shop_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the shop's twenty data quality checks on its model outputs without writing them."""
    customers = read_staged_customers(spark, data_dir)
    orders, payments = read_orders_and_payments(spark, data_dir)
    tables = {
        "stg_customers": customers,
        "stg_orders": orders,
        "stg_payments": payments,
        "customers": customers_model(customers, orders, payments),
        "orders": orders_model(orders, payments),
    }
    result = run_suite(tables, shop.build_model_checks(tables["customers"]))
    log.info("the check suite %s", "passed" if result.passed else "failed")
    return result.report


def _create_staged_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    shop.attach(warehouse, data_dir)
    for view in shop.STAGING_MODELS:
        view.build(warehouse)
    return warehouse


def _reload_orders_mart(
    spark: SparkSession, data_dir: str, full_refresh: bool
) -> DataFrame:
    warehouse = _create_staged_warehouse(spark, data_dir)
    ORDERS.build(warehouse)
    updated_orders = _build_updated_orders_model(spark, data_dir)
    load_incremental(
        warehouse, ORDERS.target, updated_orders, ORDERS.spec, full_refresh=full_refresh
    )
    return warehouse.read(ORDERS.target)


def _build_updated_orders_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_model(
        *_read_updated_orders_and_payments(spark, data_dir), unique_ids=True
    )


def _read_updated_orders_and_payments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    read_source = partial(read_table, spark, data_dir)
    # The mart scans the order ids several times to detect hot keys and assign row numbers.
    orders = materialize_if_large(
        get_current_orders(read_source("raw_orders"), read_source("order_changes"))
    )
    payments = get_current_payments(
        read_source("raw_payments"), read_source("payment_batches")
    )
    return STG_ORDERS.transform(orders), STG_PAYMENTS.transform(payments)


def _summarize_model(name: str, df: DataFrame) -> DataFrame:
    total_amount = (
        F.sum(DOLLAR_COLUMNS[name]) if name in DOLLAR_COLUMNS else F.lit(None)
    )
    return df.agg(
        F.lit(name).alias("step_id"),
        F.count("*").alias("row_count"),
        total_amount.cast(MONEY_TYPE).alias("total_amount"),
    )
