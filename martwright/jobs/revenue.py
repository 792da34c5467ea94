"""Jobs for order value analysis and payment reconciliation."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.columns import is_true
from martwright.functions import pivot, safe_add, width_bucket
from martwright.jobs._inputs import (
    read_orders_and_payments,
    read_staged_customers,
    read_staged_payments,
)
from martwright.plans.marts import (
    METHOD_AMOUNT_COLUMNS,
    PAYMENT_METHODS,
    aggregate_order_payments,
    add_order_totals,
)
from martwright.plans.money import (
    MONEY_TYPE,
    cents_to_dollars,
    convert_amount_to_cents,
    total,
    sum_dollars_or_zero,
)
from martwright.plans.returns import score_returns

log = logging.getLogger(__name__)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def payments_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments per order id, in total and by method, including ids with no matching order."""
    order_payments = aggregate_order_payments(read_staged_payments(spark, data_dir))
    return order_payments.withColumnRenamed("amount", "total_amount")


def safe_add_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's amounts by payment method (null if unused) and their null-safe sum."""
    orders, payments = read_orders_and_payments(spark, data_dir)
    method_totals = pivot(
        "payment_method",
        PAYMENT_METHODS,
        agg=total,
        then_value=F.col("cents"),
        else_value=None,
        suffix="_amount",
    )
    order_payments = (
        convert_amount_to_cents(payments).groupBy("order_id").agg(*method_totals)
    )
    return orders.join(order_payments, "order_id", "left").select(
        "order_id",
        *METHOD_AMOUNT_COLUMNS,
        safe_add(*METHOD_AMOUNT_COLUMNS).cast(MONEY_TYPE).alias("listed_amount"),
    )


def width_bucket_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum order values in 20 buckets from $0 to $200, plus underflow and overflow."""
    return (
        add_order_totals(*read_orders_and_payments(spark, data_dir))
        .groupBy(width_bucket(cents_to_dollars("cents"), 0, 200, 20).alias("bucket"))
        .agg(F.count("*").alias("n_orders"), total("cents").alias("total_amount"))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of paid order values per month."""
    paid_orders = add_order_totals(*read_orders_and_payments(spark, data_dir)).dropna(
        subset="cents"
    )
    quantiles = F.percentile_approx(
        "cents", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return paid_orders.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.count("*").alias("n_orders"),
        *(
            cents_to_dollars(quantiles[index]).alias(name)
            for index, name in enumerate(QUANTILES)
        ),
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments by whether they appear in both marts, only the orders mart, or neither.

    Payments are pre-aggregated by order before the orders join and by customer before the
    customers join, so neither join has skewed keys.
    """
    orders, payments = read_orders_and_payments(spark, data_dir)
    count_aggs = [F.sum(name).alias(name) for name in ("n_payments", "n_null_amounts")]
    per_customer = (
        _aggregate_payments_per_order(payments)
        .join(orders.withColumn("has_order", F.lit(True)), "order_id", "left")
        .groupBy("customer_id", "has_order", "listed_method")
        .agg(*count_aggs, F.sum("cents").alias("cents"))
    )
    customers = read_staged_customers(spark, data_dir).withColumn(
        "has_customer", F.lit(True)
    )
    match_status = F.when(F.col("has_customer"), "attributed").when(
        F.col("has_order"), "no_customer"
    )
    return (
        per_customer.join(customers, "customer_id", "left")
        .groupBy(match_status.otherwise("no_order").alias("fate"), "listed_method")
        .agg(*count_aggs, sum_dollars_or_zero("cents").alias("amount"))
    )


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a return risk model on orders before March 2024 and score the later orders."""
    result = score_returns(
        *read_orders_and_payments(spark, data_dir), cutoff=date(2024, 3, 1)
    )
    log.info(
        "area under the ROC curve on the scored orders: %.4f", result.area_under_roc
    )
    return result.scores


def _aggregate_payments_per_order(payments: DataFrame) -> DataFrame:
    """Aggregate payments into up to two rows per order, for listed and unlisted methods.

    Grouping only by ``order_id`` avoids another shuffle in the subsequent join.
    """

    def build_summary(listed: bool) -> Column:
        in_group = is_true(F.col("payment_method").isin(*PAYMENT_METHODS)) == listed
        return F.struct(
            F.lit(listed).alias("listed_method"),
            F.count_if(in_group).alias("n_payments"),
            F.count_if(in_group & F.isnull("cents")).alias("n_null_amounts"),
            F.sum(F.when(in_group, F.col("cents"))).alias("cents"),
        )

    summaries = F.array(build_summary(True), build_summary(False)).alias("both")
    per_order = convert_amount_to_cents(payments).groupBy("order_id").agg(summaries)
    return per_order.select("order_id", F.inline("both")).where(F.col("n_payments") > 0)
