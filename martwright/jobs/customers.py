"""Customer analytics jobs: aggregates, retention, duplicate detection and segmentation."""

from __future__ import annotations

import operator
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions import datediff, pivot
from martwright.jobs._inputs import (
    read_orders_and_payments,
    read_staged_customers,
    read_staged_orders,
)
from martwright.operators.components import group_linked_records
from martwright.operators.ordering import add_running_total
from martwright.plans.marts import (
    aggregate_customer_orders,
    aggregate_customer_payments,
    customers_model,
)
from martwright.plans.segments import segment_customers
from martwright.sources.generators import generate_series
from martwright.sources.tables import read_table
from martwright.storage import materialize_if_large


def orders_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first order, latest order and order count per customer ID, including unknown IDs."""
    return aggregate_customer_orders(read_staged_orders(spark, data_dir))


def payments_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum payments per customer, grouping unmatched payments under a null ID."""
    return aggregate_customer_payments(*read_orders_and_payments(spark, data_dir))


def generate_series_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users with at least N orders, for each N up to the maximum order count."""
    orders = read_table(spark, data_dir, "raw_orders").dropna(subset="user_id")
    order_counts = orders.groupBy("user_id").agg(F.count("*").alias("generated_number"))
    user_count = F.count("*").alias("n_customers")
    histogram = materialize_if_large(
        order_counts.groupBy("generated_number").agg(user_count)
    )
    max_orders = histogram.agg(F.max("generated_number")).first()[0]
    if max_orders is None:
        return histogram
    # The series can be large: one shared account may hold a sizable fraction of all orders.
    series = generate_series(spark, max_orders).join(
        histogram, "generated_number", "left"
    )
    with_sort_key = series.withColumn("descent", -F.col("generated_number"))
    cumulative = add_running_total(
        with_sort_key, "at_least", "n_customers", order_by="descent"
    )
    return cumulative.select("generated_number", F.col("at_least").alias("n_customers"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each first-order month cohort and its retention counts by month offset."""
    active_months = (
        read_staged_orders(spark, data_dir)
        .select("customer_id", F.trunc("order_date", "month").alias("month"))
        .dropna()
        .distinct()
        .join(read_staged_customers(spark, data_dir), "customer_id")
    )
    # Each window partition has at most one row per month, regardless of the customer's order count.
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_activity = active_months.withColumn("cohort_month", cohort_month).withColumn(
        "age", datediff("cohort_month", "month", "month")
    )
    retention = cohort_activity.groupBy("customer_id", "cohort_month").agg(
        *pivot("age", [1, 2, 3], agg=F.max, prefix="month_"),
        *pivot(
            "age",
            [6, 12],
            agg=F.max,
            compare=operator.ge,
            prefix="month_",
            suffix="_plus",
        ),
    )
    counts = (
        F.sum(name).alias(name)
        for name in retention.columns
        if name.startswith("month_")
    )
    return retention.groupBy("cohort_month").agg(
        F.count("*").alias("n_customers"), *counts
    )


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group profiles into connected components by shared email or IP address."""
    match_keys = [
        F.nullif(F.lower(F.trim(name)), F.lit("")) for name in ("email", "ip_address")
    ]
    return group_linked_records(
        read_table(spark, data_dir, "customer_profiles"), "profile_id", match_keys
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five customer segments by recency as of July 2024, order count and lifetime value."""
    orders, payments = read_orders_and_payments(spark, data_dir)
    customers = customers_model(
        read_staged_customers(spark, data_dir), orders, payments
    )
    return segment_customers(customers, as_of=date(2024, 7, 1))
