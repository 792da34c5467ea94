"""Apply the staging models directly to the source tables, for jobs that don't create views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.staging import STG_CUSTOMERS, STG_ORDERS, STG_PAYMENTS
from martwright.sources.tables import read_table


def read_staged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw customers, renaming ``id`` to ``customer_id``."""
    return STG_CUSTOMERS.transform(read_table(spark, data_dir, "raw_customers"))


def read_staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw orders, renaming ``id`` to ``order_id`` and ``user_id`` to ``customer_id``."""
    return STG_ORDERS.transform(read_table(spark, data_dir, "raw_orders"))


def read_staged_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw payments, renaming ``id`` to ``payment_id`` and converting ``amount`` to dollars."""
    return STG_PAYMENTS.transform(read_table(spark, data_dir, "raw_payments"))


def read_orders_and_payments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read staged orders and payments, which most models use together."""
    return read_staged_orders(spark, data_dir), read_staged_payments(spark, data_dir)
