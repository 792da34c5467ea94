"""Jobs for date arithmetic and gap-filled daily time series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import (
    DATE_PARTS,
    MONTHS_PER_UNIT,
    date_trunc,
    dateadd,
    datediff,
    last_day,
)
from martwright.jobs._inputs import read_orders_and_payments
from martwright.operators.temporal import count_active_per_day
from martwright.plans.marts import add_order_totals
from martwright.plans.money import total
from martwright.sources.generators import date_spine
from martwright.sources.tables import read_table

GRAINS = ("hour", "day", "week", "month", "quarter", "year")


def dateadd_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each profile's trial end, reminder time, grace period end and first anniversary."""
    trial_end = dateadd("month", F.col("trial_months"), "created_at")
    return read_table(spark, data_dir, "customer_profiles").select(
        "profile_id",
        trial_end.alias("trial_end"),
        dateadd("hour", -36, trial_end).alias("reminder_at"),
        dateadd("day", 14, trial_end).alias("grace_end"),
        dateadd("year", 1, "created_at").alias("anniversary"),
    )


def datediff_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's ingestion lag as calendar boundaries crossed, for ten date parts."""
    time_columns = ("created_at", "received_at")
    lags = (datediff(*time_columns, part).alias(f"lag_{part}s") for part in DATE_PARTS)
    return read_table(spark, data_dir, "web_events").select("event_id", *lags)


def date_trunc_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per calendar period at six grains, all rolled up from one hourly aggregate."""
    events = read_table(spark, data_dir, "web_events")
    hourly_counts = events.groupBy(
        date_trunc("hour", "created_at").alias("hour")
    ).count()
    null_date = F.lit(None).cast("date")
    periods = (
        F.struct(
            F.lit(grain).alias("grain"),
            date_trunc(grain, "hour").alias("period_start"),
            (last_day("hour", grain) if grain in MONTHS_PER_UNIT else null_date).alias(
                "last_day"
            ),
        )
        for grain in GRAINS
    )
    return (
        hourly_counts.select(F.inline(F.array(*periods)), "count")
        .groupBy("grain", "period_start", "last_day")
        .agg(F.sum("count").alias("n_events"))
    )


def date_spine_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts and revenue from the first order to the last, zero-filling gaps."""
    orders, payments = read_orders_and_payments(spark, data_dir)
    dated_orders = orders.where(F.col("order_date").isNotNull())
    daily_totals = (
        add_order_totals(dated_orders, payments)
        .groupBy(F.col("order_date").alias("date_day"))
        .agg(F.count("*").alias("n_orders"), total("cents").alias("revenue"))
    )
    date_range = dated_orders.agg(
        F.min("order_date").cast("string"),
        F.date_add(F.max("order_date"), 1).cast("string"),
    )
    start, end = date_range.first()
    if start is None:
        return daily_totals
    all_days = date_spine(spark, "day", start, end).join(
        daily_totals, "date_day", "left"
    )
    return all_days.withColumns(
        {name: F.zeroifnull(name) for name in ("n_orders", "revenue")}
    )


def active_subscriptions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active subscriptions and subscribers per day from July 2022 to June 2024."""
    return count_active_per_day(
        read_table(spark, data_dir, "subscription_periods"),
        {"n_subscriptions": "subscription_id", "n_customers": "customer_id"},
        valid_from="valid_from",
        valid_to="valid_to",
        start=date(2022, 7, 1),
        end=date(2024, 7, 1),
    )
