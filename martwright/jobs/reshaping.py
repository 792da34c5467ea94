"""Jobs that apply projections, pivots and set operations to the shop's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions import any_value, bool_or, pivot, slugify
from martwright.operators import reshape, sets
from martwright.operators.managed import Identity, ManagedColumn, drop_managed_columns
from martwright.operators.projection import empty_to_null, star
from martwright.plans.marts import ORDER_STATUSES
from martwright.sinks.warehouse import Warehouse
from martwright.sources.tables import read_table
from martwright.storage import pinned

PROFILE_MANAGED_COLUMNS = (
    ManagedColumn("profile_id", "bigint", identity=Identity()),
    ManagedColumn("_deleted", "boolean", default="false"),
)
PERSONAL_COLUMNS = (
    "First_Name",
    "LAST_NAME",
    "Email",
    "IP_ADDRESS",
    "lat",
    "lon",
    "fax",
    "phone",
)
TOP_URLS = 100


def star_business_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop managed and PII columns from the profiles and prefix the rest with ``src_``."""
    profiles = read_table(spark, data_dir, "customer_profiles")
    business_df = drop_managed_columns(profiles, PROFILE_MANAGED_COLUMNS)
    return business_df.select(
        star(business_df, exclude=PERSONAL_COLUMNS, prefix="src_")
    )


def nullcheck_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings in the profiles with null."""
    return empty_to_null(read_table(spark, data_dir, "customer_profiles"))


def pivot_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per user, pivoted on the shop's order statuses."""
    orders = read_table(spark, data_dir, "raw_orders")
    return orders.groupBy("user_id").agg(
        *pivot("status", ORDER_STATUSES, suffix="_orders")
    )


def pivot_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily event counts pivoted on the observed event labels and return them unpivoted."""
    events = read_table(spark, data_dir, "web_events")
    daily_counts = events.groupBy(
        F.col("received_at").cast("date").alias("event_date"), "event"
    ).count()
    warehouse = Warehouse.scratch(spark)
    table = "curated.daily_events"
    with pinned(daily_counts.withColumn("label", slugify("event"))) as labeled_counts:
        pivoted = reshape.dynamic_pivot(
            labeled_counts,
            "event_date",
            "label",
            then_value=F.col("count"),
            prefix="n_",
        )
        warehouse.replace_table(table, pivoted)
    return reshape.unpivot(
        warehouse.read(table),
        keep=["event_date"],
        cast_to="bigint",
        field_name="column_name",
        value_name="n_events",
    )


def unpivot_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot five profile attributes into rows of attribute name and string value."""
    id_columns = ["profile_id", "customer_id"]
    attributes = ["segment", "city", "trial_months", "is_active", "_deleted"]
    profiles = read_table(spark, data_dir, "customer_profiles")
    return reshape.unpivot(profiles.select(*id_columns, *attributes), keep=id_columns)


def group_order_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, an any-returned flag and an arbitrary status per user and year."""
    orders = read_table(spark, data_dir, "raw_orders").select(
        "user_id", F.year("order_date").alias("order_year"), "status"
    )
    return reshape.group_by_leading(orders, 2).agg(
        F.count("*").alias("n_orders"),
        bool_or(F.col("status") == "returned").alias("any_returned"),
        any_value("status").alias("some_status"),
    )


def most_visited_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent URLs with their ranks and exact counts."""
    events = read_table(spark, data_dir, "web_events")
    top_urls = reshape.count_column_values(events, "url", max_records=TOP_URLS)
    rank_window = Window.orderBy(F.desc("n_rows"), F.asc_nulls_last("value"))
    return top_urls.select(F.row_number().over(rank_window).alias("value_rank"), "*")


def orders_with_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union orders and their change log by column name, tagging each row with its source table."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("raw_orders", "order_changes")
    }
    return sets.union_relations(
        tables, exclude=["batch_no"], column_override={"order_date": "timestamp"}
    )


def unstored_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct order versions that are in the change log but not in the orders table."""
    orders = read_table(spark, data_dir, "raw_orders")
    versions = read_table(spark, data_dir, "order_changes").select(orders.columns)
    return sets.except_distinct(versions, orders)


def days_with_orders_and_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct (user, date) pairs present in both orders and web events."""
    order_days = read_table(spark, data_dir, "raw_orders").select(
        "user_id", F.col("order_date").alias("activity_date")
    )
    visit_days = read_table(spark, data_dir, "web_events").select(
        "user_id", F.col("created_at").cast("date")
    )
    return sets.intersect_distinct(order_days, visit_days)
