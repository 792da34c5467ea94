"""Jobs for web traffic analysis and campaign revenue attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import haversine_distance, url_host, url_parameter, url_path
from martwright.jobs._inputs import read_orders_and_payments
from martwright.operators.reshape import get_latest_per_key
from martwright.operators.sketches import find_frequent_values, profile_columns
from martwright.operators.skew import lookup_join
from martwright.operators.temporal import as_of_join
from martwright.plans.marts import add_order_totals
from martwright.plans.money import sum_dollars_or_zero
from martwright.sources.tables import read_table

CAMPAIGN_PARAMETERS = ("utm_source", "utm_medium", "utm_campaign")
ATTRIBUTION_WINDOW = (7, "day")


def url_host_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct users per referrer host."""
    return _aggregate_traffic(spark, data_dir, url_host("referrer").alias("host"))


def url_path_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct users per URL path."""
    return _aggregate_traffic(spark, data_dir, url_path("url").alias("path"))


def url_parameter_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct users per combination of UTM source, medium and campaign."""
    utm_columns = (
        url_parameter("url", name).alias(name) for name in CAMPAIGN_PARAMETERS
    )
    return _aggregate_traffic(spark, data_dir, *utm_columns)


def distance_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's distance from home, using the user's latest non-deleted profile."""
    profiles = read_table(spark, data_dir, "customer_profiles")
    home_locations = profiles.where("NOT _deleted").selectExpr(
        "customer_id AS user_id", "profile_id", "lat AS home_lat", "lon AS home_lon"
    )
    events = read_table(spark, data_dir, "web_events").select(
        "event_id", "user_id", "lat", "lon"
    )
    coordinate_columns = ("lat", "lon", "home_lat", "home_lon")
    return lookup_join(
        events, get_latest_per_key(home_locations, "user_id", "profile_id"), "user_id"
    ).select(
        "event_id",
        "profile_id",
        haversine_distance(*coordinate_columns, unit="mi").alias("distance_mi"),
        haversine_distance(*coordinate_columns, unit="km").alias("distance_km"),
    )


def campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate online orders and revenue by campaign source using last-touch attribution.

    Each order is attributed to the buyer's last campaign source in the seven days up to the
    order's first purchase event. Unattributed orders are grouped under a null source.
    """
    events = read_table(spark, data_dir, "web_events")
    purchases = (
        events.where((F.col("event") == "purchase") & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            *(
                F.min_by(name, "event_id").alias(name)
                for name in ("user_id", "created_at")
            )
        )
    )
    source = url_parameter("url", "utm_source").alias("utm_source")
    touchpoints = events.select("user_id", "created_at", "event_id", source).dropna(
        subset="utm_source"
    )
    attributed = as_of_join(
        purchases,
        touchpoints,
        by="user_id",
        on="created_at",
        tie_break="event_id",
        within=ATTRIBUTION_WINDOW,
    )
    return (
        attributed.join(
            add_order_totals(*read_orders_and_payments(spark, data_dir)), "order_id"
        )
        .groupBy("utm_source")
        .agg(
            F.count("*").alias("n_orders"),
            sum_dollars_or_zero("cents").alias("revenue"),
        )
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null and approximate distinct counts per web event column to help choose keys."""
    return profile_columns(read_table(spark, data_dir, "web_events"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return URLs that account for at least 0.2% of traffic, with approximate counts."""
    return find_frequent_values(
        read_table(spark, data_dir, "web_events"), "url", min_share=0.002
    )


def _aggregate_traffic(
    spark: SparkSession, data_dir: str, *group_keys: Column
) -> DataFrame:
    events = read_table(spark, data_dir, "web_events")
    return events.groupBy(*group_keys).agg(
        F.count("*").alias("n_events"), F.count_distinct("user_id").alias("n_users")
    )
