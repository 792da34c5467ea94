"""Data quality checks on the shop's tables. Unless noted, an empty result means a check passed."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import checks
from martwright.functions import date_trunc, timestamp_literal
from martwright.jobs._inputs import read_orders_and_payments, read_staged_customers
from martwright.operators.sets import union_all, union_relations
from martwright.operators.skew import lookup_join
from martwright.plans.marts import METHOD_AMOUNT_COLUMNS, ORDER_STATUSES, orders_model
from martwright.sources.tables import read_table
from martwright.storage import pin, materialize_if_large

log = logging.getLogger(__name__)

IS_LIVE = "NOT _deleted"
IS_PURCHASE = "event = 'purchase'"
PLACEHOLDER_CITIES = ("unknown", "n/a", "test", "none")

LOAD_TIME_COLUMNS = {
    "web_events": "received_at",
    "order_changes": "changed_at",
    "customer_profiles": "created_at",
    "run_log_header": "run_start",
}
COMPARED_TABLES = (
    ("raw_customers", "customer_profiles"),
    ("raw_orders", "raw_payments"),
    ("payment_batches", "raw_payments"),
)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with more than one non-deleted profile."""
    check = checks.Unique("customer_id", where=IS_LIVE)
    return check.violations(read_table(spark, data_dir, "customer_profiles"))


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events with the same user, event type and timestamp."""
    check = checks.UniqueCombination(["user_id", "event", "created_at"])
    return check.violations(read_table(spark, data_dir, "web_events"))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchase events with a null ``order_id``."""
    check = checks.NotNull("order_id", where=IS_PURCHASE)
    events = read_table(spark, data_dir, "web_events")
    return check.violations(events).select("event_id", "user_id", "created_at")


def check_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profiles whose email is an empty string."""
    profiles = read_table(spark, data_dir, "customer_profiles")
    return (
        checks.NotEmptyString("email")
        .violations(profiles)
        .select("profile_id", "customer_id")
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid order statuses and their order counts."""
    check = checks.AcceptedValues("status", ORDER_STATUSES)
    return check.violations(read_table(spark, data_dir, "raw_orders"))


def check_not_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder values in the profiles' ``city`` column."""
    check = checks.NotAcceptedValues("city", PLACEHOLDER_CITIES)
    return check.violations(read_table(spark, data_dir, "customer_profiles"))


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose device timestamp is before 2024 or after ``received_at``."""
    earliest = timestamp_literal("2024-01-01")
    check = checks.AcceptedRange(
        "created_at", min_value=earliest, max_value=F.col("received_at")
    )
    events = read_table(spark, data_dir, "web_events")
    return check.violations(events).select("event_id", "created_at", "received_at")


def check_expression_is_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed orders whose amounts by payment method don't sum to the order total."""
    expression = f"{' + '.join(METHOD_AMOUNT_COLUMNS)} = amount"
    check = checks.ExpressionIsTrue(expression, where="status = 'completed'")
    orders = orders_model(*read_orders_and_payments(spark, data_dir))
    return check.violations(orders).select("order_id", *METHOD_AMOUNT_COLUMNS, "amount")


def check_columns_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profiles whose last name differs from the matching customer record."""
    profiles = read_table(spark, data_dir, "customer_profiles").selectExpr(
        "profile_id", "customer_id", "last_name AS actual"
    )
    customers = read_staged_customers(spark, data_dir).selectExpr(
        "customer_id", "last_name AS expected"
    )
    joined = lookup_join(profiles, customers, "customer_id", "inner")
    mismatches = checks.ColumnsEqual("actual", "expected").violations(joined)
    return mismatches.select(*profiles.columns, "expected")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that reference a nonexistent order."""
    orders, payments = read_orders_and_payments(spark, data_dir)
    check = checks.Relationships("order_id", to=orders, field="order_id")
    return check.violations(payments.select("payment_id", "order_id"))


def check_relationships_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases by users without a non-deleted profile.

    Returns one row per purchase, with the user's ``id`` and a null ``right_id``.
    """
    profiles = read_table(spark, data_dir, "customer_profiles")
    check = checks.Relationships(
        "user_id", to=profiles, field="customer_id", where=IS_PURCHASE, to_where=IS_LIVE
    )
    orphans = check.violations(read_table(spark, data_dir, "web_events"))
    return orphans.selectExpr("user_id AS id", "CAST(NULL AS BIGINT) AS right_id")


def check_column_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each profile column is all null, constant or less than 95% non-null."""
    profiles = read_table(spark, data_dir, "customer_profiles")
    column_results = []
    for name in profiles.columns:
        completeness_check = checks.NotNullProportion(name, at_least=0.95)
        column_results.append(
            F.struct(
                F.lit(name).alias("column_name"),
                *completeness_check.measures(),
                checks.AtLeastOne(name).fails().alias("fails_at_least_one"),
                checks.NotConstant(name).fails().alias("fails_not_constant"),
                completeness_check.fails().alias("fails_proportion"),
            )
        )
    return profiles.agg(F.array(*column_results).alias("verdicts")).select(
        F.inline("verdicts")
    )


def check_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables whose latest row is more than one day old as of 29 July 2024."""
    violations_by_table = {
        table: checks.Recency(column, "day", 1, as_of="2024-07-29").violations(
            read_table(spark, data_dir, table)
        )
        for table, column in LOAD_TIME_COLUMNS.items()
    }
    return union_relations(violations_by_table, source_column="table_name")


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row count comparisons for three pairs of tables, including pairs that pass."""
    return union_all(
        checks.row_counts(
            read_table(spark, data_dir, left), read_table(spark, data_dir, right)
        ).select(F.lit(left).alias("model"), F.lit(right).alias("compare_model"), "*")
        for left, right in COMPARED_TABLES
    )


def check_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids and names present in either customers or non-deleted profiles, but not both."""
    check = checks.Equality(
        read_table(spark, data_dir, "customer_profiles").where(IS_LIVE)
    )
    differences = pin(check.violations(read_staged_customers(spark, data_dir)))
    log.info(
        "the equality check has %d failures",
        check.count_failures(differences).first()[0],
    )
    return differences


def check_cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose order count differs from their purchase event count."""
    purchases = read_table(spark, data_dir, "web_events").where(IS_PURCHASE)
    check = checks.CardinalityEquality("user_id", to=purchases, field="user_id")
    return check.violations(read_table(spark, data_dir, "raw_orders"))


def check_sequential_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and duplicates in the payment id sequence."""
    return checks.SequentialValues("id").violations(
        read_table(spark, data_dir, "raw_payments")
    )


def check_sequential_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect collector outages, returning the first hour with events after each gap."""
    events = read_table(spark, data_dir, "web_events")
    hour = date_trunc("hour", "received_at").alias("received_hour")
    hours = materialize_if_large(events.select(hour).distinct())
    return checks.SequentialValues("received_hour", datepart="hour").violations(hours)


def check_mutually_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscription periods that are invalid or conflict with the next, per ``gaps`` rule."""
    check = checks.MutuallyExclusiveRanges(
        "valid_from",
        "coalesce(valid_to, DATE'2099-01-01')",
        partition_by="subscription_id",
    )
    ranges = check.neighbours(read_table(spark, data_dir, "subscription_periods"))
    violated_rules = (
        F.when(replace(check, gaps=rule).broken(), rule) for rule in checks.GAP_RULES
    )
    results = ranges.select(F.explode(F.array(*violated_rules)).alias("gaps"), "*")
    return results.dropna(subset="gaps").drop("is_last")


def check_exclusive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find load runs that have no end time, end before they start, or overlap the next run."""
    check = checks.MutuallyExclusiveRanges(
        "run_start", "run_end", zero_length_allowed=True, tie_break="run_id"
    )
    return check.violations(read_table(spark, data_dir, "run_log_header")).selectExpr(
        "run_id",
        "lower_bound AS run_start",
        "upper_bound AS run_end",
        "next_lower_bound AS next_run_start",
    )


def source_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate sources not covered by the mart checks, reporting both passes and failures."""
    customers = read_table(spark, data_dir, "raw_customers")
    customer_fk_check = checks.Relationships("customer_id", to=customers, field="id")
    checks_by_table = {
        "web_events": [
            checks.Unique("event_id"),
            checks.NotNullProportion("created_at", at_least=0.99),
            checks.AcceptedRange("lat", -90, 90),
            checks.AcceptedRange("lon", -180, 180),
        ],
        "customer_profiles": [
            customer_fk_check,
            checks.NotEmptyString("email"),
            checks.ExpressionIsTrue(">= 0", column="trial_months"),
            checks.NotConstant("segment"),
        ],
        "subscription_periods": [
            customer_fk_check,
            checks.NotNull("valid_from"),
            checks.UniqueCombination(["subscription_id", "valid_from"]),
        ],
    }
    tables = {name: read_table(spark, data_dir, name) for name in checks_by_table}
    return checks.run_suite(tables, checks_by_table).report
