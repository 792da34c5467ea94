"""Tests for query plans: predicate pushdown, column pruning, shuffles and partitioning."""

import re

import pytest
from pyspark.sql import functions as F

from martwright.checks import MutuallyExclusiveRanges, SequentialValues
from martwright.jobs import all_jobs
from martwright.jobs._inputs import read_orders_and_payments, read_staged_customers
from martwright.operators.merge import merge
from martwright.operators.ordering import add_row_number
from martwright.plans.marts import customers_model, orders_model
from martwright.session import has_small_input
from martwright.storage import pin
from tests.support import get_query_plan, settings


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", get_query_plan(df), re.MULTILINE))


@pytest.fixture
def no_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.mark.parametrize(
    "name, expected",
    [
        ("datediff_delivery_lag", 0),
        ("unpivot_profiles", 0),
        ("orders_with_changes", 0),
        ("pivot_order_status", 1),
        ("unstored_order_versions", 1),
        ("check_cardinality_equality", 1),
        ("check_column_content", 1),
        ("safe_add_amounts", 2),
        ("width_bucket_histogram", 3),
        ("mart_reconciliation", 6),
    ],
)
def test_jobs_have_expected_shuffle_count(
    spark, small_data, no_broadcasts, name, expected
):
    assert count_shuffles(all_jobs()[name](spark, small_data)) == expected


def test_mart_joins_reuse_aggregate_partitioning(spark, small_data, no_broadcasts):
    orders, payments = read_orders_and_payments(spark, small_data)
    assert count_shuffles(orders_model(orders, payments)) == 2
    assert (
        count_shuffles(
            customers_model(read_staged_customers(spark, small_data), orders, payments)
        )
        == 4
    )


def test_selecting_only_mart_keys_eliminates_joins(spark, small_data):
    keys = orders_model(*read_orders_and_payments(spark, small_data)).select("order_id")
    assert "Join" not in get_query_plan(keys)


def test_check_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_query_plan(all_jobs()["check_not_null"](spark, small_data))
    assert (
        "EqualTo(event,purchase), IsNull(order_id)" in plan and "referrer" not in plan
    )


def test_merge_with_small_source_does_not_shuffle_target(spark):
    target = spark.range(10**10).withColumn("note", F.col("id").cast("string"))
    result = merge(target, pin(spark.range(3).withColumn("note", F.lit("new"))), "id")
    assert count_shuffles(result.kept) == 0
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(result.inserted)


@pytest.mark.parametrize(
    "check", [SequentialValues("id"), MutuallyExclusiveRanges("id", "id + 1")]
)
def test_long_sequence_check_uses_multiple_partitions(
    spark, monkeypatch, splitting, check
):
    monkeypatch.setattr("martwright.operators.ordering.TARGET_BLOCK_ROWS", 100)
    violations = check.violations(spark.range(1_000))
    assert violations.rdd.getNumPartitions() >= 10 and violations.isEmpty()


def test_small_file_with_many_rows_is_sorted_in_multiple_partitions(spark):
    df = pin(spark.range(0, 1_000_000, 1, 1).select((F.col("id") % 1_000).alias("id")))
    assert has_small_input(df)
    assert add_row_number(df, "number", "id").rdd.getNumPartitions() > 1
