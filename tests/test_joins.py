"""Tests for skewed lookup joins, as-of joins and daily active counts."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from martwright.operators.skew import lookup_join
from martwright.operators.temporal import as_of_join, count_active_per_day
from tests.support import assert_rows, at, get_query_plan


@pytest.fixture
def skewed(spark):
    key_expr = "CASE id % 5 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 7 END"
    return spark.range(0, 400, 1, 16).selectExpr(
        f"CAST({key_expr} AS INT) AS key", "'copy' AS note"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join_with_mixed_key_types(
    table, splitting, skewed, how
):
    lookup_df = table(
        "key long, name string", (7, "hot"), (10, "cold"), (None, "null"), (11, "idle")
    )
    joined_df = lookup_join(skewed, lookup_df, "key", how)
    assert "BroadcastHashJoin" in get_query_plan(joined_df)
    assert_rows(joined_df, *skewed.join(lookup_df, "key", how).collect())


@pytest.mark.parametrize("hot", ["key = 7", "key IS NULL"])
def test_hot_key_rows_stay_distributed_across_partitions(table, splitting, skewed, hot):
    joined_df = lookup_join(skewed, table("key int, name string", (7, "hot")), "key")
    partition_ids_df = (
        joined_df.withColumn("task", F.spark_partition_id()).where(hot).select("task")
    )
    assert partition_ids_df.distinct().count() == 16


def test_uniform_keys_use_plain_join(spark, splitting):
    assert "Union" not in get_query_plan(
        lookup_join(spark.range(100), spark.range(10), "id")
    )


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        lookup_join(spark.range(1), spark.range(1), "id", "full")


def test_as_of_join_returns_latest_match_within_tolerance(table, splitting):
    noon = at("2024-03-08 12:00")
    clicks_df = table(
        "user int, moment timestamp_ntz, click int",
        *((1, at("2024-03-01"), click_id) for click_id in range(10, 20)),
        *[
            (1, noon, 1),
            (1, noon, 2),
            (1, None, 3),
            (None, noon, 4),
            (2, at("2024-03-09"), 5),
        ],
    )
    expected = [
        (1, noon, 2),
        (1, at("2024-03-08"), 19),
        (1, at("2024-03-08 00:00:00.000001"), None),
        (1, None, None),
        (None, noon, None),
        (2, noon, None),
    ]
    purchases_df = table(
        "user int, moment timestamp_ntz", *(row[:2] for row in expected)
    )
    options = {"by": "user", "on": "moment", "tie_break": "click"}
    assert_rows(
        as_of_join(purchases_df, clicks_df, within=(7, "day"), **options), *expected
    )
    assert (
        as_of_join(purchases_df, clicks_df, **options).where("click = 19").count() == 2
    )


def test_active_counts_merge_overlaps_and_ignore_invalid_periods(table):
    def jan_date(day):
        return date(2024, 1, day)

    periods_df = table(
        "who string, since date, until date",
        *[
            ("a", jan_date(1), jan_date(4)),
            ("a", jan_date(3), jan_date(5)),
            ("a", jan_date(3), jan_date(5)),
        ],
        *[
            ("b", jan_date(4), None),
            ("c", jan_date(5), jan_date(3)),
            ("d", None, jan_date(9)),
            (None, jan_date(1), None),
        ],
    )
    counts_df = count_active_per_day(
        periods_df,
        {"n": "who"},
        valid_from="since",
        valid_to="until",
        start=jan_date(2),
        end=jan_date(6),
    )
    assert_rows(
        counts_df,
        (jan_date(2), 1),
        (jan_date(3), 1),
        (jan_date(4), 2),
        (jan_date(5), 1),
    )
