"""Tests that block-partitioned windows match a single sorted pass and balance their partitions."""

from itertools import groupby

import pytest
from hypothesis import HealthCheck, example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martwright.operators.ordering import (
    cluster,
    add_next_row,
    add_row_number,
    add_previous_value,
    add_running_total,
)
from martwright.session import MIN_TASK_ROWS_SETTING
from tests.support import assert_rows, at, settings

SCHEMA = "team string, moment timestamp_ntz, id int, points int"
TIMESTAMPS = [None, at("2024-03-10 02:30:00.000001"), at("2024-03-10 02:30:00.000002")]
ROWS = st.lists(
    st.tuples(
        st.sampled_from([None, "", "hot", "hot", "hot", 'q"é']),
        st.sampled_from(TIMESTAMPS),
        st.integers(-50, 50),
        st.none() | st.integers(-5, 5),
    ),
    min_size=12,
    max_size=40,
    unique_by=lambda row: row[2],
)


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    """Lower the target block size so tests use multiple blocks regardless of core count."""
    monkeypatch.setattr("martwright.operators.ordering.TARGET_BLOCK_ROWS", 1_000)


def nulls_last(values):
    return [(value is None, value) for value in values]


def get_max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@hypothesis_settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(ROWS)
@example([("hot", None, row_id, 1 if row_id == 0 else None) for row_id in range(20)])
def test_block_windows_match_single_sorted_pass(table, splitting, rows):
    df = table(SCHEMA, *rows)
    order_by = ["moment", "id"]
    totals, previous_values, next_ids = [], [], []
    for _, team_rows in groupby(sorted(rows, key=nulls_last), key=lambda row: row[0]):
        team_rows = list(team_rows)
        for index, row in enumerate(team_rows):
            prior_points = [
                other[3] for other in team_rows[:index] if other[3] is not None
            ]
            totals.append((*row, sum(prior_points) + (row[3] or 0)))
            previous_values.append((*row, prior_points[-1] if prior_points else None))
            next_ids.append(
                (row[2], team_rows[index + 1][2] if row != team_rows[-1] else None)
            )
    assert_rows(add_running_total(df, "total", "points", order_by, "team"), *totals)
    assert_rows(
        add_previous_value(df, "before", "points", order_by, "team"), *previous_values
    )
    assert_rows(
        add_next_row(df, "after", "id", order_by, "team").select("id", "after.id"),
        *next_ids,
    )

    sorted_rows = sorted(rows, key=lambda row: nulls_last(row[1:3]))
    numbered = [(*row, row_number) for row_number, row in enumerate(sorted_rows, 5)]
    assert_rows(add_row_number(df, "n", order_by, start=5), *numbered)


@pytest.mark.parametrize("hot_key", ["NULL", "500"])
def test_row_number_distributes_duplicate_rows_across_partitions(spark, hot_key):
    df = spark.range(0, 9_000, 1, 6).selectExpr(
        f"if(id % 10 > 0, {hot_key}, id) AS key"
    )
    with settings(spark, {MIN_TASK_ROWS_SETTING: 100}):
        numbered = add_row_number(df, "n", "key")
    sorted_rows = sorted(numbered.collect(), key=lambda row: row.n)
    assert [row.n for row in sorted_rows] == list(range(1, 9_001))
    assert sorted_rows == sorted(sorted_rows, key=lambda row: nulls_last([row.key]))
    assert get_max_partition_fraction(numbered) < 0.25


def test_row_number_raises_if_input_grows_between_evaluations(spark, splitting):
    unstable_df = spark.range(5_000).where("id < 3000 OR current_timezone() = 'UTC'")
    numbered = add_row_number(unstable_df, "n", "id")
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        with pytest.raises(PySparkException, match="pin them"):
            numbered.collect()


def test_row_number_handles_hundreds_of_blocks(spark, monkeypatch, splitting):
    monkeypatch.setattr("martwright.operators.ordering.TARGET_BLOCK_ROWS", 10)
    df = spark.range(0, 3_000, 1, 2).selectExpr(
        "id DIV 7 AS high", "id % 7 AS low", "id"
    )
    assert (
        add_row_number(df, "n", ["high", "low"], start=0).where("n = id").count()
        == 3_000
    )


@pytest.mark.parametrize("similar", [False, True])
def test_cluster_splits_hot_key_and_keeps_global_sort_order(spark, splitting, similar):
    df = spark.range(0, 9_000, 1, 9).selectExpr("if(id % 10 > 0, 500, id) AS key")
    clustered = cluster(df, "key", like=df.where("key < 8000") if similar else None)
    keys = [row.key for row in clustered.collect()]
    assert keys == sorted(keys) and len(keys) == 9_000
    assert get_max_partition_fraction(clustered) < 0.4


def test_row_number_breaks_ties_within_hot_key(spark, splitting):
    df = spark.range(60).selectExpr("0 AS key", "id * 7 % 60 AS tie")
    numbered = add_row_number(df, "number", "key", start=0, tie_break="tie")
    assert numbered.where("number = tie").count() == 60
