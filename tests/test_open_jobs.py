"""Tests for jobs with no SQL equivalent, validated against exact or brute-force results."""

import random
from collections import defaultdict
from datetime import UTC, date, datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from martwright.jobs import customers, loads, marts, revenue, traffic
from martwright.jobs._inputs import read_orders_and_payments, read_staged_customers
from martwright.operators.components import group_linked_records
from martwright.operators.sketches import find_frequent_values, profile_columns
from martwright.plans.marts import customers_model
from martwright.plans.returns import score_returns
from martwright.plans.segments import segment_customers
from tests.support import assert_rows, run_sql, arrow_to_tuples

CUTOFF, AS_OF = date(2024, 3, 1), date(2024, 7, 1)


def find_groups_brute_force(rows):
    """Find connected components by merging groups that share a value in the same column."""
    groups = []
    for row_id, *values in rows:
        ids, match_keys = {row_id}, {pair for pair in enumerate(values) if pair[1]}
        for other in [group for group in groups if group[1] & match_keys]:
            groups.remove(other)
            ids, match_keys = ids | other[0], match_keys | other[1]
        groups.append((ids, match_keys))
    return [(row_id, min(ids), len(ids)) for ids, _ in groups for row_id in ids]


def test_duplicate_groups_match_brute_force(spark, data_dir):
    sql = "SELECT profile_id, lower(trim(email)), lower(trim(ip_address)) FROM customer_profiles"
    expected = find_groups_brute_force(arrow_to_tuples(run_sql(data_dir, sql)))
    assert_rows(customers.duplicate_customer_groups(spark, data_dir), *expected)


def test_finds_chain_and_star_components_across_partitions(table, splitting):
    ids = random.Random(1).sample(range(-100, 100), 70)
    chain_rows = [(ids[n], f"a{n // 2}", f"b{(n + 1) // 2}") for n in range(40)]
    star_rows = [(row_id, "shared", None) for row_id in ids[40:68]]
    rows = [*chain_rows, *star_rows, (ids[68], None, "shared"), (ids[69], None, None)]
    profiles = table("id long, a string, b string", *rows)
    components = group_linked_records(profiles, "id", [F.col("a"), F.col("b")])
    assert_rows(components, *find_groups_brute_force(rows))


def test_column_profile_is_close_to_exact_counts(spark, data_dir):
    profile = traffic.approx_column_profile(spark, data_dir).collect()
    assert len(profile) == 10
    for name, n_rows, n_nulls, estimate in profile:
        sql = f"SELECT count(*), count({name}), count(DISTINCT {name}) FROM web_events"
        [(row_count, non_null_count, distinct_count)] = arrow_to_tuples(
            run_sql(data_dir, sql)
        )
        assert (n_rows, n_nulls) == (row_count, row_count - non_null_count)
        assert estimate == pytest.approx(distinct_count, rel=0.02)


def test_distinct_estimate_ignores_duplicates_and_partitioning(spark):
    df = spark.range(300_000)
    estimate = profile_columns(df).first().approx_distinct
    assert estimate == pytest.approx(300_000, rel=0.02)
    assert (
        profile_columns(df.union(df).repartition(3)).first().approx_distinct == estimate
    )


def test_finds_all_frequent_urls(spark, data_dir):
    sql = "SELECT url, count(*) FROM web_events WHERE url IS NOT NULL GROUP BY url"
    exact = dict(arrow_to_tuples(run_sql(data_dir, sql)))
    total = sum(exact.values())
    result = traffic.approx_frequent_values(spark, data_dir).collect()
    assert {url for url, count in exact.items() if count >= 0.002 * total} <= {
        r.url for r in result
    }
    for url, estimate, total_rows in result:
        assert total_rows == total and exact[url] >= 0.001 * total
        assert abs(estimate - exact[url]) <= 0.001 * total


def test_finds_frequent_value_when_sketch_capacity_is_exceeded(spark):
    df = spark.range(200_000).selectExpr(
        "if(id % 100 = 0, 'often', string(id)) AS value"
    )
    [row] = find_frequent_values(df, "value", min_share=0.01).collect()
    assert (row.value, row.total_rows) == ("often", 200_000)
    assert row.approx_rows == pytest.approx(2_000, abs=250)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = """
        SELECT date_trunc('month', order_date)::DATE, sum(amount) * 0.01 AS dollars
        FROM raw_orders o JOIN raw_payments p ON p.order_id = o.id
        GROUP BY o.id, order_date HAVING dollars IS NOT NULL ORDER BY dollars
    """
    by_month = defaultdict(list)
    for month, value in arrow_to_tuples(run_sql(data_dir, sql)):
        by_month[month].append(value)
    result = revenue.approx_order_value_quantiles(spark, data_dir).collect()
    assert {row.order_month: row.n_orders for row in result} == {
        month: len(values) for month, values in by_month.items()
    }
    for month, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, value in enumerate(by_month[month], 1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_return_model_scores_every_settled_holdout_order(spark, data_dir):
    scores = revenue.return_risk_model(spark, data_dir)
    sql = """
        SELECT id, (status <> 'completed')::INTEGER FROM raw_orders
        WHERE order_date >= '2024-03-01' AND status IN ('completed', 'returned', 'return_pending')
    """
    valid_scores = scores.where("score BETWEEN 0 AND 1")
    assert_rows(valid_scores.drop("score"), *arrow_to_tuples(run_sql(data_dir, sql)))


def test_return_model_meets_holdout_auc_without_label_leakage(spark, medium_data):
    orders, payments = read_orders_and_payments(spark, medium_data)
    result = score_returns(orders, payments, CUTOFF)
    scored = result.scores.toPandas()
    pos_scores, neg_scores = (
        scored.score[scored.label == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert auc > 0.65
    assert result.area_under_roc == pytest.approx(auc, abs=0.002)

    relabelled = F.when(F.col("order_date") >= CUTOFF, "completed").otherwise(
        F.col("status")
    )
    rerun = score_returns(
        orders.withColumn("status", relabelled).repartition(5), payments, CUTOFF
    )
    rerun_scores = dict(rerun.scores.select("order_id", "score").collect())
    assert dict(zip(scored.order_id, scored.score)).items() <= rerun_scores.items()


def test_customer_segment_rfm_metrics_match_sql(spark, data_dir):
    sql = """
        SELECT c.id, greatest(DATE '2024-07-01' - max(order_date), 0), count(DISTINCT o.id),
            coalesce(sum(amount), 0) * 0.01
        FROM raw_customers c JOIN raw_orders o ON o.user_id = c.id
        LEFT JOIN raw_payments p ON p.order_id = o.id
        GROUP BY c.id HAVING max(order_date) IS NOT NULL
    """
    segmented = customers.customer_segments(spark, data_dir).where(
        "segment BETWEEN 0 AND 4"
    )
    assert_rows(segmented.drop("segment"), *arrow_to_tuples(run_sql(data_dir, sql)))


def test_segments_have_low_inertia_and_are_independent_of_row_order(spark, medium_data):
    mart = customers_model(
        read_staged_customers(spark, medium_data),
        *read_orders_and_payments(spark, medium_data),
    )
    rows = segment_customers(mart, AS_OF).collect()
    log_rfm = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(0))
    points = (log_rfm - log_rfm.mean(0)) / log_rfm.std(0)
    labels = np.array([row.segment for row in rows])
    centroids = pd.DataFrame(points).groupby(labels).mean().to_numpy()
    assert len(centroids) == 5
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
    ).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()
    assert_rows(segment_customers(mart.repartition(7), AS_OF), *rows)


@pytest.mark.parametrize("values", [[5], [5, 5, 6], [1, 2, 3, 4, 10**9] + [1] * 200])
def test_segment_count_matches_distinct_feature_vector_count(table, values):
    mart = table(
        "customer_id long, most_recent_order date, number_of_orders long, "
        "customer_lifetime_value decimal(28,2)",
        *(
            (row_id, AS_OF, 1, Decimal(10_000 + value))
            for row_id, value in enumerate(values)
        ),
    )
    segments = {row.segment for row in segment_customers(mart, AS_OF).collect()}
    assert len(segments) == len(set(values))


def test_table_copy_populates_managed_columns(spark, data_dir):
    before = datetime.now(UTC).replace(tzinfo=None)
    copied = loads.table_like_add_columns(spark, data_dir)
    after = datetime.now(UTC).replace(tzinfo=None)
    sql = """
        SELECT *, 990 + 10 * row_number() OVER (ORDER BY last_name NULLS LAST, id), 'app', NULL
        FROM raw_customers
    """
    assert_rows(copied.drop("loaded_at"), *arrow_to_tuples(run_sql(data_dir, sql)))
    load_times = {row.loaded_at for row in copied.collect()}
    assert len(load_times) <= 1 and all(before <= time <= after for time in load_times)


def test_audited_run_reports_each_model(spark, data_dir):
    steps = {
        row.step_id: row for row in marts.shop_run_audited(spark, data_dir).collect()
    }
    sql = """
        SELECT sum(amount) * 0.01, sum(amount) FILTER (o.id IS NOT NULL) * 0.01,
            sum(amount) FILTER (c.id IS NOT NULL) * 0.01, count(*),
            (SELECT count(*) FROM raw_customers), (SELECT count(*) FROM raw_orders)
        FROM raw_payments p LEFT JOIN raw_orders o ON o.id = p.order_id
        LEFT JOIN raw_customers c ON c.id = o.user_id
    """
    [
        (payment_total, order_total, customer_total, n_payments, n_customers, n_orders)
    ] = arrow_to_tuples(run_sql(data_dir, sql))
    assert {name: (row.row_count, row.total_amount) for name, row in steps.items()} == {
        "stg_customers": (n_customers, None),
        "stg_orders": (n_orders, None),
        "stg_payments": (n_payments, payment_total),
        "customers": (n_customers, customer_total),
        "orders": (n_orders, order_total),
    }
    for row in steps.values():
        assert (row.run_id, row.version_id, row.status, row.run_status) == (
            1,
            1,
            *["success"] * 2,
        )
        assert row.step_start <= row.step_end
    assert steps["stg_payments"].step_end <= steps["customers"].step_start
