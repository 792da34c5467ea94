"""Tests for data quality checks on valid, invalid, all-null and empty tables."""

import pytest
from pyspark.sql import functions as F

from martwright import checks
from tests.support import assert_rows, at

SCHEMA = "a int, b int"
NULL_ROWS = [(None, None), (None, None)]

# (check, valid rows, invalid rows, expected failure counts for invalid/all-null/empty input)
CASES = [
    (checks.NotNull("a"), [(1, None)], [(None, 1), (1, 1)], (1, 2, 0)),
    (checks.NotNull("a", where="b > 0"), [(None, 0)], [(None, 1)], (1, 0, 0)),
    (checks.Unique("a"), [(1, 0), (2, 0)], [(1, 0), (1, 1), (1, 2)], (1, 0, 0)),
    (
        checks.UniqueCombination(["a", "b"]),
        [(1, 0), (1, 1)],
        [(1, 0), (1, 0)],
        (1, 1, 0),
    ),
    (checks.AcceptedValues("a", [1, 2]), [(1, 0)], [(3, 0), (3, 0), (4, 0)], (2, 0, 0)),
    (checks.NotAcceptedValues("a", [1, 2]), [(3, 0)], [(1, 0), (1, 0)], (1, 0, 0)),
    (checks.AcceptedRange("a", 0, 5), [(0, 0), (5, 0)], [(-1, 0), (6, 0)], (2, 0, 0)),
    (
        checks.AcceptedRange("a", min_value=0, inclusive=False),
        [(9, 0)],
        [(0, 0)],
        (1, 0, 0),
    ),
    (checks.ExpressionIsTrue("a + b = 1"), [(0, 1)], [(1, 1)], (1, 0, 0)),
    (checks.ExpressionIsTrue(">= b", column="a"), [(1, 1)], [(0, 1)], (1, 0, 0)),
    (checks.ColumnsEqual("a", "b"), [(1, 1), (1, None)], [(1, 2)], (1, 0, 0)),
    (checks.ColumnsEqual("a", "b", null_safe=True), [(1, 1)], [(1, None)], (1, 0, 0)),
    (checks.AtLeastOne("a"), [(1, 0), (None, 0)], [(None, 0)], (1, 1, 1)),
    (checks.NotConstant("a"), [(1, 0), (2, 0)], [(1, 0), (1, 0), (None, 0)], (1, 0, 0)),
    (checks.NotNullProportion("a", 0.5, 0.9), [(1, 0), (None, 0)], [(1, 0)], (1, 1, 0)),
    (
        checks.SequentialValues("a", 2),
        [(4, 0), (2, 0)],
        [(2, 0), (2, 0), (5, 0)],
        (2, 0, 0),
    ),
    (
        checks.MutuallyExclusiveRanges("a", "b"),
        [(0, 1), (1, 2)],
        [(0, 2), (1, 1)],
        (2, 2, 0),
    ),
    (
        checks.MutuallyExclusiveRanges(
            "a", "b", gaps="required", zero_length_allowed=True
        ),
        [(0, 0), (1, 2)],
        [(0, 1), (1, 2)],
        (1, 2, 0),
    ),
    (
        checks.MutuallyExclusiveRanges("a", "coalesce(b, 99)", gaps="not_allowed"),
        [(0, 1), (1, None)],
        [(0, 1), (2, None)],
        (1, 2, 0),
    ),
]


def failures(check, *dfs):
    return tuple(check.failures(df).first().failures for df in dfs)


@pytest.mark.parametrize(
    "check, good, bad, expected", CASES, ids=[case[0].name for case in CASES]
)
def test_failure_counts_standalone_and_in_suite(table, check, good, bad, expected):
    tables = {
        str(i): table(SCHEMA, *rows)
        for i, rows in enumerate([good, bad, NULL_ROWS, []])
    }
    assert failures(check, *tables.values()) == (0, *expected)
    report_df = checks.run_suite(tables, dict.fromkeys(tables, [check])).report
    assert [row.failures for row in sorted(report_df.collect())] == [0, *expected]


def test_not_empty_string_allows_whitespace_and_null(table):
    df = table("t string", ("",), (" ",), (None,))
    assert_rows(checks.NotEmptyString("t").violations(df), ("",))


def test_recency(table):
    def create_df(*timestamps):
        return table("t timestamp_ntz", *((ts and at(ts),) for ts in timestamps))

    check = checks.Recency("t", "day", 1, as_of="2024-03-11 02:30")
    fresh_df = create_df("2024-03-10 02:30")
    stale_df = create_df("2024-03-10 02:29", "2020-01-01")
    assert failures(check, fresh_df, stale_df, create_df(None), create_df()) == (
        0,
        1,
        0,
        0,
    )
    assert_rows(
        check.violations(stale_df), (at("2024-03-10 02:29"), at("2024-03-10 02:30"))
    )
    assert failures(
        checks.Recency("t", "hour", 1), stale_df, create_df("2999-01-01")
    ) == (1, 0)


def test_relationships_reports_every_orphan_row(table, splitting):
    parent_df = table(SCHEMA, (1, 1), (1, 1), (2, 0), (None, 1))
    check = checks.Relationships(
        "b", to=parent_df, field="a", to_where="b = 1", where="a > 0"
    )
    child_df = table(SCHEMA, (1, 1), (1, None), (0, 9), *[(1, 2)] * 9)
    assert_rows(check.violations(child_df), *[(1, 2)] * 9)
    assert failures(check, child_df, child_df.limit(0)) == (9, 0)


def test_row_count_checks(spark):
    dfs = [spark.range(size) for size in (0, 2, 3, 7)]
    assert failures(checks.EqualRowCount(spark.range(3)), *dfs) == (3, 1, 0, 4)
    assert failures(checks.FewerRowsThan(spark.range(3)), *dfs) == (0, 0, 1, 4)


def test_equality_compares_sets_by_column_name(table):
    df = table(SCHEMA, (1, None), (1, None), (2, 2), (2, 3), (2, 4))
    reference_df = table("b int, a int, extra int", (None, 1, 0), (5, 2, 0))
    assert failures(checks.Equality(reference_df), df) == (3 + 1 + 2,)
    assert failures(checks.Equality(reference_df, columns=["a"]), df) == (0,)


def test_cardinality_equality_counts_null_as_a_value(table):
    check = checks.CardinalityEquality(
        "v", to=table("w int", (1,), (None,), (3,)), field="w"
    )
    violations_df = check.violations(table("v int", (1,), (None,), (None,)))
    assert_rows(violations_df, (None, 2), (None, 1), (3, 1))


def test_sequence_checks_span_partition_boundaries(spark, splitting):
    df = spark.range(60).selectExpr(
        "CASE WHEN id > 29 THEN 29 WHEN id <> 7 THEN id END AS v"
    )
    assert_rows(checks.SequentialValues("v").violations(df), (8, 6), *[(29, 29)] * 30)
    no_gaps_check = checks.MutuallyExclusiveRanges(
        "v", "v + 1", "everyone", gaps="not_allowed"
    )
    violations_df = no_gaps_check.violations(
        df.withColumn("everyone", F.lit(None).cast("int"))
    )
    trailing_rows = [(29, 30, None), (None, None, None)]
    assert_rows(
        violations_df.drop("everyone"), (6, 7, 8), *[(29, 30, 29)] * 30, *trailing_rows
    )


def test_suite_continues_after_check_errors(table):
    tables = {"t": table(SCHEMA, (1, 0), (1, 0))}
    valid_checks = [checks.NotNull("a"), checks.Unique("a")]
    erroring_checks = [
        checks.NotNull("absent"),
        checks.ExpressionIsTrue("assert_true(b > 0) IS NULL"),
    ]
    result = checks.run_suite(tables, {"t": [*erroring_checks, *valid_checks]})
    assert not result.passed
    assert_rows(
        result.report.drop("table_name"),
        ("not_null", "absent", None, "error"),
        ("expression_is_true", None, None, "error"),
        ("not_null", "a", 0, "pass"),
        ("unique", "a", 1, "fail"),
    )
    assert checks.run_suite(tables, {"t": valid_checks[:1]}).passed
