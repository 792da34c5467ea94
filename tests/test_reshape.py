"""Tests for projections, reshaping, set operations and generators."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from martwright.operators import reshape, sets
from martwright.operators.projection import cast_columns, empty_to_null, star
from martwright.operators.schema import LossyTypeChange
from martwright.sources.generators import date_spine, generate_series
from tests.support import assert_rows, at, settings


def test_star_excludes_renames_qualifies_and_groups(table):
    df = table("id int, `a.b` int, Secret int", (1, 2, 3), (1, 2, 4))
    joined = df.alias("l").join(df.alias("r"), "Secret")
    columns = star(
        df, ["SECRET", "absent"], relation_alias="r", prefix="p_", suffix="_s"
    )
    assert joined.select(columns).columns == ["p_id_s", "p_a.b_s"]
    assert_rows(df.groupBy(star(df, ["secret"])).count(), (1, 2, 2))


def test_empty_to_null_converts_only_empty_strings(table):
    df = table("text string, number int", ("", 0), (" ", 1), ("NULL", None))
    assert_rows(empty_to_null(df), (None, 0), (" ", 1), ("NULL", None))


def test_cast_columns_uses_standard_types(table):
    types = {"a": "float", "b": "numeric", "c": "timestamp"}
    result = cast_columns(
        table("a string, b string, c string", ("0.5", "x", "2024-01-02")), types
    )
    assert [dtype for _, dtype in result.dtypes] == [
        "double",
        "decimal(28,6)",
        "timestamp_ntz",
    ]
    assert_rows(result, (0.5, None, at("2024-01-02")))


def test_list_column_values_ranks_by_count_or_custom_aggregate(table):
    df = table("v string, w int", ("b", 1), ("b", 1), (None, 5), ("c", 9), ("a", 0))
    assert reshape.list_column_values(df, "v") == ["b", "a", "c", None]
    assert reshape.list_column_values(df, "v", rank_by=F.max("w"), max_records=2) == [
        "c",
        None,
    ]
    assert reshape.list_column_values(df.limit(0), "v", default=["x"]) == ["x"]
    assert reshape.list_column_values(None, "v") == []


def test_list_column_values_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError):
        reshape.list_column_values(spark.range(reshape.MAX_LISTED_VALUES + 1), "id")


def test_pivot_unpivot_round_trip(table):
    rows = [(1, "a.b", 2), (1, "`", 3), (2, "a.b", 4), (2, "`", 5)]
    long_df = table("id int, name string, n long", *rows)
    wide_df = reshape.dynamic_pivot(long_df, "id", "name", then_value=F.col("n"))
    assert wide_df.columns == ["id", "`", "a.b"]
    assert_rows(reshape.unpivot(wide_df, keep=["ID"], cast_to="bigint"), *rows)


def test_unpivot_handles_mixed_types_and_preserves_nulls(table):
    df = table("id int, flag boolean, day date, noise int", (1, True, None, 0))
    long_df = reshape.unpivot(df, keep=["id"], remove=["NOISE"])
    assert_rows(long_df, (1, "flag", "true"), (1, "day", None))


def test_union_uses_first_seen_column_names_and_types(table):
    tables = {
        "a": table("id int, lucky string", (1, "pi")),
        "b": table("colour string, LUCKY int, ID int", ("red", 7, 2)),
    }
    union = sets.union_relations(tables)
    assert union.columns == ["_source_relation", "id", "lucky", "colour"]
    assert_rows(union, ("a", 1, "pi", None), ("b", 2, "7", "red"))
    ids = sets.union_relations(tables, include=["Id"], column_override={"ID": "string"})
    assert_rows(ids, ("a", "1"), ("b", "2"))


@pytest.mark.parametrize("ansi", [True, False])
def test_union_widens_types_instead_of_truncating(spark, table, ansi):
    narrow = table("n int, x int", (1, 2))
    wide = table("n long, x double", (52_000_000_075, 2.75))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        union = sets.union_relations({"a": narrow, "b": wide})
        assert_rows(union, ("a", 1, 2.0), ("b", 52_000_000_075, 2.75))
        with pytest.raises(LossyTypeChange):
            sets.union_relations({"a": wide, "b": wide.toDF("x", "n")})


def test_date_spine_accepts_scalar_subquery_bounds(spark, table):
    days = table("day date", (date(2024, 3, 9),), (date(2024, 3, 11),))
    start, end = (days.agg(agg_fn("day")).scalar() for agg_fn in (F.min, F.max))
    assert_rows(
        date_spine(spark, "day", start, end), (date(2024, 3, 9),), (date(2024, 3, 10),)
    )
    assert date_spine(spark, "day", start, F.lit(None)).isEmpty()


@pytest.mark.parametrize(
    "choice", [{"include": ["id"], "exclude": ["x"]}, {"exclude": ["id"]}]
)
def test_union_rejects_conflicting_or_empty_column_selection(spark, choice):
    with pytest.raises(ValueError):
        sets.union_relations({"a": spark.range(1)}, **choice)


def test_set_operations_deduplicate_and_are_null_safe(table):
    left = table("a int", (1,), (1,), (2,), (2,), (None,))
    right = table("b long", (2,), (None,), (3,))
    assert_rows(sets.except_distinct(left, right), (1,))
    assert_rows(sets.intersect_distinct(left, right), (2,), (None,))


def test_generates_series_and_date_spines(spark):
    assert_rows(generate_series(spark, 3), (1,), (2,), (3,))
    months = date_spine(spark, "month", "2024-01-31", date(2024, 4, 30))
    assert months.columns == ["date_month"]
    assert_rows(
        months, (date(2024, 1, 31),), (date(2024, 2, 29),), (date(2024, 3, 31),)
    )
    hours = date_spine(spark, "hour", "2024-03-10 01:00", "2024-03-10 03:00")
    assert_rows(hours, (at("2024-03-10 01:00"),), (at("2024-03-10 02:00"),))


def test_generators_reject_empty_ranges(spark):
    with pytest.raises(ValueError):
        generate_series(spark, 0)
    with pytest.raises(ValueError):
        date_spine(spark, "month", "2024-01-01", "2024-01-31")
