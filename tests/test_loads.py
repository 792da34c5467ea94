"""Tests for incremental loads using merge, overwrite and append strategies."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from itertools import chain

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.operators.managed import Identity, ManagedColumn, drop_managed_columns
from martwright.operators.merge import (
    MergeOptions,
    delete_insert,
    insert_overwrite,
    profile_keys,
    merge,
)
from martwright.operators.schema import LossyTypeChange
from martwright.plans.changes import iter_batches
from martwright.session import MIN_TASK_ROWS_SETTING
from martwright.sinks.loads import (
    AmbiguousMerge,
    TableSpec,
    load_incremental,
    overwrite_where,
    write_temporary_table,
)
from tests import support
from tests.support import assert_rows, at

NAME = "shop.things"
SCHEMA = "k int, a string, b string"
ROW_ID = ManagedColumn("id", "bigint", identity=Identity())
KEYED_SPEC = TableSpec(unique_key="k", managed=[ROW_ID])

ROW_VALUES = st.tuples(*[st.sampled_from([None, "x", "y"])] * 2)
KEYED_ROWS = st.dictionaries(st.integers(0, 12), ROW_VALUES, min_size=6)


@pytest.fixture
def load(warehouse, table):
    def load_batch(spec, *rows, schema=SCHEMA, **options):
        load_incremental(warehouse, NAME, table(schema, *rows), spec, **options)
        return warehouse.read(NAME)

    return load_batch


def assert_clustered(df):
    """Assert that each file is sorted by key and that file key ranges do not overlap."""
    indexed_key = F.struct("_metadata.row_index", "k")
    files = df.groupBy("_metadata.file_path").agg(
        F.sort_array(F.collect_list(indexed_key))["k"]
    )
    keys = list(chain.from_iterable(sorted(keys for _, keys in files.collect())))
    assert keys == sorted(keys)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(KEYED_ROWS, KEYED_ROWS, st.booleans())
def test_merge_matches_row_by_row_upsert_and_is_idempotent(
    table, existing, incoming, null_safe
):
    expected = dict(existing)
    for key, new_values in incoming.items():
        pairs = zip(existing.get(key, ()), new_values)
        if key not in existing or any(
            a != b and (null_safe or (a and b)) for a, b in pairs
        ):
            expected[key] = new_values
    target, source, expected_rows = (
        [(key, *values) for key, values in rows.items()]
        for rows in (existing, incoming, expected)
    )
    source = table(SCHEMA, *source)
    options = MergeOptions(null_safe=null_safe)
    merged = merge(table(SCHEMA, *target), source, "k", options).rows()
    assert_rows(merged, *expected_rows)
    assert_rows(merge(merged, source, "k", options).rows(), *expected_rows)


def test_merge_and_delete_insert_keep_all_rows_without_key(table):
    df = table(SCHEMA, (1, "x", None))
    merged = merge(df, df, (), MergeOptions(action_column="action")).rows()
    assert_rows(merged, (1, "x", None, "unchanged"), (1, "x", None, "inserted"))
    assert_rows(delete_insert(df, df, ()).rows(), *[(1, "x", None)] * 2)


def test_merge_preserves_ids_and_reinserts_null_keys(load):
    load(KEYED_SPEC, (5, "x", "x"), (3, "x", None), (None, "n", "n"))
    merged = load(
        KEYED_SPEC,
        (5, "y", None),
        (3, "x", "missed"),
        (4, "new", None),
        (None, "n", "n"),
    )
    assert_rows(
        merged,
        *[(3, "x", None, 1), (5, "y", None, 2), (None, "n", "n", 3)],
        *[(4, "new", None, 4), (None, "n", "n", 5)],
    )
    assert drop_managed_columns(merged, KEYED_SPEC.managed).columns == ["k", "a", "b"]
    assert_rows(load(KEYED_SPEC, (9, "z", "z"), full_refresh=True), (9, "z", "z", 1))


def test_large_loads_assign_ids_and_cluster_across_partitions(load, splitting):
    spec = replace(KEYED_SPEC, cluster_by="k")
    load(spec, *((k, "old", None) for k in range(0, 40, 2)))
    merged = load(spec, *((k, "new", None) for k in range(40)))
    assert_rows(
        merged, *((k, "new", None, k // 2 + 1 + 20 * (k % 2)) for k in range(40))
    )
    assert len(merged.inputFiles()) > 1
    assert_clustered(merged)


@pytest.mark.parametrize("key", ["k", ()])
@pytest.mark.parametrize("task_rows", [3, 200_000])
def test_new_keys_are_appended_only_if_table_stays_clustered(
    spark, load, key, task_rows
):
    spec = TableSpec(unique_key=key, cluster_by="k")
    with support.settings(spark, {MIN_TASK_ROWS_SETTING: task_rows}):
        files = set(load(spec, *((k, "x", None) for k in range(0, 40, 2))).inputFiles())
        assert files < set(load(spec, (50, "x", None), (41, "x", None)).inputFiles())
        result = load(spec, (1, "x", None), (45, "x", None))
    assert result.count() == 24
    assert_clustered(result)


def test_small_update_preserves_file_key_ranges(spark, warehouse, load):
    def get_key_ranges(df):
        files = df.groupBy("_metadata.file_path").agg(F.min("k"), F.max("k"))
        return {(min_key, max_key) for _, min_key, max_key in files.collect()}

    spec = replace(KEYED_SPEC, cluster_by="k")
    with support.settings(spark, {MIN_TASK_ROWS_SETTING: 5}):
        initial_ranges = get_key_ranges(
            load(spec, *((k, "old", None) for k in range(20)))
        )
    with support.settings(spark, {"spark.sql.files.minPartitionNum": 1}):
        merged = load(spec, (3, "new", None), (4, "old", None), (20, "new", None))
    assert len(initial_ranges) > 1 and get_key_ranges(merged) == initial_ranges | {
        (20, 20)
    }
    expected = [(k, "new" if k in (3, 20) else "old", None, k + 1) for k in range(21)]
    assert_rows(merged, *expected)
    assert_clustered(merged)
    reopened = warehouse.open(spark, warehouse.root.path, f"{warehouse.prefix}next_")
    assert_rows(reopened.read(NAME), *expected)


def test_noop_merge_skips_write(warehouse, load):
    load(KEYED_SPEC, (1, "x", "x"), (2, "y", None))
    initial_usage = warehouse.usage(NAME)
    load(KEYED_SPEC, (1, "x", "x"), (2, "y", "unseen"))
    assert warehouse.usage(NAME) == initial_usage


def test_merge_updates_only_rows_matching_update_condition(load):
    spec = TableSpec(
        unique_key="k", merge=MergeOptions(update_when="source.a > target.a")
    )
    load(spec, (1, "m", None), (2, "m", None))
    assert_rows(load(spec, (1, "a", "x"), (2, "z", "x")), (1, "m", None), (2, "z", "x"))


def test_write_temporary_table_assigns_ids_and_registers_temp_view(spark, table):
    temp_df = write_temporary_table(
        "trial", table(SCHEMA, (9, "x", "x"), (8, "y", "y")), KEYED_SPEC
    )
    assert_rows(temp_df, (8, "y", "y", 1), (9, "x", "x", 2))
    assert spark.catalog.getTable("trial").isTemporary


def test_iter_batches_handles_large_batch_counts(spark):
    batches = iter_batches(spark.range(20_000).toDF("batch_no"))
    first_batches = [next(batches) for _ in range(1_002)]
    assert_rows(first_batches[0].union(first_batches[-1]), (0,), (1_001,))


def test_insert_only_batch_does_not_rewrite_files(load):
    files = set(load(KEYED_SPEC, (1, "x", "x")).inputFiles())
    appended = load(KEYED_SPEC, (2, "y", "y"), (2, "y", "y"))
    assert files < set(appended.inputFiles())
    assert_rows(appended, (1, "x", "x", 1), (2, "y", "y", 2), (2, "y", "y", 3))


def test_merge_allows_duplicate_new_keys_alongside_updates(load, splitting):
    load(KEYED_SPEC, (1, "x", "x"))
    merged = load(KEYED_SPEC, (1, "y", "y"), *[(2, "z", "z")] * 12)
    assert_rows(
        merged, (1, "y", "y", 1), *((2, "z", "z", row_id) for row_id in range(2, 14))
    )


def test_ambiguous_merge_raises_before_writing(load, warehouse):
    load(KEYED_SPEC, (1, "x", "x"))
    with pytest.raises(AmbiguousMerge) as exc_info:
        load(
            KEYED_SPEC,
            (1, "y", None),
            (1, "y", None),
            (1, "z", None),
            (2, "", ""),
            (2, "", ""),
        )
    assert_rows(exc_info.value.keys, (1, 3, 2))
    assert_rows(warehouse.read(NAME), (1, "x", "x", 1))


def test_merge_predicates_disambiguate_duplicate_keys(load):
    spec = TableSpec(
        unique_key="k", merge=MergeOptions(predicates=["target.a = source.a"])
    )
    load(spec, (1, "x", "old"))
    assert_rows(
        load(spec, (1, "x", "new"), (1, "y", "other")),
        (1, "x", "new"),
        (1, "y", "other"),
    )


def test_delete_insert_assigns_new_ids_and_defaults(load):
    descending_id = ManagedColumn("id", "int", identity=Identity(start=0, step=-5))
    managed = [descending_id, ManagedColumn("shout", "string", default="upper(a)")]
    spec = TableSpec(unique_key=["k", "b"], strategy="delete+insert", managed=managed)
    load(spec, (1, "x", "p"), (1, "x", "q"), (1, "x", None))
    assert_rows(
        load(spec, (1, "y", "q"), (1, "y", "q")),
        *[(1, "x", "p", 0, "X"), (1, "x", None, -10, "X")],
        *[(1, "y", "q", -15, "Y"), (1, "y", "q", -20, "Y")],
    )


def test_overwrite_preserves_rows_where_predicate_is_null(load, warehouse, table):
    target = load(TableSpec(), (1, "x", "x"), (2, None, "x"), (3, "y", "x"))
    source = table(SCHEMA, (3, "z", "z"))
    assert_rows(insert_overwrite(target, source).rows(), (3, "z", "z"))
    overwrite_where(warehouse, NAME, source, ["a = 'x'", "target.b = 'x'"])
    assert_rows(warehouse.read(NAME), (2, None, "x"), (3, "y", "x"), (3, "z", "z"))


@pytest.mark.parametrize("mode, added", [("ignore", ()), ("append_new_columns", (7,))])
def test_schema_evolution_handles_missing_and_new_columns(load, mode, added):
    spec = TableSpec(unique_key="k", on_schema_change=mode)
    load(spec, (1, "x", "stays"))
    merged = load(spec, (7, "y", 1), (7, "z", 2), schema="c int, A string, K int")
    assert_rows(merged, (1, "y", "stays", *added), (2, "z", None, *added))


@pytest.mark.parametrize(
    "stored_type, old, new_type, new, widened, old_after",
    [
        ("smallint", -1, "bigint", 2**40, "bigint", -1),
        ("bigint", 2**40, "int", 1, "bigint", 2**40),
        ("int", 2**31 - 1, "double", 0.5, "double", 2**31 - 1),
        ("float", 0.5, "double", 1e300, "double", 0.5),
        ("tinyint", -128, "decimal(2,1)", Decimal("0.5"), "decimal(11,1)", -128),
        (
            "bigint",
            2**63 - 1,
            "decimal(3,2)",
            Decimal("0.25"),
            "decimal(22,2)",
            2**63 - 1,
        ),
        (
            "decimal(5,4)",
            Decimal("1.5"),
            "decimal(9,0)",
            Decimal(10**8),
            "decimal(13,4)",
            1.5,
        ),
        (
            "date",
            date(2024, 3, 10),
            "timestamp_ntz",
            at("2024-03-10 02:30"),
            "timestamp_ntz",
            None,
        ),
    ],
)
def test_widens_types_without_rewrite(
    load, stored_type, old, new_type, new, widened, old_after
):
    files = set(load(TableSpec(), (old,), schema=f"v {stored_type}").inputFiles())
    result = load(TableSpec(), (new,), schema=f"v {new_type}")
    assert result.dtypes == [("v", widened)] and files < set(result.inputFiles())
    assert_rows(result, (old_after or at(str(old)),), (new,))
    assert_rows(result.where(f"v = CAST('{new}' AS {widened})"), (new,))


@pytest.mark.parametrize("lossy", ["string", "double", "decimal(38,30)"])
def test_rejects_lossy_type_changes(load, warehouse, lossy):
    load(TableSpec(), (1,), schema="v bigint")
    with pytest.raises(LossyTypeChange):
        load(TableSpec(), (None,), schema=f"v {lossy}")
    assert_rows(warehouse.read(NAME), (1,))


def test_load_replaces_view_with_table_and_adds_managed_columns(load, warehouse):
    warehouse.replace_view(NAME, "SELECT 1 AS k")
    assert_rows(load(KEYED_SPEC, (2, "x", "x")), (2, "x", "x", 1))


def test_load_copies_external_table_without_modifying_its_files(
    load, warehouse, table, tmp_path
):
    external_path = str(tmp_path / "outside")
    table(SCHEMA, (1, "x", "x")).write.parquet(external_path)
    warehouse.attach(NAME, external_path, SCHEMA)
    assert_rows(load(TableSpec(), (2, "y", "y")), (1, "x", "x"), (2, "y", "y"))
    assert warehouse.spark.read.parquet(external_path).count() == 1


@pytest.mark.parametrize(
    ("stored", "delivered", "repeats", "is_skewed"),
    [
        ([1, 2], [], False, False),
        ([1, 1], [1, None, None], False, False),
        ([1, 2], [3, 3], True, False),
        ([1, 2], [None] * 9, False, True),
        ([1] * 9, [1, 2], False, True),
    ],
)
def test_profile_keys_distinguishes_duplicates_from_skew(
    table, splitting, stored, delivered, repeats, is_skewed
):
    target, source = (
        table(SCHEMA, *((key, "x", "x") for key in keys))
        for keys in (stored, delivered)
    )
    assert profile_keys(target, source, "k") == (repeats, is_skewed)


def test_adding_managed_columns_requires_full_refresh(load):
    load(TableSpec(), (1, "x", "x"))
    with pytest.raises(ValueError, match="full refresh"):
        load(KEYED_SPEC, (1, "y", "y"))


@pytest.mark.parametrize(
    "declare",
    [
        lambda: TableSpec(strategy="insert_overwrite"),
        lambda: TableSpec(on_schema_change="sync"),
        lambda: Identity(step=0),
        lambda: ManagedColumn("id", "int", default="1", identity=Identity()),
    ],
)
def test_rejects_invalid_table_and_column_specs(declare):
    with pytest.raises(ValueError):
        declare()
