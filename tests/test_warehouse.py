"""Table replacements and appends are atomic and never delete files owned by other writers."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martwright.sinks.loads import TableSpec, compact_table, load_incremental
from martwright.sinks.warehouse import Warehouse
from martwright.sources.catalog import find_by_pattern, find_by_prefix, scan_tables
from martwright.storage import Folder, OwnedFolder, pin, pinned, get_shared_folder
from tests.support import assert_rows

TABLE_NAME = "shop.things"


def list_table_folders(warehouse):
    return (warehouse.root / "shop/things").children()


def test_table_can_be_rebuilt_from_itself_without_breaking_readers(spark, warehouse):
    warehouse.replace_table(TABLE_NAME, spark.range(2))
    original_df = warehouse.read(TABLE_NAME)
    warehouse.replace_table(TABLE_NAME, original_df.selectExpr("id + 10 AS id"))
    assert_rows(
        spark.sql(f"SELECT * FROM {warehouse.qualified(TABLE_NAME)}"), (10,), (11,)
    )
    assert_rows(original_df, (0,), (1,))


@pytest.mark.parametrize("write", [Warehouse.replace_table, Warehouse.append])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    warehouse.replace_table(TABLE_NAME, spark.range(1))
    fail_on_last_row = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("broken")
    )
    with pytest.raises(PySparkException):
        write(
            warehouse,
            TABLE_NAME,
            spark.range(0, 100, 1, 4).select(fail_on_last_row.alias("id")),
        )
    assert_rows(warehouse.read(TABLE_NAME), (0,))
    assert (warehouse.root / "shop/things").children("v*") == ["v00000001"]


def test_tables_and_views_replace_each_other(spark, warehouse):
    warehouse.replace_view(TABLE_NAME, "SELECT 1 AS one")
    assert warehouse.exists(TABLE_NAME) and not warehouse.is_table(TABLE_NAME)
    warehouse.replace_table(TABLE_NAME, spark.range(1))
    assert warehouse.is_table(TABLE_NAME)
    warehouse.replace_view(TABLE_NAME, "SELECT 2 AS two")
    assert_rows(warehouse.read(TABLE_NAME), (2,))


def test_invalid_view_or_append_schema_mismatch_leaves_table_unchanged(
    spark, warehouse, table
):
    warehouse.replace_table(TABLE_NAME, spark.range(1))
    with pytest.raises(PySparkException):
        warehouse.replace_view(TABLE_NAME, "SELECT absent")
    for schema in ("id int", "other long"):
        with pytest.raises(ValueError):
            warehouse.append(TABLE_NAME, table(schema, (1,)))
    assert_rows(warehouse.read(TABLE_NAME), (0,))
    assert list_table_folders(warehouse) == ["v00000001"]


def test_view_reflects_changes_to_underlying_table(spark, warehouse):
    warehouse.replace_table(TABLE_NAME, spark.range(1))
    warehouse.replace_view(
        "shop.seen", f"SELECT id FROM {warehouse.qualified(TABLE_NAME)}"
    )
    warehouse.replace_table(TABLE_NAME, spark.range(5, 6))
    warehouse.append(TABLE_NAME, spark.range(6, 7))
    assert_rows(warehouse.read("shop.seen"), (5,), (6,))


def test_has_load_matches_exact_label(spark, warehouse):
    assert not warehouse.has_load(TABLE_NAME, "feed_1")
    warehouse.append(TABLE_NAME, spark.range(1), label="feed_11")
    assert warehouse.has_load(TABLE_NAME, "feed_11") and not warehouse.has_load(
        TABLE_NAME, "feed_1"
    )


def test_cleanup_removes_only_versions_written_by_current_process(spark, warehouse):
    other_process_version = warehouse.root / "shop/things/v00000001"
    spark.range(1).write.parquet(f"{other_process_version.path}/00000001-load")
    for _ in range(3):
        reopened_warehouse = Warehouse.open(
            spark, warehouse.root.path, warehouse.prefix
        )
        reopened_warehouse.replace_table(TABLE_NAME, spark.range(1))
    assert list_table_folders(warehouse) == ["v00000001", "v00000003", "v00000004"]
    assert warehouse.remove_superseded(TABLE_NAME) == [other_process_version.path]
    assert list_table_folders(warehouse) == ["v00000001", "v00000004"]


def test_compaction_reduces_file_count_and_preserves_rows(spark, warehouse):
    for _ in range(3):
        warehouse.append(TABLE_NAME, spark.range(4))
    usage_before = warehouse.usage(TABLE_NAME)
    for _ in range(2):
        compact_table(warehouse, TABLE_NAME)
        assert warehouse.remove_superseded(TABLE_NAME) == []
        assert_rows(warehouse.read(TABLE_NAME), *[(0,), (1,), (2,), (3,)] * 3)
    assert len(warehouse.read(TABLE_NAME).inputFiles()) == 1
    assert warehouse.usage(TABLE_NAME).bytes < usage_before.bytes


@pytest.mark.parametrize("outage", [1, 2])
@pytest.mark.parametrize(
    "key, schema, expected",
    [
        ("k", "k int, v long, w int", [(1, 7, 7), (2, 2, None)]),
        ((), "k int, v long, w int", [(1, 1, None), (2, 2, None), (1, 7, 7)]),
        ((), "k int, v int, w int", [(1, 1, None), (2, 2, None), (1, 7, 7)]),
    ],
)
def test_schema_evolution_recovers_from_failure_at_any_step(
    spark, warehouse, table, key, schema, expected, outage
):
    """Fail each catalog update or folder rename in turn, and optionally its rollback too."""
    spec = TableSpec(unique_key=key, on_schema_change="append_new_columns")

    def inject_failure(func, call_counter, failing_calls):
        def wrapper(*args, **kwargs):
            if (
                not str(args[0]).startswith("DESCRIBE")
                and next(call_counter) in failing_calls
            ):
                raise OSError("made to fail")
            return func(*args, **kwargs)

        return wrapper

    for step in count():
        name, call_counter = f"shop.things_{step}", count()
        warehouse.replace_table(name, table("k int, v int", (1, 1), (2, 2)))
        try:
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(
                    OwnedFolder,
                    "move_to",
                    inject_failure(OwnedFolder.move_to, call_counter, [step]),
                )
                catalog_methods = [
                    (spark.catalog, "createTable"),
                    (spark.catalog, "refreshTable"),
                ]
                for target, method in [(spark, "sql"), *catalog_methods]:
                    failing_calls = range(step, step + outage)
                    patch.setattr(
                        target,
                        method,
                        inject_failure(
                            getattr(target, method), call_counter, failing_calls
                        ),
                    )
                load_incremental(warehouse, name, table(schema, (1, 7, 7)), spec)
        except OSError:
            if outage == 1:
                assert_rows(warehouse.read(name).select("k", "v"), (1, 1), (2, 2))
            load_incremental(warehouse, name, table(schema, (1, 7, 7)), spec)
        assert_rows(warehouse.read(name), *expected)
        if next(call_counter) <= step:
            break
    assert step >= 3


def test_replacing_unowned_tables_preserves_their_files(spark, warehouse, tmp_path):
    external_path = str(tmp_path / "outside")
    spark.range(1).write.parquet(external_path)
    warehouse.attach("shop.attached", external_path, "id long")
    spark.range(1).write.saveAsTable(warehouse.qualified("shop.managed"))
    for name in ("shop.attached", "shop.managed"):
        warehouse.replace_table(name, warehouse.read(name).selectExpr("id + 7 AS id"))
        assert_rows(warehouse.read(name), (7,))
    assert_rows(spark.read.parquet(external_path), (0,))
    [backup_table] = find_by_prefix(
        spark, f"{warehouse.prefix}shop", "managed_replaced"
    )
    assert_rows(spark.table(backup_table), (0,))


def test_open_recovers_tables_missing_from_catalog(spark, table, tmp_path):
    root = str(tmp_path / "it's a 100% strange root")
    original_warehouse = Warehouse(spark, root, "forgetful_")
    original_warehouse.replace_table(TABLE_NAME, table("id int", (0,)))
    original_warehouse.replace_table(TABLE_NAME, table("id int", (1,)))
    original_warehouse.append(
        TABLE_NAME, table("id long, note string", (2**40, "wide"))
    )
    reopened_warehouse = Warehouse.open(spark, root, "recovered_")
    assert_rows(reopened_warehouse.read(TABLE_NAME), (1, None), (2**40, "wide"))


@pytest.mark.parametrize("name", ["things", "a.b.c", "shop.../up", "shop.a; DROP"])
def test_rejects_invalid_table_names(spark, warehouse, name):
    with pytest.raises(ValueError):
        warehouse.replace_table(name, spark.range(1))


def test_shards_are_found_by_pattern_and_prefix(spark, warehouse):
    for name in (
        "web.events_1",
        "web.eventsx2",
        "web.events_backup",
        "web_old.events_0",
        "web.e",
    ):
        warehouse.replace_view(name, f"SELECT '{name}' AS origin")
    prefix = warehouse.prefix
    matched_tables = find_by_pattern(
        spark, f"{prefix}WEB%", "Events_%", exclude="%BACKUP"
    )
    origins_df = scan_tables(spark, matched_tables).select("origin")
    assert_rows(origins_df, ("web.events_1",), ("web.eventsx2",), ("web_old.events_0",))
    assert len(find_by_prefix(spark, f"{prefix}web", "events_")) == 3
    assert scan_tables(
        spark, find_by_prefix(spark, f"{prefix}none", "events_")
    ).isEmpty()


def test_pinned_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with pinned(spark.range(3)) as df:
        file = Folder(spark, df.inputFiles()[0])
        assert file.exists() and Path(file.path).is_relative_to(
            get_shared_folder(spark).path
        )
    assert not file.exists()
    assert pin(spark.range(0)).isEmpty()


def test_shared_folder_never_falls_back_to_local_path_on_cluster(spark, monkeypatch):
    spark_conf = {"spark.sql.warehouse.dir": "file:/home/spark-warehouse"}
    monkeypatch.setattr(spark.conf, "get", spark_conf.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert get_shared_folder(spark).path == "file:/home/spark-warehouse/checkpoints"
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)
    spark_conf["spark.checkpoint.dir"] = "file:/shared/chosen"
    assert get_shared_folder(spark).path == "file:/shared/chosen"
