"""Streaming loads never drop or duplicate rows, regardless of late data or where they crash."""

import os
import time
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from martwright.sinks.loads import compact_table
from martwright.sinks.seeds import load_seeds
from martwright.sinks.warehouse import Warehouse
from martwright.sources.csv import CsvFolder
from martwright.sources.tables import SCHEMAS
from martwright.streaming import events, exports, orders, payments, runs
from martwright.streaming.delivery import (
    LOADS_PER_COMPACTION_CHECK,
    MicroBatch,
    MergeOnReadTable,
    read_parquet_stream,
)
from tests.support import assert_rows, at

DAY = date(2024, 3, 10)
NOON = at("2024-03-10 12:00")
EVENTS_SCHEMA = "event_id long, user_id long, event string, created_at timestamp_ntz, received_at timestamp_ntz"
SUMS_TABLE = MergeOnReadTable("live.sums", ["k"], {"n": "sum(n)"})


@pytest.fixture
def raw_orders(table):
    return table(SCHEMAS["raw_orders"], (1, 10, DAY, "placed"), (2, 20, DAY, "placed"))


@pytest.fixture
def crash_after(warehouse, monkeypatch):
    """Run a query that crashes right after writing a table, before Spark commits the batch."""

    def run_until_crash(crash_table, start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            for method in ("append", "replace_table"):
                patch.setattr(
                    warehouse,
                    method,
                    inject_crash(getattr(warehouse, method), crash_table),
                )
            start_query().awaitTermination()

    def inject_crash(write, crash_table):
        def write_then_crash(name, *args):
            write(name, *args)
            if name == crash_table:
                raise OSError("crash")

        return write_then_crash

    return run_until_crash


@pytest.fixture
def feed(spark, table, tmp_path, crash_after):
    """Feed two micro-batches to a query, crash it during the second, then restart it."""

    def run_batches(schema, start_query, crash_table, first_batch, second_batch):
        input_dir = str(tmp_path / "inbox")
        table(schema, *first_batch).write.parquet(f"{input_dir}/1")
        stream = read_parquet_stream(spark, input_dir, schema)
        start_query(stream).awaitTermination()
        table(schema, *second_batch).write.parquet(f"{input_dir}/2")
        crash_after(crash_table, lambda: start_query(stream))
        start_query(stream).awaitTermination()

    return run_batches


def test_upsert_never_overwrites_newer_change_with_older(warehouse, feed, raw_orders):
    newer = (5, 1, NOON, 1, None, DAY, "shipped", "app")
    older = (4, 2, NOON, 1, 10, DAY, "placed", None)
    draft = (6, 2, NOON, None, 10, DAY, "draft", None)
    new_order = (7, 2, NOON, 3, 30, DAY, None, "web")
    feed(
        SCHEMAS["order_changes"],
        lambda stream: orders.upsert_orders(warehouse, stream, raw_orders),
        orders.CURRENT_ORDERS.parts,
        [newer, newer],
        [older, draft, new_order],
    )
    assert_rows(
        warehouse.read(orders.CURRENT_ORDERS.name),
        (1, None, DAY, "shipped", "app", 5),
        (2, 20, DAY, "placed", None, None),
        (3, 30, DAY, None, "web", 7),
    )


def test_customer_totals_apply_each_batch_exactly_once(warehouse, feed, raw_orders):
    feed(
        SCHEMAS["raw_payments"],
        lambda stream: payments.track_customer_totals(warehouse, stream, raw_orders),
        payments.CUSTOMER_TOTALS.parts,
        [(1, 1, "coupon", 150), (2, 2, "coupon", None)],
        [(1, 1, "coupon", 150), (3, 9, "coupon", -1)],
    )
    assert_rows(
        warehouse.read(payments.CUSTOMER_TOTALS.name),
        (10, 2, Decimal("3.00")),
        (20, 1, None),
        (None, 1, Decimal("-0.01")),
    )


def test_running_query_ingests_files_as_they_arrive(
    spark, warehouse, table, raw_orders, tmp_path
):
    schema = SCHEMAS["raw_payments"]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream = read_parquet_stream(spark, str(input_dir), schema, maxFilesPerTrigger="1")
    query = payments.track_customer_totals(
        warehouse, stream, raw_orders, every="100 milliseconds"
    )
    try:
        for count in range(1, 5):
            table(schema, (count, 1, "coupon", 100)).write.parquet(
                str(tmp_path / "ready")
            )
            (tmp_path / "ready").rename(input_dir / str(count))
            # The first call may return after a file listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_rows(
                warehouse.read(payments.CUSTOMER_TOTALS.name),
                (10, count, Decimal(count)),
            )
    finally:
        query.stop()


def test_parts_are_auto_compacted_and_replayed_batch_is_skipped(
    spark, warehouse, table
):
    df = table("k int, n long", (None, 5), (2, 1), (2, 1))
    for batch_id in [
        *range(LOADS_PER_COMPACTION_CHECK + 1),
        LOADS_PER_COMPACTION_CHECK,
    ]:
        MicroBatch(df, warehouse, f"feed_{batch_id}").accumulate(SUMS_TABLE, df)
    totals = (None, 5 * (LOADS_PER_COMPACTION_CHECK + 1)), (
        2,
        2 * (LOADS_PER_COMPACTION_CHECK + 1),
    )
    assert_rows(warehouse.read(SUMS_TABLE.parts), *totals)
    reopened_warehouse = Warehouse.open(
        spark, warehouse.root.path, f"{warehouse.prefix}next_"
    )
    SUMS_TABLE.publish(reopened_warehouse)
    assert_rows(reopened_warehouse.read(SUMS_TABLE.name), *totals)


def test_bytes_written_per_batch_do_not_grow_with_table_size(spark, warehouse):
    def make_sums_df(num_keys):
        return spark.range(num_keys).selectExpr("id AS k", "bigint(hash(id)) AS n")

    bytes_written = []
    for num_stored_keys in (10_000, 100_000):
        warehouse.replace_table(SUMS_TABLE.parts, make_sums_df(num_stored_keys))
        bytes_before = warehouse.usage(SUMS_TABLE.parts).bytes
        MicroBatch(make_sums_df(100), warehouse, "feed_1").accumulate(
            SUMS_TABLE, make_sums_df(100)
        )
        bytes_written.append(warehouse.usage(SUMS_TABLE.parts).bytes - bytes_before)
    assert 0 < bytes_written[1] <= 1.1 * bytes_written[0]


def test_batch_replay_is_idempotent_after_compaction(spark, warehouse):
    batch = MicroBatch(spark.range(2), warehouse, "feed_7")
    batch.append("live.ids", batch.rows)
    compact_table(warehouse, "live.ids")
    batch.append("live.ids", batch.rows)
    assert_rows(warehouse.read("live.ids"), (0,), (1,))


def test_files_with_old_modification_times_are_loaded_exactly_once(
    spark, warehouse, table, raw_orders, tmp_path
):
    schema = SCHEMAS["raw_payments"]
    parquet_dir = tmp_path / "parquet"
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    for i, age_in_days in enumerate((0, 30, 4_000)):
        table(schema, (i, 1, "coupon", 100)).write.parquet(str(parquet_dir / str(i)))
        (csv_dir / f"ids_{i}.csv").write_text(f"id\n{i}\n")
        for file in [*(parquet_dir / str(i)).iterdir(), csv_dir / f"ids_{i}.csv"]:
            os.utime(file, (0, time.time() - age_in_days * 86_400))
        stream = read_parquet_stream(spark, str(parquet_dir), schema)
        payments.track_customer_totals(warehouse, stream, raw_orders).awaitTermination()
        exports.ingest_exports(
            warehouse, CsvFolder(str(csv_dir)), {"ids": "id int"}
        ).awaitTermination()
    assert_rows(warehouse.read(payments.CUSTOMER_TOTALS.name), (10, 3, Decimal(3)))
    assert_rows(warehouse.read("raw.ids"), (0,), (1,), (2,))


def test_each_payment_is_either_accepted_or_quarantined(warehouse, feed, raw_orders):
    valid = (1, None, None, 5)
    invalid = (None, 9, "cash", None)
    feed(
        SCHEMAS["raw_payments"],
        lambda stream: payments.validate_payments(
            warehouse, stream, raw_orders.union(raw_orders)
        ),
        payments.ACCEPTED_PAYMENTS,
        [valid],
        [valid, (2, 1, "coupon", 0), invalid],
    )
    assert_rows(
        warehouse.read(payments.ACCEPTED_PAYMENTS), valid, valid, (2, 1, "coupon", 0)
    )
    reasons = "id_null,amount_null,method_unlisted,order_unknown"
    assert_rows(warehouse.read(payments.QUARANTINED_PAYMENTS), (*invalid, reasons))


@pytest.mark.parametrize(
    "fatal_table", [events.HOURLY_COUNTS.parts, events.SEEN_EVENTS]
)
def test_events_are_deduplicated_across_batches(warehouse, feed, fatal_table):
    on_time = (1, None, "view", at("2024-03-10 02:30"), NOON)
    at_max_lateness = (2, 5, "view", at("2024-03-10 02:00"), at("2024-03-11 02:00"))
    rejected_by_reason = {
        "late": (3, 5, "view", at("2024-03-09 11:59:59.999999"), NOON),
        "future": (4, 5, "view", at("2024-03-10 12:00:00.000001"), NOON),
        "no_time": (5, 5, "view", None, NOON),
    }
    feed(
        EVENTS_SCHEMA,
        lambda stream: events.count_events_hourly(warehouse, stream),
        fatal_table,
        [on_time, on_time, rejected_by_reason["late"]],
        [on_time, at_max_lateness, *rejected_by_reason.values()],
    )
    assert_rows(
        warehouse.read(events.HOURLY_COUNTS.name),
        (at("2024-03-10 02:00"), "view", 2, 1),
    )
    quarantined_df = warehouse.read(events.QUARANTINED_EVENTS)
    assert_rows(
        quarantined_df, *((*row, reason) for reason, row in rejected_by_reason.items())
    )


@pytest.mark.parametrize(
    "first, second", [((0, 1), (1, 2, 3)), ((3, 2), (2, 1, 0)), ((0, 3), (3, 1, 0, 2))]
)
def test_hourly_counts_are_independent_of_batch_order(warehouse, feed, first, second):
    view_events = [(i, 5, "view", *[NOON + timedelta(40 * i)] * 2) for i in range(4)]
    feed(
        EVENTS_SCHEMA,
        lambda stream: events.count_events_hourly(warehouse, stream),
        events.QUARANTINED_EVENTS,
        [view_events[i] for i in first],
        [view_events[i] for i in second],
    )
    counts_df = warehouse.read(events.HOURLY_COUNTS.name)
    assert_rows(counts_df, *((event[3], "view", 1, 0) for event in view_events))
    assert warehouse.read(events.QUARANTINED_EVENTS).isEmpty()


def test_invocation_status_is_independent_of_hook_call_order(warehouse, feed):
    def make_call(call_id, invocation_id, hook, step_id=None):
        return call_id, invocation_id, hook, NOON.replace(minute=call_id), step_id, None

    feed(
        "call_id long, invoke_id string, hook string, called_at timestamp_ntz, "
        "step_id string, status string",
        lambda stream: runs.track_invocations(warehouse, stream),
        runs.STEP_PROGRESS.parts,
        [
            make_call(2, "a", "result", "x"),
            make_call(3, "a", "run_end"),
            make_call(6, "b", "entry", "x"),
        ],
        [
            make_call(1, "a", "entry", "x"),
            make_call(5, "b", "exit", "x"),
            make_call(4, "b", "entry"),
        ],
    )
    assert_rows(
        warehouse.read(runs.INVOCATION_STATUS.target),
        ("a", NOON.replace(minute=1), NOON.replace(minute=3), 1, 0, "fail"),
        ("b", NOON.replace(minute=4), NOON.replace(minute=6), 2, 1, "started"),
    )


def test_each_export_is_loaded_exactly_once(warehouse, crash_after, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def start_query():
        return exports.ingest_exports(
            warehouse, CsvFolder(str(input_dir)), {"ids": "id bigint"}
        )

    start_query().awaitTermination()
    (input_dir / "ids_1.csv").write_text("id\n1\n\n")
    start_query().awaitTermination()
    (input_dir / "ids_2.csv").write_text("id\n1\n2\n")
    crash_after("raw.ids", start_query)
    start_query().awaitTermination()
    assert_rows(warehouse.read("raw.ids"), (1,), (1,), (2,))
    loaded_files_df = warehouse.read("raw.loaded_files")
    assert_rows(
        loaded_files_df,
        ("ids_1.csv", "ids", 1, 1, True),
        ("ids_2.csv", "ids", 2, 0, True),
    )


def test_ingest_after_seed_load_reads_only_new_files(warehouse, crash_after, tmp_path):
    input_dir = tmp_path / "inbox"
    schemas = {"ids": "id bigint"}
    input_dir.mkdir()
    (input_dir / "ids_1.csv").write_text("id\n1\n")
    load_seeds(warehouse, CsvFolder(str(input_dir)), schemas)
    (input_dir / "ids_2.csv").write_text("id\n2\n")

    def start_query():
        return exports.ingest_exports(warehouse, CsvFolder(str(input_dir)), schemas)

    crash_after("raw.loaded_files", start_query)
    start_query().awaitTermination()
    assert_rows(warehouse.read("raw.ids"), (1,), (2,))
    assert warehouse.read("raw.loaded_files").count() == 2
