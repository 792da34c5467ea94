"""Table write and incremental load jobs, one per load strategy."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import current_timestamp_in_utc, timestamp_literal
from martwright.jobs._inputs import read_staged_orders
from martwright.operators.managed import Identity, ManagedColumn
from martwright.operators.merge import MergeOptions, find_ambiguous_keys
from martwright.operators.projection import cast_columns
from martwright.operators.sets import union_relations
from martwright.plans.changes import (
    get_current_payments,
    iter_batches,
    get_latest_changes,
    get_latest_saved_orders,
)
from martwright.plans.staging import STG_ORDERS
from martwright.sinks.backfill import (
    Backfill,
    Slice,
    insert_by_period,
    get_period_boundaries,
)
from martwright.sinks.loads import (
    AmbiguousMerge,
    TableSpec,
    load_incremental,
    overwrite_where,
    write_table,
)
from martwright.sinks.warehouse import Warehouse
from martwright.sources.tables import read_table

TARGET = "curated.target"
ORDER_COLUMNS = ("id", "user_id", "order_date", "status")


def table_like_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the customers table, adding identity, default, null and load timestamp columns."""
    spec = TableSpec(
        cluster_by=["last_name", "id"],
        managed=[
            ManagedColumn("row_id", "bigint", identity=Identity(start=1000, step=10)),
            ManagedColumn("source_system", "string", default="'app'"),
            ManagedColumn("reviewed_on", "date"),
            ManagedColumn("loaded_at", "timestamp", default=current_timestamp_in_utc()),
        ],
    )
    return _create_warehouse_with_target(
        read_table(spark, data_dir, "raw_customers"), spec
    ).read(TARGET)


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write web events clustered by user and time, so each user's events span few files."""
    spec = TableSpec(cluster_by=["user_id", "created_at"])
    return _create_warehouse_with_target(
        read_table(spark, data_dir, "web_events"), spec
    ).read(TARGET)


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest change for each order, updating only rows that differ."""
    return _merge_order_changes(spark, data_dir, TableSpec(unique_key="id"))


def merge_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge with null-safe change detection and record each row's ``merge_action``."""
    options = MergeOptions(null_safe=True, action_column="merge_action")
    return _merge_order_changes(
        spark, data_dir, TableSpec(unique_key="id", merge=options)
    )


def merge_update_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge order changes, updating only ``status`` on matched rows."""
    options = MergeOptions(update_columns="status")
    return _merge_order_changes(
        spark, data_dir, TableSpec(unique_key="id", merge=options)
    )


def merge_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge into orders from April 2024 onward; changes to older orders become new rows."""
    options = MergeOptions(predicates=["target.order_date >= DATE'2024-04-01'"])
    return _merge_order_changes(
        spark, data_dir, TableSpec(unique_key="id", merge=options)
    )


def schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge changes with a new ``channel`` column, appending it to the target schema."""
    spec = TableSpec(unique_key="id", on_schema_change="append_new_columns")
    return _merge_order_changes(spark, data_dir, spec, "channel")


def merge_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed payment totals on a composite key of order and payment method."""
    merge_keys = ["order_id", "payment_method"]

    def aggregate_payments(payments: DataFrame) -> DataFrame:
        return payments.groupBy(merge_keys).agg(
            F.count("*").alias("n_payments"), F.sum("amount").alias("amount")
        )

    initial = read_table(spark, data_dir, "raw_payments")
    updated = get_current_payments(
        initial, read_table(spark, data_dir, "payment_batches")
    )
    return _load_batches(
        aggregate_payments(initial),
        [aggregate_payments(updated)],
        TableSpec(unique_key=merge_keys),
    )


def merge_ambiguous_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to merge the order change log without deduplicating it and return the ambiguous keys."""
    warehouse = _create_warehouse_with_target(read_table(spark, data_dir, "raw_orders"))
    changes = read_table(spark, data_dir, "order_changes").select(*ORDER_COLUMNS)
    try:
        load_incremental(warehouse, TARGET, changes, TableSpec(unique_key="id"))
    except AmbiguousMerge as exc:
        return exc.keys
    return find_ambiguous_keys(warehouse.read(TARGET), changes.limit(0), "id")


def merge_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch of the order change log without a unique key, appending every row."""
    batches = iter_batches(read_table(spark, data_dir, "order_changes"))
    return _load_batches(
        read_table(spark, data_dir, "raw_orders"), batches, TableSpec()
    )


def delete_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply payment corrections: each batch replaces all target rows with matching ids."""
    batches = iter_batches(read_table(spark, data_dir, "payment_batches"))
    payments = cast_columns(
        read_table(spark, data_dir, "raw_payments"), {"amount": "bigint"}
    )
    return _load_batches(
        payments, batches, TableSpec(unique_key="id", strategy="delete+insert")
    )


def delete_insert_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply payment corrections to a table with an identity column; replaced rows get new ids."""

    def to_target_schema(payments: DataFrame) -> DataFrame:
        payment_id = F.col("id").alias("payment_id")
        amount = F.col("amount").cast("bigint")
        return payments.select(payment_id, "order_id", "payment_method", amount)

    row_id = ManagedColumn("id", "bigint", identity=Identity())
    spec = TableSpec(
        unique_key="payment_id", strategy="delete+insert", managed=[row_id]
    )
    batches = map(
        to_target_schema, iter_batches(read_table(spark, data_dir, "payment_batches"))
    )
    return _load_batches(
        to_target_schema(read_table(spark, data_dir, "raw_payments")), batches, spec
    )


def insert_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite non-completed orders from June 2024 onward with the latest changes."""
    warehouse = _create_warehouse_with_target(read_table(spark, data_dir, "raw_orders"))
    predicates = ["order_date >= DATE'2024-06-01'", "status <> 'completed'"]
    overwrite_where(
        warehouse, TARGET, _read_latest_changes(spark, data_dir), predicates
    )
    return warehouse.read(TARGET)


def widen_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append payments with 64-bit amounts, widening the target's 32-bit column."""
    new_payments = read_table(spark, data_dir, "payment_batches")
    return _load_batches(
        read_table(spark, data_dir, "raw_payments"), [new_payments], TableSpec()
    )


def incremental_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order change log batch by batch, preserving existing identity values."""
    spec = TableSpec(
        unique_key="order_id",
        managed=[ManagedColumn("id", "bigint", identity=Identity())],
    )
    batches = iter_batches(read_table(spark, data_dir, "order_changes"))
    staged_batches = (
        STG_ORDERS.transform(get_latest_saved_orders(batch)) for batch in batches
    )
    return _load_batches(read_staged_orders(spark, data_dir), staged_batches, spec)


def remaining_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the remaining 2024 web events backfill by day, week and month."""
    events = read_table(spark, data_dir, "web_events")
    backfills = (
        Backfill(
            "received_at",
            start_date="2024-01-01",
            stop_date="2025-01-01",
            period=period,
        )
        for period in ("day", "week", "month")
    )
    boundaries = {
        backfill.period: get_period_boundaries(events, backfill)
        for backfill in backfills
    }
    return union_relations(boundaries, source_column="period")


def weekly_event_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill web event aggregates for the first half of 2024, committing one week at a time."""

    def aggregate_week(events: DataFrame, week: Slice) -> DataFrame:
        return events.groupBy(
            timestamp_literal(week.start).alias("slice_start"), "event"
        ).agg(
            F.max("created_at").alias("created_at"),
            F.count("*").alias("n_events"),
            F.count_distinct("user_id").alias("n_users"),
        )

    warehouse = Warehouse.scratch(spark)
    events = read_table(spark, data_dir, "web_events").select(
        "created_at", "event", "user_id"
    )
    backfill = Backfill("created_at", start_date="2024-01-01", stop_date="2024-07-01")
    insert_by_period(warehouse, TARGET, events, backfill, aggregate_week)
    return warehouse.read(TARGET)


def _create_warehouse_with_target(
    df: DataFrame, spec: TableSpec = TableSpec()
) -> Warehouse:
    warehouse = Warehouse.scratch(df.sparkSession)
    write_table(warehouse, TARGET, df, spec)
    return warehouse


def _load_batches(
    initial_df: DataFrame, batches: Iterable[DataFrame], spec: TableSpec
) -> DataFrame:
    warehouse = _create_warehouse_with_target(initial_df, spec)
    for batch in batches:
        load_incremental(warehouse, TARGET, batch, spec)
    return warehouse.read(TARGET)


def _read_latest_changes(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    changes = read_table(spark, data_dir, "order_changes")
    columns = [*ORDER_COLUMNS, *extra_columns]
    return get_latest_changes(changes.select(*columns, "change_id")).select(columns)


def _merge_order_changes(
    spark: SparkSession, data_dir: str, spec: TableSpec, *extra_columns: str
) -> DataFrame:
    changes = _read_latest_changes(spark, data_dir, *extra_columns)
    return _load_batches(read_table(spark, data_dir, "raw_orders"), [changes], spec)
