"""Jobs that update the audit tables from logged hook calls and report on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.audit import DETAILS_TABLE, HEADER_TABLE
from martwright.audit.replay import (
    apply_step_calls,
    build_new_headers,
    replay,
    apply_and_write_calls,
    with_run_ids,
)
from martwright.audit.report import step_report
from martwright.sinks.warehouse import Warehouse
from martwright.sources.tables import read_table


def audit_open_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a header for each new run, excluding restarts, and return the header table."""
    headers, _, calls = _read_audit_inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace_table(HEADER_TABLE, headers)
    warehouse.append(
        HEADER_TABLE, build_new_headers(warehouse.read(HEADER_TABLE), calls)
    )
    return warehouse.read(HEADER_TABLE)


def audit_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each invocation's run ID and count its hook calls."""
    headers, _, calls = _read_audit_inputs(spark, data_dir)
    invocations = calls.groupBy("invoke_id", "restart_id").agg(
        F.count("*").alias("n_calls")
    )
    return with_run_ids(invocations, headers).select(
        "invoke_id", "restart_id", "latest_run_id", "run_id", "n_calls"
    )


def audit_step_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all entry and exit hook calls and return the stored step attempts."""
    headers, details, calls = _read_audit_inputs(spark, data_dir)
    step_calls = with_run_ids(calls.where(F.col("hook").isin("entry", "exit")), headers)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace_table(DETAILS_TABLE, apply_step_calls(details, step_calls))
    return warehouse.read(DETAILS_TABLE)


def audit_close_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record step results, close finished runs and return the header table."""
    headers, details, calls = _read_audit_inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    apply_and_write_calls(
        warehouse,
        headers,
        details,
        calls.where(F.col("hook").isin("result", "run_end")),
    )
    return warehouse.read(HEADER_TABLE)


def audit_log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all hook calls against both audit tables and return the stored step attempts."""
    warehouse = Warehouse.scratch(spark)
    replay(warehouse, *_read_audit_inputs(spark, data_dir))
    return warehouse.read(DETAILS_TABLE)


def audit_step_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attempts, retries, failures and duration per model and month."""
    headers, details, _ = _read_audit_inputs(spark, data_dir)
    return step_report(headers, details)


def _read_audit_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("run_log_header", "run_log_details", "hook_calls")
    return [read_table(spark, data_dir, name) for name in table_names]
