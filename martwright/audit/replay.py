"""Replay logged audit calls against the audit tables, for any number of runs in one batch.

Each call has a unique ``call_id``, which determines the replay order, and a ``hook``:

==============  ===============================================================================
``run_start``   creates a header, unless the invocation restarts an existing run
``entry``       adds a new step attempt
``exit``        ends the step's latest attempt
``result``      updates the step's latest attempt with its final timestamps, status and metadata
``run_end``     closes the header as ``success`` or ``fail``
==============  ===============================================================================

The result is equivalent to applying the calls sequentially, but is computed with joins and
aggregations, so one run with a million restarts is no slower than a million separate runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.audit import DETAILS_TABLE, HEADER_TABLE
from martwright.operators.managed import Identity, ManagedColumn, add_managed_columns
from martwright.operators.ordering import add_running_total
from martwright.operators.reshape import get_latest_per_key
from martwright.operators.skew import lookup_join
from martwright.session import run_concurrently
from martwright.sinks.warehouse import Warehouse
from martwright.storage import materialize_if_large

STEP_HOOKS = ("entry", "exit", "result")
STEP_KEY = ["run_id", "step_id"]
ATTEMPT_KEY = [*STEP_KEY, "version_id"]

_RUN_ID = ManagedColumn("run_id", "bigint", identity=Identity())


def is_failed_result() -> Column:
    """Return whether a call reports an unsuccessful step. A null status counts as a failure."""
    return (F.col("hook") == "result") & ~F.col("status").eqNullSafe("success")


def build_new_headers(headers: DataFrame, calls: DataFrame) -> DataFrame:
    """Build new headers from ``run_start`` calls, assigning IDs after the maximum ``run_id``."""
    start_calls = calls.where(F.col("hook") == "run_start")
    existing_run_ids = headers.select(F.col("run_id").alias("restart_id"))
    new_runs = lookup_join(start_calls, existing_run_ids, "restart_id", "left_anti")
    return add_managed_columns(new_runs, [_RUN_ID], "call_id", stored=headers).select(
        "run_id",
        "invoke_id",
        "user_id",
        F.col("called_at").alias("run_start"),
        F.lit(None).cast("timestamp_ntz").alias("run_end"),
        F.lit("started").alias("status"),
        F.col("metadata").alias("run_metadata"),
    )


def with_run_ids(calls: DataFrame, headers: DataFrame) -> DataFrame:
    """Add ``latest_run_id`` (the invocation's latest run) and ``run_id`` (the run to log under).

    A ``restart_id`` takes precedence over the invocation's own headers.
    """
    latest_runs = headers.groupBy("invoke_id").agg(
        F.max("run_id").alias("latest_run_id")
    )
    joined = lookup_join(calls, latest_runs, "invoke_id")
    return joined.withColumn("run_id", F.coalesce("restart_id", "latest_run_id"))


def apply_step_calls(details: DataFrame, calls: DataFrame) -> DataFrame:
    """Return ``details`` with attempts upserted from ``entry``, ``exit`` and ``result`` calls.

    ``calls`` must already have run IDs. Calls with a null ``run_id`` or ``step_id`` are ignored.
    """
    updates = materialize_if_large(_build_attempt_updates(details, calls))
    end_fields = ("step_end", "status", "step_metadata")
    inserted = updates.where("is_new").select(
        *ATTEMPT_KEY, "began.step_start", *(f"ended.{name}" for name in end_fields)
    )

    def merge_field(update_column: str, name: str) -> Column:
        is_unchanged = F.col(update_column).isNull()
        return (
            F.when(is_unchanged, F.col(name))
            .otherwise(F.col(update_column)[name])
            .alias(name)
        )

    updated = lookup_join(details, updates.where("NOT is_new"), ATTEMPT_KEY).select(
        *ATTEMPT_KEY,
        merge_field("began", "step_start"),
        *(merge_field("ended", name) for name in end_fields),
    )
    return updated.unionByName(inserted)


def close_runs(headers: DataFrame, calls: DataFrame) -> DataFrame:
    """Return ``headers`` updated with each run's latest ``run_end`` call.

    ``calls`` must already have run IDs. A run fails if the invocation that closes it has an
    unsuccessful result, so a successful restart changes a failed run to ``success``.
    """
    end_calls = calls.where((F.col("hook") == "run_end") & F.col("run_id").isNotNull())
    latest_end_calls = get_latest_per_key(
        end_calls.select("run_id", "call_id", "invoke_id", "called_at", "metadata"),
        "run_id",
        "call_id",
    )
    failed = calls.where(is_failed_result()).select(
        "invoke_id", F.lit("fail").alias("verdict")
    )
    updates = lookup_join(latest_end_calls, failed.distinct(), "invoke_id").select(
        "run_id",
        F.struct(
            F.col("called_at").alias("run_end"),
            F.coalesce("verdict", F.lit("success")).alias("status"),
            F.col("metadata").alias("run_metadata"),
        ).alias("closing"),
    )
    update = F.col("closing")
    updated_columns = {
        name: F.when(update.isNull(), F.col(name)).otherwise(update[name])
        for name in ("run_end", "status", "run_metadata")
    }
    return (
        headers.join(updates, "run_id", "left")
        .withColumns(updated_columns)
        .drop("closing")
    )


def replay(
    warehouse: Warehouse, headers: DataFrame, details: DataFrame, calls: DataFrame
) -> None:
    """Apply all calls and overwrite both audit tables."""
    all_headers = headers.unionByName(
        materialize_if_large(build_new_headers(headers, calls))
    )
    apply_and_write_calls(warehouse, all_headers, details, calls)


def apply_and_write_calls(
    warehouse: Warehouse, headers: DataFrame, details: DataFrame, calls: DataFrame
) -> None:
    """Apply the step and ``run_end`` calls and overwrite both audit tables."""
    calls = with_run_ids(calls, headers)
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.replace_table(
                DETAILS_TABLE, apply_step_calls(details, calls)
            ),
            lambda: warehouse.replace_table(HEADER_TABLE, close_runs(headers, calls)),
        ],
    )


def _build_attempt_updates(details: DataFrame, calls: DataFrame) -> DataFrame:
    """Return ``is_new`` and the latest ``began`` and ``ended`` structs per affected attempt."""
    hook = F.col("hook")
    called_at = F.col("called_at")
    is_entry, is_exit, is_result = (hook == name for name in STEP_HOOKS)
    step_start = F.when(is_result, F.col("step_start")).otherwise(called_at)
    end_state = F.struct(
        "call_id",
        F.when(is_result, F.col("step_end")).when(is_exit, called_at).alias("step_end"),
        F.when(is_result, F.col("status"))
        .when(is_exit, "end")
        .otherwise("entry")
        .alias("status"),
        F.when(is_result, F.col("metadata")).otherwise("").alias("step_metadata"),
    )
    updates = (
        calls.where(hook.isin(*STEP_HOOKS))
        .dropna(subset=STEP_KEY)
        .select(
            *STEP_KEY,
            F.lit(True).alias("is_call"),
            "call_id",
            is_entry.cast("int").alias("attempts"),
            F.when(~is_exit, F.struct("call_id", step_start.alias("step_start"))).alias(
                "began"
            ),
            end_state.alias("ended"),
        )
    )
    # Stored versions sort first and seed the running total that assigns each call its version.
    stored_versions = details.groupBy(*STEP_KEY).agg(
        F.lit(False).alias("is_call"), F.max("version_id").alias("attempts")
    )
    combined = materialize_if_large(
        updates.unionByName(stored_versions, allowMissingColumns=True)
    )
    versioned = add_running_total(
        combined, "version", "attempts", ["is_call", "call_id"], STEP_KEY
    )
    return (
        versioned.where("is_call")
        .groupBy(*STEP_KEY, F.col("version").cast("int").alias("version_id"))
        .agg(
            (F.sum("attempts") > 0).alias("is_new"),
            F.max("began").alias("began"),
            F.max("ended").alias("ended"),
        )
    )
