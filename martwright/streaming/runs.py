"""Streaming status tracking of load invocations from their audit hook calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.audit.replay import STEP_HOOKS, is_failed_result
from martwright.plans.models import QueryModel
from martwright.sinks.warehouse import Warehouse
from martwright.streaming.delivery import (
    MicroBatch,
    MergeOnReadTable,
    start_streaming_load,
)

STEP_PROGRESS = MergeOnReadTable(
    "live.step_progress",
    keys=["invoke_id", "step_id"],
    combine={
        "first_call_at": "min(first_call_at)",
        "last_call_at": "max(last_call_at)",
        "n_attempts": "sum(n_attempts)",
        "last_entry": "max(last_entry)",
        "last_step_call": "max(last_step_call)",
        "ended": "bool_or(ended)",
        "failed": "bool_or(failed)",
    },
)

INVOCATION_STATUS = QueryModel(
    "live.invocation_status",
    sources=[STEP_PROGRESS.name],
    query="""
        SELECT
            invoke_id,
            min(first_call_at) AS first_call_at,
            max(last_call_at) AS last_call_at,
            sum(n_attempts) AS n_attempts,
            count_if(step_id IS NOT NULL AND last_entry = last_step_call) AS n_open_steps,
            CASE
                WHEN NOT bool_or(ended) THEN 'started'
                WHEN bool_or(failed) THEN 'fail'
                ELSE 'success'
            END AS status
        FROM {step_progress}
        GROUP BY invoke_id
    """,
)


def track_invocations(
    warehouse: Warehouse, calls: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each invocation's timestamps, attempts, open steps and status in INVOCATION_STATUS.

    Calls may arrive out of order: a step is open if its call with the highest id is an entry hook.
    """

    def publish_views() -> None:
        STEP_PROGRESS.publish(warehouse)
        if warehouse.exists(STEP_PROGRESS.name) and not warehouse.exists(
            INVOCATION_STATUS.target
        ):
            INVOCATION_STATUS.build(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        batch.accumulate(STEP_PROGRESS, batch.rows)
        publish_views()

    publish_views()
    return start_streaming_load(
        warehouse, "invocation_status", _progress(calls), process_batch, every
    )


def _progress(calls: DataFrame) -> DataFrame:
    hook, call_id = F.col("hook"), F.col("call_id")
    return calls.select(
        "invoke_id",
        "step_id",
        F.col("called_at").alias("first_call_at"),
        F.col("called_at").alias("last_call_at"),
        (hook == "entry").cast("int").alias("n_attempts"),
        F.when(hook == "entry", call_id).alias("last_entry"),
        F.when(hook.isin(*STEP_HOOKS), call_id).alias("last_step_call"),
        (hook == "run_end").alias("ended"),
        is_failed_result().alias("failed"),
    )
