"""Load health metrics computed from the audit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import datediff


def step_report(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Aggregate attempts, retries, failures and duration by step and run start month.

    Detail rows are deduplicated, and attempts with no matching header are excluded. Attempts are
    pre-aggregated before the join, so a run with many restarts still joins as one row per step.
    """
    duration_ms = datediff("step_start", "step_end", "millisecond")
    run_step_stats = (
        details.distinct()
        .groupBy("run_id", "step_id")
        .agg(
            F.count("*").alias("attempts"),
            (F.max("version_id") > 1).alias("retried"),
            F.bool_or(F.col("status").eqNullSafe("success")).alias("succeeded"),
            F.count_if(F.col("step_end").isNull()).alias("unended"),
            F.sum(duration_ms).alias("total_ms"),
            F.max(duration_ms).alias("max_ms"),
        )
    )
    run_month = F.trunc(F.col("run_start").cast("date"), "month")
    return (
        run_step_stats.join(
            headers.select("run_id", run_month.alias("run_month")), "run_id"
        )
        .groupBy("run_month", "step_id")
        .agg(
            F.sum("attempts").alias("n_attempts"),
            F.count("*").alias("n_runs"),
            F.count_if("retried").alias("n_retried_runs"),
            F.count_if(~F.col("succeeded")).alias("n_unsuccessful_runs"),
            F.sum("unended").alias("n_unended"),
            F.sum("total_ms").alias("total_ms"),
            F.max("max_ms").alias("max_ms"),
        )
    )
