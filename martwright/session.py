"""Helpers for building a SparkSession, reading its config and running actions concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MIN_TASK_ROWS_SETTING = "spark.martwright.minTaskRows"
DEFAULT_MIN_TASK_ROWS = 200_000

# Approximate size of a narrow row in a compressed file.
STORED_BYTES_PER_ROW = 10


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with adaptive query execution enabled and the web UI disabled.

    The library works in any session; nothing depends on its time zone or ANSI mode.
    """
    builder = SparkSession.builder.appName("martwright").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Loads repeat many short jobs for each batch, so enlarge the codegen cache and disable
            # artifact isolation to skip session-specific class lookups during compilation.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_min_task_rows(spark: SparkSession) -> int:
    """Return the row count above which a sort or a join key is worth splitting across tasks.

    Unless set explicitly, it is lowered for sessions configured with very small partitions.
    """
    configured = spark.conf.get(MIN_TASK_ROWS_SETTING, None)
    if configured:
        return int(configured)
    rows_per_partition = math.ceil(
        spark._jconf.filesMaxPartitionBytes() / STORED_BYTES_PER_ROW
    )
    return min(DEFAULT_MIN_TASK_ROWS, rows_per_partition)


def has_small_input(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are small enough that recomputing is likely cheap.

    File size is a poor proxy for row count, so this is only used to skip sampling or
    materialization. Parallelism is determined from actual row counts.
    """
    return _is_input_within_limit(
        df, get_min_task_rows(df.sparkSession) * STORED_BYTES_PER_ROW
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within Spark's auto-broadcast threshold."""
    return _is_input_within_limit(
        df, df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows that can be read without a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def submit(
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable[[], T]
) -> Future[T]:
    """Submit a Spark action to ``pool`` with the caller's job group, tags and scheduler pool."""
    return pool.submit(inheritable_thread_target(spark)(action))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [submit(pool, spark, action) for action in actions]
    return [future.result() for future in futures]


def _is_input_within_limit(df: DataFrame, limit_bytes: int) -> bool:
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves().iterator()
    while limit_bytes >= 0 and leaf_nodes.hasNext():
        limit_bytes -= int(str(leaf_nodes.next().stats().sizeInBytes()))
    return limit_bytes >= 0
