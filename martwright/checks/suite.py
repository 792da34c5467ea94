"""Run a suite of checks across multiple tables in a single query."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.checks.base import Check, ScanCheck
from martwright.operators.sets import union_all
from martwright.storage import pin

log = logging.getLogger(__name__)

_SPARK_ERRORS = (PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class SuiteResult:
    """The result of running a check suite.

    Attributes:
        report: One row per check: ``table_name``, ``check_name``, ``column_name``, ``failures``
            and ``status``, which is ``pass``, ``fail``, or ``error`` if the check could not run.
        passed: Whether every check passed.
    """

    report: DataFrame
    passed: bool


def run_suite(
    tables: Mapping[str, DataFrame], checks: Mapping[str, Sequence[Check]]
) -> SuiteResult:
    """Run all ``checks`` against their ``tables``, continuing past failures and Spark errors.

    Checks are batched into one query, where a table's unfiltered row and summary checks share a
    scan. If that query raises a Spark error, they are rerun individually to isolate the cause.
    """
    try:
        counts = pin(union_all(_count_failures_batched(tables, checks)))
    except _SPARK_ERRORS:
        log.warning("the suite broke as a whole; running its checks one by one")
        counts = union_all(
            _count_check_failures(name, tables[name], check)
            for name in checks
            for check in checks[name]
        )
    failures = F.col("failures")
    status = F.when(failures == 0, "pass").when(failures > 0, "fail").otherwise("error")
    report = counts.withColumn("status", status)
    return SuiteResult(report, report.where(F.col("status") != "pass").count() == 0)


def _count_failures_batched(
    tables: Mapping[str, DataFrame], checks: Mapping[str, Sequence[Check]]
) -> Iterator[DataFrame]:
    for name, table_checks in checks.items():
        scan_aggregates = []
        for check in table_checks:
            if isinstance(check, ScanCheck) and check.where is None:
                failures = check.failure_count().alias("failures")
                scan_aggregates.append(F.struct(*_label_columns(name, check), failures))
            else:
                yield check.failures(tables[name]).select(
                    *_label_columns(name, check), "failures"
                )
        if scan_aggregates:
            aggregated = tables[name].agg(F.array(*scan_aggregates).alias("counts"))
            yield aggregated.select(F.inline("counts"))


def _count_check_failures(name: str, df: DataFrame, check: Check) -> DataFrame:
    try:
        failures = pin(check.failures(df))
    except _SPARK_ERRORS as error:
        log.error(
            "check %s of %s on %s cannot run: %s",
            check.name,
            check.subject,
            name,
            error,
        )
        failures = df.sparkSession.sql("SELECT CAST(NULL AS BIGINT) AS failures")
    return failures.select(*_label_columns(name, check), "failures")


def _label_columns(table_name: str, check: Check) -> list[Column]:
    return [
        F.lit(table_name).alias("table_name"),
        F.lit(check.name).alias("check_name"),
        F.lit(check.subject).cast("string").alias("column_name"),
    ]
