"""Log a run to the audit tables as it executes.

Each step entry and exit is written immediately, so progress is recorded even if the run is killed.
The tables grow by a few rows per run, regardless of the volume of data loaded.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright import __version__
from martwright.audit import DETAILS_TABLE, HEADER_TABLE
from martwright.columns import all_of, any_of
from martwright.session import create_literal_df
from martwright.sinks.warehouse import Warehouse
from martwright.sources.tables import SCHEMAS

_TABLE_SCHEMAS = {
    HEADER_TABLE: SCHEMAS["run_log_header"],
    DETAILS_TABLE: SCHEMAS["run_log_details"],
}
_TABLE_KEYS = {
    HEADER_TABLE: ("run_id",),
    DETAILS_TABLE: ("run_id", "step_id", "version_id"),
}


@dataclass(frozen=True)
class RunHeader:
    """A row of the header table."""

    run_id: int
    invoke_id: str
    user_id: str
    run_start: datetime
    run_end: datetime | None = None
    status: str = "started"
    run_metadata: str = ""


@dataclass(frozen=True)
class StepAttempt:
    """A row of the details table."""

    run_id: int
    step_id: str
    version_id: int
    step_start: datetime
    step_end: datetime | None = None
    status: str = "entry"
    step_metadata: str = ""


@contextmanager
def logged_run(
    warehouse: Warehouse,
    restart_id: int | None = None,
    metadata: Mapping[str, Any] | None = None,
) -> Iterator[RunLog]:
    """Log the block as a run, marked ``fail`` if the block raises and ``success`` otherwise.

    If ``restart_id`` matches an existing run, no header is created and steps are logged as new
    attempts under that run. ``metadata`` is stored in the header as JSON.
    """
    run = RunLog(warehouse, restart_id, metadata or {})
    try:
        yield run
    except BaseException:
        run.close(succeeded=False)
        raise
    run.close(succeeded=True)


class RunLog:
    """Audit logger for a single invocation, created by :func:`logged_run`."""

    def __init__(
        self, warehouse: Warehouse, restart_id: int | None, metadata: Mapping[str, Any]
    ):
        self._warehouse = warehouse
        self._metadata = {
            "version": __version__,
            "invoke_id": str(uuid.uuid4()),
            **metadata,
        }
        self._results: list[StepAttempt] = []
        self._versions: dict[str, int] = {}
        self._header = self._find_header(restart_id)
        if self._header is None:
            self._header = self._open_header()
        else:
            self._versions = self._stored_versions()

    @property
    def run_id(self) -> int:
        """The ID of the run that steps are logged under."""
        return self._header.run_id

    @contextmanager
    def step(self, step_id: str) -> Iterator[dict[str, Any]]:
        """Log the block as a new step attempt, yielding a dict to populate with step metadata."""
        self._versions[step_id] = self._versions.get(step_id, 0) + 1
        attempt = StepAttempt(self.run_id, step_id, self._versions[step_id], _now())
        self._insert(DETAILS_TABLE, attempt)
        step_metadata: dict[str, Any] = {}
        try:
            yield step_metadata
        except BaseException as error:
            self._keep_result(
                attempt, "error", error=type(error).__name__, message=str(error)
            )
            raise
        result = self._keep_result(attempt, "success", **step_metadata)
        self._update(DETAILS_TABLE, [replace(result, status="end", step_metadata="")])

    def close(self, succeeded: bool) -> None:
        """Write the step results, then update the header with the run's final status."""
        step_statuses = {result.step_id: result.status for result in self._results}
        succeeded = succeeded and all(
            status == "success" for status in step_statuses.values()
        )
        self._update(DETAILS_TABLE, self._results)
        final_header = replace(
            self._header,
            run_end=_now(),
            status="success" if succeeded else "fail",
            run_metadata=json.dumps({**self._metadata, "steps": step_statuses}),
        )
        self._update(HEADER_TABLE, [final_header])

    def _keep_result(
        self, attempt: StepAttempt, status: str, **step_metadata: Any
    ) -> StepAttempt:
        metadata_json = json.dumps(
            {"invoke_id": self._metadata["invoke_id"], **step_metadata}
        )
        result = replace(
            attempt, step_end=_now(), status=status, step_metadata=metadata_json
        )
        self._results.append(result)
        return result

    def _find_header(self, run_id: int | None) -> RunHeader | None:
        if run_id is None:
            return None
        row = self._read(HEADER_TABLE).where(F.col("run_id") == run_id).first()
        return None if row is None else RunHeader(**row.asDict())

    def _open_header(self) -> RunHeader:
        last_run_id = self._read(HEADER_TABLE).agg(F.max("run_id")).first()[0]
        header = RunHeader(
            run_id=(last_run_id or 0) + 1,
            invoke_id=self._metadata["invoke_id"],
            user_id=self._warehouse.spark.sparkContext.sparkUser(),
            run_start=_now(),
            run_metadata=json.dumps(self._metadata),
        )
        self._insert(HEADER_TABLE, header)
        return header

    def _stored_versions(self) -> dict[str, int]:
        attempts = self._read(DETAILS_TABLE).where(F.col("run_id") == self.run_id)
        return dict(attempts.groupBy("step_id").agg(F.max("version_id")).collect())

    def _read(self, table: str) -> DataFrame:
        exists = self._warehouse.exists(table)
        return self._warehouse.read(table) if exists else self._frame(table, [])

    def _insert(self, table: str, row: RunHeader | StepAttempt) -> None:
        self._warehouse.append(table, self._frame(table, [row]))

    def _update(self, table: str, rows: Sequence[RunHeader | StepAttempt]) -> None:
        matches_key = any_of(
            all_of(F.col(key) == getattr(row, key) for key in _TABLE_KEYS[table])
            for row in rows
        )
        updated = (
            self._read(table).where(~matches_key).unionByName(self._frame(table, rows))
        )
        self._warehouse.replace_table(table, updated)

    def _frame(self, table: str, rows: Sequence[RunHeader | StepAttempt]) -> DataFrame:
        return create_literal_df(
            self._warehouse.spark, [asdict(row) for row in rows], _TABLE_SCHEMAS[table]
        )


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
