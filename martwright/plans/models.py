"""Model definitions for views and tables, and a runner that builds them with audit logging."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from martwright.audit.run_log import logged_run
from martwright.sinks.backfill import Backfill, SliceModel, insert_by_period, unchanged
from martwright.sinks.loads import TableSpec, load_incremental, write_temporary_table
from martwright.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ViewModel:
    """A non-materialized view that selects SQL ``columns`` from the table or view ``source``."""

    target: str
    source: str
    columns: Sequence[str]

    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the view's projection to ``source`` without creating the view."""
        return source.selectExpr(*self.columns)

    def build(self, warehouse: Warehouse, full_refresh: bool = False) -> None:
        """Create or replace the view."""
        query = (
            f"SELECT {', '.join(self.columns)} FROM {warehouse.qualified(self.source)}"
        )
        warehouse.replace_view(self.target, query)


@dataclass(frozen=True)
class QueryModel:
    """A view defined by a SQL ``query``; ``{orders}`` resolves to the source ``schema.orders``."""

    target: str
    sources: Sequence[str]
    query: str

    def build(self, warehouse: Warehouse, full_refresh: bool = False) -> None:
        """Create or replace the view."""
        query = self.query
        for source in self.sources:
            query = query.replace(
                f"{{{source.split('.')[1]}}}", warehouse.qualified(source)
            )
        warehouse.replace_view(self.target, query)


@dataclass(frozen=True)
class TableModel:
    """A table materialized by applying ``transform`` to the tables or views in ``sources``.

    An ``incremental`` model loads its rows into the existing table according to ``spec``. Other
    models overwrite the table.
    """

    target: str
    sources: Sequence[str]
    transform: Callable[..., DataFrame]
    spec: TableSpec = TableSpec()
    incremental: bool = False

    def build(self, warehouse: Warehouse, full_refresh: bool = False) -> None:
        """Create or update the target table."""
        df = self.transform(*map(warehouse.read, self.sources))
        rebuild = full_refresh or not self.incremental
        load_incremental(warehouse, self.target, df, self.spec, full_refresh=rebuild)

    def try_out(self, name: str, *sources: DataFrame) -> DataFrame:
        """Build the model from ``sources`` as a temporary table, without modifying the target."""
        return write_temporary_table(name, self.transform(*sources), self.spec)


@dataclass(frozen=True)
class BackfillModel:
    """A table backfilled by applying ``transform`` to ``source`` one time slice at a time.

    If a step fails, its committed slices are kept and the next attempt resumes after them.
    """

    target: str
    source: str
    backfill: Backfill
    transform: SliceModel = unchanged

    def build(self, warehouse: Warehouse, full_refresh: bool = False) -> dict[str, int]:
        """Load the remaining slices and return metrics for the audit log."""
        source_df = warehouse.read(self.source)
        row_counts = insert_by_period(
            warehouse,
            self.target,
            source_df,
            self.backfill,
            self.transform,
            full_refresh=full_refresh,
        )
        return {"slices": len(row_counts), "rows_inserted": sum(row_counts.values())}


Model = ViewModel | QueryModel | TableModel | BackfillModel


class RunFailed(RuntimeError):
    """Raised when a step fails. To retry, pass ``run_id`` as the ``restart_id`` of another run."""

    def __init__(self, run_id: int, step_id: str):
        super().__init__(f"run {run_id} failed at step {step_id}")
        self.run_id, self.step_id = run_id, step_id


def model_name(model: Model) -> str:
    """Return the model's unqualified name, used to report its steps and checks."""
    return model.target.split(".")[1]


def run_models(
    warehouse: Warehouse,
    models: Sequence[Model],
    *,
    full_refresh: bool = False,
    restart_id: int | None = None,
) -> int:
    """Build the models in the given order as one audited run, and return the run id.

    Raises:
        RunFailed: A model failed to build. Its existing table and those of subsequent models are
            left unchanged.
    """
    with logged_run(warehouse, restart_id, {"full_refresh": full_refresh}) as run:
        for model in models:
            try:
                with run.step(model_name(model)) as result:
                    result.update(model.build(warehouse, full_refresh) or {})
            except Exception as error:
                raise RunFailed(run.run_id, model_name(model)) from error
            log.info("run %d built %s", run.run_id, model.target)
    return run.run_id
