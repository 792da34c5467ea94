"""Entry points for the shop project: load the raw tables, run the models, check the results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martwright.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationships,
    SuiteResult,
    Unique,
    run_suite,
)
from martwright.plans.marts import (
    CUSTOMERS,
    METHOD_AMOUNT_COLUMNS,
    ORDER_STATUSES,
    ORDERS,
    PAYMENT_METHODS,
)
from martwright.plans.models import model_name, run_models
from martwright.plans.staging import STG_CUSTOMERS, STG_ORDERS, STG_PAYMENTS
from martwright.sinks.seeds import load_seeds
from martwright.sinks.warehouse import Warehouse
from martwright.sources.csv import CsvFolder
from martwright.sources.tables import SCHEMAS, table_path

# Schemas of the CSV exports. Amounts in CSV are unbounded, so they are read as bigint.
EXPORTED_TABLES = {
    "raw_customers": SCHEMAS["raw_customers"],
    "raw_orders": SCHEMAS["raw_orders"],
    "raw_payments": "id bigint, order_id bigint, payment_method string, amount bigint",
}

STAGING_MODELS = (STG_CUSTOMERS, STG_ORDERS, STG_PAYMENTS)
MODELS = (*STAGING_MODELS, CUSTOMERS, ORDERS)
CHECK_REPORT = "audit.check_report"


def build_model_checks(customers: DataFrame) -> dict[str, list[Check]]:
    """Return the data quality checks, keyed by model name."""
    status_check = AcceptedValues("status", ORDER_STATUSES)
    return {
        "stg_customers": _primary_key_checks("customer_id"),
        "stg_orders": [*_primary_key_checks("order_id"), status_check],
        "stg_payments": [
            *_primary_key_checks("payment_id"),
            AcceptedValues("payment_method", PAYMENT_METHODS),
        ],
        "customers": _primary_key_checks("customer_id"),
        "orders": [
            *_primary_key_checks("order_id"),
            NotNull("customer_id"),
            Relationships("customer_id", to=customers, field="customer_id"),
            status_check,
            *(NotNull(column) for column in ("amount", *METHOD_AMOUNT_COLUMNS)),
        ],
    }


def load(warehouse: Warehouse, exports: CsvFolder) -> None:
    """Overwrite the raw tables with CSV exports, quarantining malformed lines."""
    load_seeds(warehouse, exports, EXPORTED_TABLES)


def attach(warehouse: Warehouse, data_dir: str) -> None:
    """Register the Parquet tables in ``data_dir`` as the raw tables, without copying them."""
    for name in EXPORTED_TABLES:
        warehouse.attach(f"raw.{name}", table_path(data_dir, name), SCHEMAS[name])


def run(
    warehouse: Warehouse,
    data_dir: str | None = None,
    *,
    full_refresh: bool = False,
    restart_id: int | None = None,
) -> int:
    """Build the staging views and both marts as one audited run, and return the run id.

    Uses the raw tables in ``data_dir`` if given, otherwise those already in the warehouse.
    """
    if data_dir:
        attach(warehouse, data_dir)
    return run_models(
        warehouse, MODELS, full_refresh=full_refresh, restart_id=restart_id
    )


def check(warehouse: Warehouse, data_dir: str | None = None) -> SuiteResult:
    """Run data quality checks on the built models and write the report. Marts are not modified.

    See :func:`run` for ``data_dir``.
    """
    if data_dir:
        attach(warehouse, data_dir)
    for view in STAGING_MODELS:
        # Without a metastore, views do not persist across sessions.
        if not warehouse.exists(view.target):
            view.build(warehouse)
    tables = {model_name(model): warehouse.read(model.target) for model in MODELS}
    result = run_suite(tables, build_model_checks(tables["customers"]))
    warehouse.replace_table(CHECK_REPORT, result.report)
    return result


def build(
    warehouse: Warehouse, exports: CsvFolder, *, full_refresh: bool = False
) -> SuiteResult:
    """Run the full pipeline: :func:`load`, :func:`run`, then :func:`check`."""
    load(warehouse, exports)
    run(warehouse, full_refresh=full_refresh)
    return check(warehouse)


def _primary_key_checks(column: str) -> list[Check]:
    return [Unique(column), NotNull(column)]
