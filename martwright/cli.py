"""Command-line interface. Exits with status 1 if a run or check fails, or a table is rejected."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from martwright.checks import SuiteResult
from martwright.jobs import all_jobs
from martwright.plans import shop
from martwright.plans.models import RunFailed
from martwright.session import build_session
from martwright.sinks.loads import compact_table
from martwright.sinks.seeds import load_inferred_seeds
from martwright.sinks.warehouse import Warehouse
from martwright.sources.csv import CsvFolder
from martwright.streaming.exports import ingest_exports

log = logging.getLogger("martwright")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.command(args)
    except RunFailed as exc:
        log.exception("try it again with: run --restart-id %d", exc.run_id)
        return 1


def _load(args: argparse.Namespace) -> int:
    """Load CSV exports into the raw tables."""
    warehouse = _warehouse(args)
    exports = CsvFolder(args.csv)
    if not (args.infer or args.type):
        shop.load(warehouse, exports)
        return 0
    rejected_tables = load_inferred_seeds(warehouse, exports, dict(args.type)).refused
    for table in rejected_tables:
        log.error(
            "%s was not loaded: its files don't share one header of distinct names",
            table,
        )
    return 1 if rejected_tables else 0


def _ingest(args: argparse.Namespace) -> int:
    """Incrementally append new CSV exports to the raw tables."""
    warehouse = _warehouse(args)
    exports = CsvFolder(args.csv)
    ingest_exports(
        warehouse, exports, shop.EXPORTED_TABLES, every=args.every
    ).awaitTermination()
    return 0


def _run(args: argparse.Namespace) -> int:
    """Build the staging views and marts as an audited run."""
    warehouse = _warehouse(args)
    shop.run(
        warehouse, args.data, full_refresh=args.full_refresh, restart_id=args.restart_id
    )
    return 0


def _check(args: argparse.Namespace) -> int:
    """Run the declared checks on the built models."""
    return _print_result(shop.check(_warehouse(args), args.data))


def _build(args: argparse.Namespace) -> int:
    """Load the exports, build the models and run the checks."""
    return _print_result(
        shop.build(
            _warehouse(args), CsvFolder(args.csv), full_refresh=args.full_refresh
        )
    )


def _compact(args: argparse.Namespace) -> int:
    """Compact a table into fewer, larger files and list its superseded directories."""
    warehouse = _warehouse(args)
    compact_table(warehouse, args.table, args.cluster_by)
    for path in warehouse.remove_superseded(args.table):
        print(path)
    return 0


def _jobs(_: argparse.Namespace) -> int:
    """List the built-in jobs."""
    for name, job in all_jobs().items():
        print(f"{name}: {job.__doc__.splitlines()[0]}")
    return 0


def _job(args: argparse.Namespace) -> int:
    """Run a built-in job."""
    result = all_jobs()[args.name](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
    return 0


def _warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse.open(build_session(), args.warehouse, args.prefix)


def _print_result(result: SuiteResult) -> int:
    report = result.report.orderBy("status", "table_name", "column_name", "check_name")
    report.show(report.count(), truncate=False)
    return 0 if result.passed else 1


def _parse_column_type(option: str) -> tuple[str, str]:
    column, type_name = option.split("=")
    return column, type_name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="martwright", description="Build and check data marts."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    handlers = {
        "load": _load,
        "ingest": _ingest,
        "run": _run,
        "check": _check,
        "build": _build,
    }
    handlers["compact"] = _compact
    sub = {}
    for name, handler in {**handlers, "jobs": _jobs, "job": _job}.items():
        sub[name] = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub[name].set_defaults(command=handler)
    for name in handlers:
        sub[name].add_argument(
            "--warehouse", required=True, help="root folder of the tables"
        )
        sub[name].add_argument(
            "--prefix", default="", help="put before the name of every schema"
        )
    for name in ("load", "ingest", "build"):
        sub[name].add_argument("--csv", required=True, help="folder of the CSV exports")
    for name in ("run", "build"):
        sub[name].add_argument(
            "--full-refresh", action="store_true", help="rebuild, don't merge"
        )
    for name in ("run", "check"):
        sub[name].add_argument(
            "--data", help="folder of Parquet raw tables; default: loaded ones"
        )
    sub["load"].add_argument(
        "--infer", action="store_true", help="infer tables and their types"
    )
    sub["load"].add_argument(
        "--type",
        type=_parse_column_type,
        action="append",
        default=[],
        metavar="[TABLE.]COLUMN=TYPE",
        help="infer, but give this column this type",
    )
    sub["compact"].add_argument("table", help="like raw.raw_orders")
    sub["compact"].add_argument(
        "--cluster-by", nargs="+", default=(), help="columns to order by"
    )
    sub["ingest"].add_argument(
        "--every", help="keep watching at this interval, like '1 minute'"
    )
    sub["run"].add_argument(
        "--restart-id", type=int, help="the failed run to try again"
    )
    sub["job"].add_argument(
        "name", choices=all_jobs(), metavar="name", help="see the jobs command"
    )
    sub["job"].add_argument(
        "--data", required=True, help="folder of the Parquet source tables"
    )
    sub["job"].add_argument(
        "--output", help="new folder for the result; default: show its start"
    )
    return parser
