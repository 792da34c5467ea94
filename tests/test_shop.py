"""End-to-end tests for the shop project through its Python API and CLI."""

import json
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martwright.audit import DETAILS_TABLE, HEADER_TABLE
from martwright.cli import main
from martwright.jobs import marts, get_job_sql
from martwright.plans import shop
from martwright.plans.changes import build_status_history
from martwright.plans.marts import CUSTOMERS, ORDERS, orders_model
from martwright.plans.models import RunFailed, run_models
from martwright.sinks.warehouse import Warehouse
from tests.support import assert_matches_sql, assert_rows, at

# The customer records are synthetic test data.
EXPORTS = {
    "raw_customers.csv": "id,first_name,last_name\n1,Ada,Ulv\n2,Bo,Zel\n",
    "raw_orders.csv": "id,user_id,order_date,status\n7,1,2024-01-05,placed\n",
    "raw_payments.csv": "id,order_id,payment_method,amount\n1,7,coupon,1999\n",
}


@pytest.fixture
def command(warehouse):
    """Return a CLI runner that uses a per-command catalog prefix to simulate a new process."""

    def run(name, *options):
        prefix = f"{warehouse.prefix}{name}_"
        return main(
            [name, "--warehouse", warehouse.root.path, "--prefix", prefix, *options]
        )

    return run


def test_restart_completes_failed_run(warehouse, odd_data):
    def fail_during_write(orders, payments):
        status = F.when(F.col("order_id") < 30, F.col("status")).otherwise(
            F.raise_error("broken")
        )
        return orders_model(orders, payments).withColumn("status", status)

    shop.attach(warehouse, odd_data)
    with pytest.raises(RunFailed) as exc_info:
        run_models(
            warehouse, [*shop.MODELS[:-1], replace(ORDERS, transform=fail_during_write)]
        )
    assert not warehouse.exists(ORDERS.target)
    assert_rows(warehouse.read(HEADER_TABLE).select("run_id", "status"), (1, "fail"))

    assert shop.run(warehouse, restart_id=exc_info.value.run_id) == 1
    assert_rows(warehouse.read(HEADER_TABLE).select("run_id", "status"), (1, "success"))
    first_attempt, retry = (
        warehouse.read(DETAILS_TABLE)
        .where("step_id = 'orders'")
        .sort("version_id")
        .collect()
    )
    assert (first_attempt.status, retry.status) == ("error", "success")
    assert "broken" in json.loads(first_attempt.step_metadata)["message"]
    assert_matches_sql(
        warehouse.read(ORDERS.target), odd_data, get_job_sql(marts.orders_mart)
    )
    assert_matches_sql(
        warehouse.read(CUSTOMERS.target), odd_data, get_job_sql(marts.customers_mart)
    )


def test_unchanged_status_does_not_start_new_history_interval(table):
    first_ts = at("2024-07-01")
    second_ts = at("2024-07-02")
    changes = table(
        "id long, change_id long, changed_at timestamp_ntz, status string",
        (1, 1, first_ts, "placed"),
        (1, 2, second_ts, "shipped"),
    )
    history = build_status_history(
        table("id long, status string", (1, "placed")), changes
    )
    assert_rows(
        history,
        (1, None, "placed", None, second_ts),
        (1, 2, "shipped", second_ts, None),
    )


def test_cli_overrides_column_types_and_compacts_tables(warehouse, command, tmp_path):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports/codes.csv").write_text("zip\n01234\n")
    assert (
        command(
            "load", "--csv", str(tmp_path / "exports"), "--type", "codes.zip=string"
        )
        == 0
    )
    assert command("compact", "raw.codes") == 0
    reopened = Warehouse.open(warehouse.spark, warehouse.root.path, warehouse.prefix)
    assert_rows(reopened.read("raw.codes"), ("01234",))


def test_cli_runs_steps_individually_and_via_build(
    spark, warehouse, command, tmp_path, capsys
):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for name, text in EXPORTS.items():
        (export_dir / name).write_text(text)

    assert [
        command("load", "--csv", str(export_dir)),
        command("run"),
        command("check"),
    ] == [0, 0, 0]

    (export_dir / "raw_orders_2.csv").write_text("header\n3,1,2024-01-01,lost\n")
    assert command("build", "--csv", str(export_dir)) == 1
    assert "accepted_values" in capsys.readouterr().out
    reopened = Warehouse.open(spark, warehouse.root.path, warehouse.prefix)
    assert_rows(reopened.read(ORDERS.target).select("order_id", "id"), (7, 1), (3, 2))
    assert_rows(
        reopened.read(CUSTOMERS.target),
        (1, "Ada", "Ulv", date(2024, 1, 1), date(2024, 1, 5), 2, Decimal("19.99"), 1),
        (2, "Bo", "Zel", None, None, None, None, 2),
    )
    assert reopened.read(shop.CHECK_REPORT).count() == 20


@pytest.mark.parametrize("command", [["ingest"], ["load", "--infer"]])
def test_cli_load_commands_are_idempotent(warehouse, tmp_path, command):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "raw_orders.csv").write_text(EXPORTS["raw_orders.csv"])
    warehouse_args = ["--warehouse", warehouse.root.path, "--prefix", warehouse.prefix]
    for _ in range(2):
        assert main([*command, *warehouse_args, "--csv", str(export_dir)]) == 0
    assert_rows(warehouse.read("raw.raw_orders"), (7, 1, date(2024, 1, 5), "placed"))


def test_cli_restarts_failed_run_and_checks_parquet_tables(command, empty_data):
    assert command("run") == 1
    assert command("run", "--data", empty_data, "--restart-id", "1") == 0
    assert command("check", "--data", empty_data) == 0


def test_cli_lists_and_runs_jobs(spark, odd_data, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "keyed_payments: " in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    assert (
        main(
            ["job", "hash_personal_fields", "--data", odd_data, "--output", output_path]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 10
