"""Schemas and readers for the shop's source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "raw_customers": "id bigint, first_name string, last_name string",
    "raw_orders": "id bigint, user_id bigint, order_date date, status string",
    "raw_payments": "id bigint, order_id bigint, payment_method string, amount int",
    "order_changes": (
        "change_id bigint, batch_no int, changed_at timestamp_ntz, id bigint, user_id bigint, "
        "order_date date, status string, channel string"
    ),
    "payment_batches": (
        "id bigint, order_id bigint, payment_method string, amount bigint, batch_no int"
    ),
    "csv_lines": "file_name string, line_no bigint, table_name string, line_text string",
    "web_events": (
        "event_id bigint, user_id bigint, event string, created_at timestamp_ntz, "
        "received_at timestamp_ntz, url string, referrer string, order_id bigint, "
        "lat double, lon double"
    ),
    "customer_profiles": (
        "profile_id bigint, customer_id bigint, first_name string, last_name string, "
        "email string, ip_address string, created_at timestamp_ntz, is_active boolean, "
        "segment string, city string, lat double, lon double, trial_months int, points string, "
        "credit string, last_login string, currency string, fax string, _deleted boolean"
    ),
    "subscription_periods": (
        "subscription_id bigint, customer_id bigint, plan_name string, "
        "valid_from date, valid_to date"
    ),
    "run_log_header": (
        "run_id bigint, invoke_id string, user_id string, run_start timestamp_ntz, "
        "run_end timestamp_ntz, status string, run_metadata string"
    ),
    "run_log_details": (
        "run_id bigint, step_id string, version_id int, step_start timestamp_ntz, "
        "step_end timestamp_ntz, status string, step_metadata string"
    ),
    "hook_calls": (
        "call_id bigint, invoke_id string, hook string, called_at timestamp_ntz, "
        "restart_id bigint, user_id string, step_id string, step_start timestamp_ntz, "
        "step_end timestamp_ntz, status string, metadata string"
    ),
}

# By default a file stream silently skips a file that is over a week older than the newest one.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table: a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
