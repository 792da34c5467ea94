"""Helpers for building test inputs and comparing results as null-safe multisets."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.session import MIN_TASK_ROWS_SETTING
from martwright.sources.tables import SCHEMAS, table_path

at = datetime.fromisoformat

# Spark settings that force tiny inputs through the code paths for large and skewed tables.
FORCE_SPLIT_SETTINGS = {
    MIN_TASK_ROWS_SETTING: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def create_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_tables(data_dir, tables):
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(SCHEMAS[name], rows), table_path(data_dir, name)
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query against the source tables and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                conn.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return conn.sql(sql).to_arrow_table()


def arrow_to_tuples(arrow_table):
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_rows(df, *expected_rows):
    actual = _to_multiset(arrow_to_tuples(df.toArrow()))
    expected = _to_multiset(expected_rows)
    assert (
        actual == expected
    ), f"unexpected: {actual - expected}; missing: {expected - actual}"


def assert_matches_sql(df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.schema.names
    assert to_arrow_schema(df.schema).types == expected.schema.types
    assert_rows(df, *arrow_to_tuples(expected))


def get_query_plan(df):
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


@contextmanager
def plans_without(*operators):
    """Assert that no Parquet write in the block has any of the operators in its query plan."""

    def check_plan(df):
        plan = get_query_plan(df)
        assert not [operator for operator in operators if operator in plan]

    def checked_write(writer, *args, **kwargs):
        check_plan(writer._df)
        original_write(writer, *args, **kwargs)

    original_write = DataFrameWriter.parquet
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", checked_write)
        yield check_plan


@contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_multiset(rows):
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value):
    if not isinstance(value, float):
        return value
    return "NaN" if math.isnan(value) else round(value, 6)
