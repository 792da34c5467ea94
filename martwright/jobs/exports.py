"""Jobs that profile CSV exports before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.plans.shop import EXPORTED_TABLES
from martwright.sources.csv import infer_column_types, parse_lines
from martwright.sources.tables import read_table


def seed_csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each exported file's column types from all values; amounts are integer cents."""
    lines = read_table(spark, data_dir, "csv_lines").withColumn(
        "is_header", F.col("line_no") == 1
    )
    return infer_column_types(
        lines, {"amount": "bigint"}, candidates=("bigint", "double", "date")
    )


def rejected_lines_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines a load would reject per file and reason, with the first line number."""
    data_lines = read_table(spark, data_dir, "csv_lines").where(F.col("line_no") != 1)
    return (
        parse_lines(data_lines, EXPORTED_TABLES)
        .groupBy("file_name", "table_name", "reject_reason")
        .agg(
            F.count("reject_reason").alias("n_lines"),
            F.min("line_no").alias("first_line_no"),
        )
        .where(F.col("n_lines") > 0)
    )
