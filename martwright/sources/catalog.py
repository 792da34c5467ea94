"""Find sharded tables in the catalog and union them into one DataFrame.

Patterns use case-insensitive SQL ``LIKE`` syntax: ``%`` matches any text and ``_`` matches any
single character.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.columns import quote
from martwright.operators.sets import SOURCE_COLUMN, union_relations
from martwright.session import create_literal_df


def find_by_pattern(
    spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = ""
) -> list[str]:
    """List matching tables and views as sorted ``schema.name``, omitting matches of ``exclude``."""
    table_name = F.col("tableName")
    is_match = (
        table_name.ilike(table_pattern)
        & ~table_name.ilike(exclude)
        & ~F.col("isTemporary")
    )
    schemas_df = spark.sql("SHOW SCHEMAS").where(
        F.col("namespace").ilike(schema_pattern)
    )
    return sorted(
        f"{schema}.{table.tableName}"
        for (schema,) in schemas_df.collect()
        for table in spark.sql(f"SHOW TABLES IN {quote(schema)}")
        .where(is_match)
        .collect()
    )


def find_by_prefix(
    spark: SparkSession, schema: str, prefix: str, exclude: str = ""
) -> list[str]:
    """List tables and views whose names start with ``prefix``; see :func:`find_by_pattern`."""
    return find_by_pattern(spark, schema, f"{prefix}%", exclude)


def scan_tables(spark: SparkSession, names: Sequence[str], **options: Any) -> DataFrame:
    """Union the named tables, or return an empty DataFrame if ``names`` is empty.

    ``options`` are passed to :func:`martwright.operators.sets.union_relations`.
    """
    if not names:
        return create_literal_df(
            spark, [], f"{quote(options.get('source_column', SOURCE_COLUMN))} string"
        )
    return union_relations({name: spark.table(name) for name in names}, **options)
