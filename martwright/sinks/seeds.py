"""Load CSV exports into typed tables, with every line either loaded or quarantined."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from martwright.columns import is_true, quote, to_column
from martwright.functions.casts import spark_type
from martwright.operators.sets import union_all
from martwright.session import create_literal_df, run_concurrently
from martwright.sinks.warehouse import Warehouse
from martwright.sources.csv import (
    FIELD_TYPE_PATTERNS,
    CsvFolder,
    find_headers,
    infer_column_types,
    parse_lines,
    record_column,
    is_repeated_header,
    split_fields,
    unquote,
)

QUARANTINE_TABLE = "rejected_lines"
LOADED_FILES_TABLE = "loaded_files"


@dataclass(frozen=True)
class InferredTables:
    """The result of schema inference on a folder of CSV exports.

    Attributes:
        tables: The DDL schema of each table.
        header_lines: The distinct header lines of each table's files.
        refused: The tables whose files have inconsistent or malformed headers, or duplicate
            column names.
    """

    tables: dict[str, str]
    header_lines: dict[str, list[str]]
    refused: list[str]


def load_seeds(
    warehouse: Warehouse,
    folder: CsvFolder,
    tables: Mapping[str, str],
    schema: str = "raw",
    *,
    schema_overrides: Mapping[str, str] | None = None,
    header_lines: Mapping[str, Sequence[str]] | None = None,
) -> None:
    """Overwrite ``tables``, a mapping of table names to DDL schemas, with the folder's exports.

    Each table is written to ``schema`` unless it has an entry in ``schema_overrides``. In addition,
    ``rejected_lines`` records the malformed lines with their reject reasons, and ``loaded_files``
    records the loaded and rejected line counts per file.
    """
    schemas = schema_overrides or {}
    with sort_lines(folder.read(warehouse.spark), tables, header_lines) as outputs:
        run_concurrently(
            warehouse.spark,
            (
                partial(
                    warehouse.replace_table, f"{schemas.get(table, schema)}.{table}", df
                )
                for table, df in outputs.items()
            ),
        )


def load_inferred_seeds(
    warehouse: Warehouse,
    folder: CsvFolder,
    column_types: Mapping[str, str] | None = None,
    candidate_types: Sequence[str] = tuple(FIELD_TYPE_PATTERNS),
    schema: str = "raw",
) -> InferredTables:
    """Load the tables inferred by :func:`infer_seed_tables`.

    A table with invalid headers is left unchanged and its lines are quarantined. Repeated header
    lines are also quarantined.
    """
    inferred = infer_seed_tables(warehouse.spark, folder, column_types, candidate_types)
    load_seeds(
        warehouse, folder, inferred.tables, schema, header_lines=inferred.header_lines
    )
    return inferred


def infer_seed_tables(
    spark: SparkSession,
    folder: CsvFolder,
    column_types: Mapping[str, str] | None = None,
    candidate_types: Sequence[str] = tuple(FIELD_TYPE_PATTERNS),
) -> InferredTables:
    """Infer each column's type as the first candidate type that fits its values in all files.

    ``column_types`` overrides inference, for ``table.column`` or for a ``column`` of any table.
    """
    overrides = column_types or {}
    with find_headers(folder.read(spark)) as lines:
        header_lines, rejected_tables = _validate_headers(
            lines.where(F.col("is_header"))
        )
        accepted_df = lines.where(F.col("table_name").isin(list(header_lines)))
        filtered_df = accepted_df.where(
            F.col("is_header") | ~is_repeated_header(header_lines)
        )
        combined_df = filtered_df.withColumn("file_name", F.col("table_name"))
        columns = infer_column_types(combined_df, overrides, candidate_types).collect()
    definitions: dict[str, list[str]] = {}
    for table, _, name, _, _, final_type in sorted(columns):
        data_type = spark_type(overrides.get(f"{table}.{name}", final_type))
        definitions.setdefault(table, []).append(f"{quote(name)} {data_type}")
    tables = {
        table: ", ".join(column_ddls) for table, column_ddls in definitions.items()
    }
    return InferredTables(tables, header_lines, rejected_tables)


def profile_seeds(
    warehouse: Warehouse, tables: Sequence[str], schema: str = "raw"
) -> DataFrame:
    """Profile each loaded column: its type, row, rejected, non-null and distinct counts, and sum."""
    loaded_files_df = warehouse.read(f"{schema}.{LOADED_FILES_TABLE}")
    column_metadata, unpivoted_dfs = [], []
    for table in tables:
        table_df = warehouse.read(f"{schema}.{table}")
        names = ("table_name", "column_name", "stored_type")
        column_metadata += [
            dict(zip(names, (table, *column))) for column in table_df.dtypes
        ]
        values = F.inline(F.array(*map(_build_profile_struct, table_df.schema)))
        unpivoted_dfs.append(table_df.select(F.lit(table).alias("table_name"), values))
    unpivoted_schema = (
        "table_name string, column_name string, text string, number double"
    )
    stats_df = (
        union_all(
            unpivoted_dfs or [create_literal_df(warehouse.spark, [], unpivoted_schema)]
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("text").alias("n_values"),
            F.count_distinct("text").alias("n_distinct"),
            F.sum("number").alias("total"),
        )
    )
    reject_counts_df = loaded_files_df.groupBy("table_name").agg(
        F.sum("n_rejected").alias("n_rejected")
    )
    metadata_schema = "table_name string, column_name string, stored_type string"
    counts = (
        F.zeroifnull(n).alias(n)
        for n in ("n_rows", "n_rejected", "n_values", "n_distinct")
    )
    return (
        create_literal_df(warehouse.spark, column_metadata, metadata_schema)
        .join(stats_df, ["table_name", "column_name"], "left")
        .join(reject_counts_df, "table_name", "left")
        .select("table_name", "column_name", "stored_type", *counts, "total")
    )


@contextmanager
def sort_lines(
    lines: DataFrame,
    tables: Mapping[str, str],
    header_lines: Mapping[str, Sequence[str]] | None = None,
    *,
    streamed: bool = False,
    except_files: DataFrame | None = None,
) -> Iterator[dict[str, DataFrame]]:
    """Parse the lines once and yield DataFrames for the seed, quarantine and file audit tables.

    The parsed lines are staged, partitioned by destination, so each output reads only its own.
    Files whose ``file_name`` and ``table_name`` are in ``except_files`` are excluded from all
    outputs.
    """
    is_rejected = F.col("reject_reason").isNotNull()
    destination = F.col("destination")
    table_index = F.array_position(
        F.lit(list(tables)).cast("array<string>"), F.col("table_name")
    )
    parsed_df = parse_lines(lines, tables, header_lines).withColumns(
        {
            "line_text": F.when(is_rejected, F.col("line_text")),
            "destination": F.when(is_rejected, 0).otherwise(table_index),
        }
    )
    with find_headers(parsed_df, "destination") as flagged_df:
        data_df = flagged_df.where(~F.col("is_header"))
        if except_files is not None:
            data_df = data_df.join(
                except_files, ["file_name", "table_name"], "left_anti"
            )
        outputs = {
            table: data_df.where(destination == index)
            .select(record_column(table, tables).alias("record"))
            .select("record.*")
            for index, table in enumerate(tables, start=1)
        }
        outputs[QUARANTINE_TABLE] = data_df.where(destination == 0).select(
            "file_name", "table_name", "line_text", "reject_reason"
        )
        outputs[LOADED_FILES_TABLE] = data_df.groupBy("file_name", "table_name").agg(
            F.count_if(~is_rejected).alias("n_loaded"),
            F.count_if(is_rejected).alias("n_rejected"),
            F.lit(streamed).alias("streamed"),
        )
        yield outputs


def _validate_headers(headers: DataFrame) -> tuple[dict[str, list[str]], list[str]]:
    """Return the header lines of tables with valid, consistent headers, and the rejected tables."""
    names = F.transform(split_fields(F.col("line_text")), lambda field: unquote(field))
    normalized_names = F.array_remove(
        F.transform(names, lambda name: F.lower(name)), ""
    )
    is_valid = is_true(
        F.array_size(F.array_distinct(normalized_names)) == F.array_size(names)
    )
    is_table_valid = F.bool_and(is_valid) & (F.min(names) == F.max(names))
    validity = dict(headers.groupBy("table_name").agg(is_table_valid).collect())
    valid_df = headers.where(
        F.col("table_name").isin([t for t in validity if validity[t]])
    )
    header_lines = dict(
        valid_df.groupBy("table_name").agg(F.collect_set("line_text")).collect()
    )
    return header_lines, sorted(set(validity) - set(header_lines))


def _build_profile_struct(field: StructField) -> Column:
    value = to_column(field.name)
    numeric_value = value if isinstance(field.dataType, NumericType) else F.lit(None)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        value.cast("string").alias("text"),
        numeric_value.cast("double").alias("number"),
    )
