"""Strict parsing of CSV exports with one record per line.

Spark's CSV reader skips empty lines, repairs malformed quoting and trims numbers. A load that must
account for every line cannot use it, so the files are read as text and parsed with column
expressions, which is just as splittable and stays in the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from martwright.columns import all_of, any_of
from martwright.functions.casts import (
    DATE_PATTERN,
    TIME_PATTERN,
    cast_if_matches,
    safe_cast,
)
from martwright.sources.tables import UNLIMITED_FILE_AGE_OPTIONS
from martwright.storage import Folder, pinned

# A field is either fully double-quoted, with inner quotes doubled, or contains no quotes.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Required text format for each type. Values of other types only need to cast successfully.
FIELD_TYPE_PATTERNS = {
    "bigint": r"-?\d+",
    "double": r"-?\d+(?:\.\d+)?",
    "date": DATE_PATTERN,
    "timestamp_ntz": rf"{DATE_PATTERN}(?:[ T]{TIME_PATTERN}(?:\.\d{{1,6}})?)?",
    "boolean": "(?i)true|false",
}

# Export file names, their extension, and the numeric suffix that distinguishes a table's files.
FILE_NAME_GLOB = "*.{csv,csv.gz,csv.bz2}"
FILE_EXTENSION_PATTERN = r"\.csv(?:\.\w+)?$"
FILE_NUMBER_SUFFIX_PATTERN = r"(?:[_-]\d+)*"


@dataclass(frozen=True)
class CsvFolder:
    """A folder of CSV files, each of which starts with a header line.

    Attributes:
        path: The folder path. Files are named after their table, like ``raw_orders.csv`` or
            ``raw_orders_0007.csv.gz``.
        partitioned: Whether the layout is ``table_name=<table>/file_name=<export>/<parts>``
            instead, as when a distributed job writes each export as part files.
        line_sep: The line separator; by default any of LF, CR and CRLF.
        table_per_file: Whether numeric suffixes belong to the table name, so that
            ``events_20240101.csv`` is its own table rather than part of ``events``.
    """

    path: str
    partitioned: bool = False
    line_sep: str | None = None
    table_per_file: bool = False

    def table_names(self, spark: SparkSession) -> list[str]:
        """Return the sorted names of the tables that have files in the folder."""
        folder = Folder.at(spark, self.path)
        if self.partitioned:
            return [name.partition("=")[2] for name in folder.children("table_name=*")]
        return sorted(
            {re.sub(self._tail, "", name) for name in folder.children(FILE_NAME_GLOB)}
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read ``table_name``, ``file_name`` and ``line_text`` rows for :func:`find_headers`."""
        return self._lines(spark.read)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the same rows as :meth:`read`, processing each file once regardless of age."""
        return self._lines(spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS))

    @property
    def _tail(self) -> str:
        return (
            FILE_EXTENSION_PATTERN
            if self.table_per_file
            else FILE_NUMBER_SUFFIX_PATTERN + FILE_EXTENSION_PATTERN
        )

    def _lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        if self.partitioned:
            reader = reader.schema("value string, table_name string, file_name string")
            # Partition values do not distinguish an empty string from null.
            table_name, file_name = (
                F.coalesce(name, F.lit("")) for name in ("table_name", "file_name")
            )
        else:
            reader = reader.option("pathGlobFilter", FILE_NAME_GLOB)
            file_name = _percent_decode(F.col("_metadata.file_name"))
            table_name = F.regexp_replace(file_name, self._tail, "")
        is_first_block = F.col("_metadata.file_block_start") == 0
        return reader.text(self.path, lineSep=self.line_sep).select(
            table_name.alias("table_name"),
            file_name.alias("file_name"),
            F.col("value").alias("line_text"),
            F.when(is_first_block, F.col("_metadata.file_path")).alias(
                "_first_block_of"
            ),
        )


@contextmanager
def find_headers(lines: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Add ``is_header`` to the unshuffled lines of a :class:`CsvFolder`.

    The lines are materialized once with their read order, and the header is the first line of a
    file's first block. The result can be read repeatedly inside the ``with`` block, and filters
    on the ``partition_by`` columns benefit from partition pruning.
    """
    indexed_lines = lines.withColumn("_read_order", F.monotonically_increasing_id())
    with pinned(indexed_lines, *partition_by) as materialized_lines:
        header_positions = (
            materialized_lines.where(F.col("_first_block_of").isNotNull())
            .groupBy("_first_block_of")
            .agg(F.min("_read_order").alias("_read_order"))
            .select("_read_order", F.lit(True).alias("is_header"))
        )
        # Materialize these too, so the planner knows their size and can avoid shuffling the lines.
        with pinned(header_positions) as headers:
            flagged_lines = materialized_lines.join(
                headers, "_read_order", "left"
            ).fillna({"is_header": False})
            yield flagged_lines.drop("_read_order", "_first_block_of")


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields, keeping quotes; return null for malformed quoting."""
    has_valid_quoting = line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z")
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({FIELD_PATTERN})")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, fields
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape its doubled quotes."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_field(text: Column, type_name: str) -> Column:
    """Parse a field as the given type without trimming; return null if it is empty or invalid."""
    if type_name in FIELD_TYPE_PATTERNS:
        return cast_if_matches(text, FIELD_TYPE_PATTERNS[type_name], type_name)
    return F.when(text != "", safe_cast(text, type_name))


def record_column(table: str, table_schemas: Mapping[str, str]) -> Column:
    """Return the struct column in which :func:`parse_lines` stores a table's records."""
    return F.col(f"record_{list(table_schemas.values()).index(table_schemas[table])}")


def is_repeated_header(header_lines: Mapping[str, Sequence[str]]) -> Column:
    """Check whether a line matches one of its table's header lines."""
    table = F.col("table_name")
    line = F.col("line_text")
    return any_of(
        (table == name) & line.isin(*lines) for name, lines in header_lines.items()
    )


def parse_lines(
    lines: DataFrame,
    table_schemas: Mapping[str, str],
    header_lines: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Add each line's typed record, or a ``reject_reason`` if the line is invalid.

    ``table_schemas`` maps each ``table_name`` to its DDL schema; tables with the same schema are
    parsed together. The reasons are ``unknown_table``, ``empty_line``, ``bad_quoting``,
    ``field_count``, ``bad_value``, and ``repeated_header`` for any of a table's ``header_lines``.
    """
    record_ddls = {
        f"record_{list(table_schemas.values()).index(ddl)}": ddl
        for ddl in table_schemas.values()
    }
    record_schemas = {
        record: StructType.fromDDL(ddl) for record, ddl in record_ddls.items()
    }
    fields = F.col("_fields")
    max_fields = max(map(len, record_schemas.values()), default=0)
    text_columns = {
        _text_column_name(index): unquote(F.get(fields, index))
        for index in range(max_fields)
    }
    record_columns = {
        record: _parse_record(
            [
                table
                for table in table_schemas
                if table_schemas[table] == record_ddls[record]
            ],
            schema,
        )
        for record, schema in record_schemas.items()
    }
    reject_reason = (
        F.when(~F.col("table_name").isin(list(table_schemas)), "unknown_table")
        .when(F.col("line_text") == "", "empty_line")
        .when(is_repeated_header(header_lines or {}), "repeated_header")
        .when(fields.isNull(), "bad_quoting")
        .when(
            all_of(F.col(record).isNull() for record in record_schemas), "field_count"
        )
        .when(any_of(starmap(_has_parse_failure, record_schemas.items())), "bad_value")
    )
    return (
        lines.withColumn("_fields", split_fields(F.col("line_text")))
        .withColumns(text_columns)
        .withColumns(record_columns)
        .withColumn("reject_reason", reject_reason)
        .drop("_fields", *text_columns)
    )


def infer_column_types(
    lines: DataFrame,
    overrides: Mapping[str, str] | None = None,
    candidates: Sequence[str] = tuple(FIELD_TYPE_PATTERNS),
) -> DataFrame:
    """Infer the type of each column of each file from all of its values.

    ``lines`` has ``file_name``, ``line_text`` and ``is_header``. Lines with malformed quoting or a
    different field count than their header are ignored. ``inferred_type`` is the first of the
    ``candidates`` that parses every non-empty field, falling back to string. ``final_type`` is the
    same, unless ``overrides`` has an entry for the column.

    Grouping by field count puts each header in the same group as its matching lines, so no join
    is needed and a large file is aggregated across many tasks.
    """
    text = F.col("text")
    is_value = ~F.col("is_header") & (text != "")
    type_checks = [
        F.bool_and(F.when(is_value, parse_field(text, type_name).isNotNull())).alias(
            type_name
        )
        for type_name in candidates
    ]
    # Grouping by column name too makes the pass over all fields a hash aggregate, avoiding a sort.
    group_keys = ["file_name", "width", "index"]
    column_name = F.col("column_name")
    grouped_fields = _explode_fields(lines).groupBy(
        *group_keys, F.when(F.col("is_header"), text).alias("column_name")
    )
    partial_stats = grouped_fields.agg(
        F.count_if(is_value).alias("n_values"), *type_checks
    )
    column_stats = partial_stats.groupBy(*group_keys).agg(
        F.max(column_name).alias("column_name"),
        F.sum("n_values").alias("n_values"),
        F.coalesce(
            *(F.when(F.bool_and(type_name), type_name) for type_name in candidates),
            F.lit("string"),
        ).alias("inferred_type"),
    )
    override_exprs = [
        F.when(column_name == column, type_name)
        for column, type_name in (overrides or {}).items()
    ]
    return column_stats.where(column_name.isNotNull()).select(
        "file_name",
        (F.col("index") + 1).alias("column_no"),
        "column_name",
        "n_values",
        "inferred_type",
        F.coalesce(*override_exprs, "inferred_type").alias("final_type"),
    )


def _text_column_name(index: int) -> str:
    return f"_text_{index}"


def _parse_record(table_names: list[str], schema: StructType) -> Column:
    """Parse a line into a struct if it belongs to these tables and has the expected field count."""
    values = (
        parse_field(
            F.col(_text_column_name(index)), field.dataType.simpleString()
        ).alias(field.name)
        for index, field in enumerate(schema)
    )
    matches_schema = F.col("table_name").isin(table_names) & (
        F.array_size("_fields") == len(schema)
    )
    return F.when(matches_schema, F.struct(*values))


def _has_parse_failure(column: str, schema: StructType) -> Column:
    record = F.col(column)
    return record.isNotNull() & any_of(
        (F.col(_text_column_name(index)) != "") & record[name].isNull()
        for index, name in enumerate(schema.names)
    )


def _explode_fields(lines: DataFrame) -> DataFrame:
    """Return one row per field, with ``index``, ``text`` and its line's field count (``width``)."""
    split_lines = lines.withColumn("fields", split_fields(F.col("line_text")))
    return split_lines.select(
        "file_name",
        "is_header",
        F.array_size("fields").alias("width"),
        F.posexplode_outer("fields").alias("index", "field"),
    ).withColumn("text", unquote(F.col("field")))


def _percent_decode(uri_part: Column) -> Column:
    decoded = F.url_decode(F.replace(uri_part, F.lit("+"), F.lit("%2B")))
    return F.when(uri_part.contains("%"), decoded).otherwise(uri_part)
