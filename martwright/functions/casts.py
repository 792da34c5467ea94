"""Standard column types and safe casts that return null instead of failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.columns import ColumnOrName, to_column

# Maps warehouse-agnostic type names to Spark types.
STANDARD_TYPES = {
    "string": "string",
    "timestamp": "timestamp_ntz",
    "float": "double",
    "numeric": "decimal(28,6)",
    "bigint": "bigint",
    "int": "int",
}

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# The format that parse_text accepts for each standard type.
TYPE_PATTERNS = {
    "timestamp": f"{DATE_PATTERN}(?:[ T]{TIME_PATTERN})?",
    "float": r"[+-]?\d+(?:\.\d+)?",
    "numeric": r"[+-]?\d+(?:\.\d+)?",
    "bigint": r"[+-]?\d+",
    "int": r"[+-]?\d+",
}


def spark_type(type_name: str) -> str:
    """Resolve a standard type name to its Spark type; other names pass through unchanged."""
    return STANDARD_TYPES.get(type_name.lower(), type_name)


def safe_cast(column: ColumnOrName, type_name: str) -> Column:
    """Cast using Spark's rules, returning null for values that cannot be cast."""
    return to_column(column).try_cast(spark_type(type_name))


def cast_if_matches(text: Column, pattern: str, type_name: str) -> Column:
    """Apply :func:`safe_cast` if the string fully matches ``pattern``; otherwise return null."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), safe_cast(text, type_name))


def parse_text(text: ColumnOrName, type_name: str) -> Column:
    """Trim a string and strictly parse it as a standard type, returning null if it is invalid.

    A plain cast also accepts ``1e3`` and ``NaN`` as numbers and ``2024`` as a timestamp. In dirty
    data these are usually errors, so they become null here.
    """
    if type_name not in TYPE_PATTERNS:
        raise ValueError(
            f"cannot parse text as {type_name!r}; use one of {list(TYPE_PATTERNS)}"
        )
    return cast_if_matches(F.trim(to_column(text)), TYPE_PATTERNS[type_name], type_name)


def bool_to_text(flag: ColumnOrName) -> Column:
    """Cast a boolean to ``'true'`` or ``'false'``, preserving nulls."""
    return to_column(flag).cast("boolean").cast("string")
