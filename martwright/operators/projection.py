"""Projections derived from a DataFrame's schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martwright.columns import quote, to_column
from martwright.functions.casts import safe_cast


def star(
    df: DataFrame,
    exclude: Iterable[str] = (),
    *,
    relation_alias: str | None = None,
    prefix: str = "",
    suffix: str = "",
) -> list[Column]:
    """Return the DataFrame's columns in order, for use in ``select`` or ``groupBy``.

    Names in ``exclude`` are matched case-insensitively and omitted; unknown names are ignored.
    ``relation_alias`` qualifies the columns, for use after a join with ``df.alias(...)``.
    """
    excluded = {name.lower() for name in exclude}
    qualifier = f"{quote(relation_alias)}." if relation_alias else ""
    return [
        F.col(qualifier + quote(name)).alias(prefix + name + suffix)
        for name in df.columns
        if name.lower() not in excluded
    ]


def empty_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column; whitespace is preserved."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: F.nullif(to_column(name), F.lit("")) for name in string_cols}
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns to standard or Spark types; values that fail to cast become null."""
    return df.withColumns(
        {name: safe_cast(name, type_name) for name, type_name in types.items()}
    )
