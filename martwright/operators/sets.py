"""Set operations on DataFrames: union, except and intersect."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from martwright.columns import to_column
from martwright.functions.casts import spark_type
from martwright.operators.schema import (
    LossyTypeChange,
    conform_to_schema,
    find_wider_type,
)

SOURCE_COLUMN = "_source_relation"
IN_FIRST, IN_SECOND = "_in_first", "_in_second"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns, keeping duplicates.

    The unions form a balanced tree, which keeps query planning fast for thousands of inputs.
    """
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there are no tables to stack")
    if len(dfs) == 1:
        return dfs[0]
    midpoint = len(dfs) // 2
    return union_all(dfs[:midpoint]).unionByName(union_all(dfs[midpoint:]))


def union_relations(
    relations: Mapping[str, DataFrame],
    *,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    column_override: Mapping[str, str] | None = None,
    source_column: str = SOURCE_COLUMN,
) -> DataFrame:
    """Union named tables with different schemas, prepending a column with each row's source table.

    Columns are matched by case-insensitive name, ordered by first appearance, and filled with null
    where missing. Unless ``column_override`` sets its type, each column is widened to a lossless
    common type, or cast to string if it is a string in any table.

    Raises:
        LossyTypeChange: A column has no lossless common type and no override.
    """
    if include and exclude:
        raise ValueError(
            "give either columns to include or columns to exclude, not both"
        )
    included = {name.lower() for name in include}
    excluded = {name.lower() for name in exclude}
    overrides = {
        name.lower(): DataType.fromDDL(spark_type(type_name))
        for name, type_name in (column_override or {}).items()
    }
    output_fields: dict[str, StructField] = {}
    for field in (field for df in relations.values() for field in df.schema):
        name = field.name.lower()
        if name not in excluded and (name in included or not included):
            existing = output_fields.get(name, field)
            common_type = (
                overrides[name] if name in overrides else _common_type(existing, field)
            )
            output_fields[name] = StructField(existing.name, common_type)
    if not output_fields:
        raise ValueError(f"no column of {list(relations)} is left to stack")
    schema = StructType(list(output_fields.values()))
    return union_all(
        conform_to_schema(df, schema).select(F.lit(name).alias(source_column), "*")
        for name, df in relations.items()
    )


def flag_row_membership(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return the distinct rows of two DataFrames with IN_FIRST and IN_SECOND flags.

    Columns are matched by position and nulls compare equal. Spark's built-in set operators join
    the raw rows, which sends all duplicates of a row to one task. This uses partial aggregation to
    deduplicate them before a single shuffle.
    """
    tagged = first.withColumn("_side", F.lit(True)).union(
        second.withColumn("_side", F.lit(False))
    )
    return tagged.groupBy(*map(to_column, first.columns)).agg(
        F.bool_or("_side").alias(IN_FIRST), F.bool_or(~F.col("_side")).alias(IN_SECOND)
    )


def except_distinct(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return the distinct rows of ``first`` that are not in ``second``."""
    return (
        flag_row_membership(first, second)
        .where(~F.col(IN_SECOND))
        .drop(IN_FIRST, IN_SECOND)
    )


def intersect_distinct(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return the distinct rows that are in both DataFrames."""
    in_both = F.col(IN_FIRST) & F.col(IN_SECOND)
    return flag_row_membership(first, second).where(in_both).drop(IN_FIRST, IN_SECOND)


def _common_type(first: StructField, second: StructField) -> DataType:
    types = first.dataType, second.dataType
    if StringType() in types:
        return StringType()
    common_type = find_wider_type(*types) or find_wider_type(*reversed(types))
    if common_type is None:
        type_names = " and ".join(data_type.simpleString() for data_type in types)
        raise LossyTypeChange(
            f"column {first.name} comes as {type_names}; give it an override"
        )
    return common_type
