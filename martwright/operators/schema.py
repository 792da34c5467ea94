"""Schema evolution: reconcile a stored table's schema with that of an incoming batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
)

from martwright.columns import to_column

SCHEMA_CHANGE_MODES = ("ignore", "append_new_columns")
MAX_DECIMAL_DIGITS = 38

# The decimal precision needed to read each integer type; Parquet stores at least 32 bits.
_INTEGER_DIGITS = {ByteType(): 10, ShortType(): 10, IntegerType(): 10, LongType(): 20}

# Each type can be widened losslessly to any later type in the same chain.
_LOSSLESS_CHAINS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (ByteType(), ShortType(), IntegerType(), DoubleType()),
    (FloatType(), DoubleType()),
    (DateType(), TimestampNTZType()),
)


class LossyTypeChange(TypeError):
    """Raised when a column's stored and incoming types have no lossless common type."""


def find_wider_type(stored: DataType, incoming: DataType) -> DataType | None:
    """Return a type that represents both types losslessly, or ``None`` if there is none."""
    if stored.simpleString() == incoming.simpleString() or incoming == NullType():
        return stored
    for chain in _LOSSLESS_CHAINS:
        if stored in chain and incoming in chain:
            return max(stored, incoming, key=chain.index)
    decimals = [_as_decimal(stored), _as_decimal(incoming)]
    if None in decimals:
        return None
    scale = max(decimal.scale for decimal in decimals)
    precision = scale + max(decimal.precision - decimal.scale for decimal in decimals)
    return DecimalType(precision, scale) if precision <= MAX_DECIMAL_DIGITS else None


def evolve_schema(
    stored: StructType, incoming: StructType, on_schema_change: str = "ignore"
) -> StructType:
    """Return the schema that a stored table needs to load an incoming batch without loss.

    Stored columns are never dropped, and are widened where the incoming type is wider. New
    columns are appended in ``append_new_columns`` mode and ignored otherwise.
    """
    if on_schema_change not in SCHEMA_CHANGE_MODES:
        raise ValueError(f"on_schema_change must be one of {SCHEMA_CHANGE_MODES}")
    incoming_fields = {field.name.lower(): field for field in incoming}
    fields = []
    for field in stored:
        incoming_type = incoming_fields.pop(field.name.lower(), field).dataType
        common_type = find_wider_type(field.dataType, incoming_type)
        if common_type is None:
            raise LossyTypeChange(
                f"column {field.name} is stored as {field.dataType.simpleString()} "
                f"and cannot take {incoming_type.simpleString()} without loss"
            )
        fields.append(StructField(field.name, common_type))
    if on_schema_change == "append_new_columns":
        fields += [
            StructField(field.name, field.dataType)
            for field in incoming_fields.values()
        ]
    return StructType(fields)


def conform_to_schema(
    df: DataFrame, schema: StructType, fill_missing: bool = True
) -> DataFrame:
    """Align column names, order and types with ``schema``, dropping extra columns.

    Missing columns are added as nulls, or omitted if ``fill_missing`` is false.
    """
    existing_names = {name.lower(): name for name in df.columns}
    columns = []
    for field in schema:
        name = existing_names.get(field.name.lower())
        if name is not None or fill_missing:
            value = F.lit(None) if name is None else to_column(name)
            columns.append(value.cast(field.dataType).alias(field.name))
    return df.select(columns)


def _as_decimal(data_type: DataType) -> DecimalType | None:
    if data_type in _INTEGER_DIGITS:
        return DecimalType(_INTEGER_DIGITS[data_type], 0)
    return data_type if isinstance(data_type, DecimalType) else None
