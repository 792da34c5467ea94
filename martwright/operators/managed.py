"""Identity and default columns that a stored table has in addition to its model's columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from martwright.columns import Expression, Names, to_column, to_expression, to_names
from martwright.functions.casts import spark_type
from martwright.operators.ordering import add_row_number

_POSITION = "_position"


@dataclass(frozen=True)
class Identity:
    """A gapless sequence of ids."""

    start: int = 1
    step: int = 1

    def __post_init__(self) -> None:
        if self.step == 0:
            raise ValueError("the step of an identity cannot be 0")


@dataclass(frozen=True)
class ManagedColumn:
    """A column that is populated on insert and never updated by a merge.

    Its value is the next ``identity`` value, ``default`` (a column or SQL expression), or null.
    """

    name: str
    type: str
    default: Expression | None = None
    identity: Identity | None = None

    def __post_init__(self) -> None:
        if self.identity and self.default is not None:
            raise ValueError(f"{self.name} cannot have both an identity and a default")


def add_managed_columns(
    df: DataFrame,
    managed_columns: Sequence[ManagedColumn],
    order_by: Names = (),
    stored: DataFrame | None = None,
) -> DataFrame:
    """Append the managed columns to rows that are about to be inserted.

    Identity values are assigned in ``order_by`` order, with the other columns as tie-breakers so
    that they are deterministic. They continue from the last id in ``stored``, if given.
    """
    conflicts = {column.name.lower() for column in managed_columns} & set(
        map(str.lower, df.columns)
    )
    if conflicts:
        raise ValueError(
            f"the rows already have the managed columns {sorted(conflicts)}"
        )
    if has_identity(managed_columns):
        sortable_cols = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
        sort_keys = to_names(order_by) or sortable_cols
        df = add_row_number(df, _POSITION, sort_keys, start=0, tie_break=sortable_cols)
    new_cols = []
    for column in managed_columns:
        if column.identity:
            value = _next_id(column, stored) + F.col(_POSITION) * column.identity.step
        else:
            value = (
                F.lit(None) if column.default is None else to_expression(column.default)
            )
        new_cols.append(value.cast(spark_type(column.type)).alias(column.name))
    return df.select("*", *new_cols).drop(_POSITION)


def drop_managed_columns(
    df: DataFrame, managed_columns: Sequence[ManagedColumn]
) -> DataFrame:
    """Return the DataFrame without its managed columns."""
    return df.drop(*(column.name for column in managed_columns))


def has_identity(managed_columns: Sequence[ManagedColumn]) -> bool:
    """Return whether any managed column is an identity column."""
    return any(column.identity for column in managed_columns)


def _next_id(column: ManagedColumn, stored: DataFrame | None) -> int:
    identity = column.identity
    agg_func = F.max if identity.step > 0 else F.min
    last_id = (
        None
        if stored is None
        else stored.agg(agg_func(to_column(column.name))).first()[0]
    )
    return identity.start if last_id is None else last_id + identity.step
