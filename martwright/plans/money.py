"""Exact aggregation of monetary amounts.

Models output dollars but sum integer cents: Spark sums integers about twice as fast as decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from martwright.columns import ColumnOrName, to_column

MONEY_TYPE = "decimal(28,2)"

# The result type when staging converts 32-bit cents to dollars.
_NARROW_DOLLARS_TYPE = DecimalType(13, 2)


def convert_amount_to_cents(payments: DataFrame) -> DataFrame:
    """Replace the staged dollar ``amount`` column with ``cents``.

    32-bit amounts are cast to bigint, since overflowing a 64-bit sum takes over four billion
    maximum values. Just two wider amounts could overflow it, so those remain decimal.
    """
    is_narrow = payments.schema["amount"].dataType == _NARROW_DOLLARS_TYPE
    cents = (F.col("amount") * 100).cast("bigint" if is_narrow else "decimal(28,0)")
    return payments.withColumn("cents", cents).drop("amount")


def cents_to_dollars(cents: ColumnOrName) -> Column:
    """Convert cents to dollars without losing precision."""
    return (to_column(cents) * F.expr("0.01")).cast(MONEY_TYPE)


def total(cents: ColumnOrName) -> Column:
    """Sum cents and convert to dollars, returning null if there are no non-null values."""
    return cents_to_dollars(F.sum(to_column(cents)))


def sum_dollars_or_zero(cents: ColumnOrName) -> Column:
    """Sum cents and convert to dollars, returning 0 if there are no non-null values."""
    return F.zeroifnull(total(cents))
