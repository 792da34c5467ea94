"""Arithmetic, histogram buckets and distances."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.columns import ColumnOrName, to_column

# Spherical Earth radius and conversion factors from miles to each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def safe_add(*terms: ColumnOrName) -> Column:
    """Sum the terms, treating nulls as 0 so that the result is never null."""
    if not terms:
        raise ValueError("there is nothing to add")
    return reduce(add, (F.coalesce(to_column(term), F.lit(0)) for term in terms))


def width_bucket(
    value: ColumnOrName,
    low: Column | float,
    high: Column | float,
    num_buckets: Column | int,
) -> Column:
    """Return the value's 1-based bucket in an equal-width histogram from ``low`` to ``high``.

    Lower bounds are inclusive. Values below ``low`` return 0, and values at or above ``high``
    return ``num_buckets + 1``. Decimals and integers are bucketed exactly, whereas Spark's
    built-in function uses floating point and places 0.29 below a boundary at 0.29.
    """
    value = to_column(value)
    low, high = (
        b if isinstance(b, Column) else F.lit(Decimal(str(b))) for b in (low, high)
    )
    approximate = F.width_bucket(value, low, high, F.lit(num_buckets))
    scaled = (value - low) * F.lit(num_buckets).cast("decimal(10,0)")
    span = high - low
    in_range = (
        value.between(F.least(low, high), F.greatest(low, high))
        & approximate.isNotNull()
    )
    exact = (scaled - scaled % span) / span + 1
    is_exact = F.typeof(scaled % span).startswith("decimal") & in_range
    return F.when(is_exact, exact.cast("int")).otherwise(approximate.cast("int"))


def haversine_distance(
    lat1: ColumnOrName,
    lon1: ColumnOrName,
    lat2: ColumnOrName,
    lon2: ColumnOrName,
    unit: str = "mi",
) -> Column:
    """Return the great-circle distance, in ``mi`` or ``km``, between two points given in degrees.

    The result is null if any coordinate is null or non-finite, and is never NaN.
    """
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unknown unit {unit!r}; use one of {list(UNITS_PER_MILE)}")
    lat1, lon1, lat2, lon2 = (
        to_column(c).cast("double") for c in (lat1, lon1, lat2, lon2)
    )
    cos_lat_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    haversine = _haversine(lat1, lat2) + cos_lat_product * _haversine(lon1, lon2)
    # Floating-point error can push the term just outside the domain of sqrt and asin.
    clamped = F.when(~F.isnan(haversine) & haversine.isNotNull(), _clamp(haversine))
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(clamped)) * UNITS_PER_MILE[unit]


def _haversine(start: Column, end: Column) -> Column:
    return F.pow(F.sin(F.radians(end / 2 - start / 2)), 2)


def _clamp(value: Column) -> Column:
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))
