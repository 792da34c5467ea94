"""Deterministic partitioning of wide rows into key ranges of roughly equal byte size."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.storage import pinned

MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 20

# Small inputs are still split into MIN_RANGES ranges, provided each gets at least MIN_RANGE_BYTES.
MIN_RANGES, MIN_RANGE_BYTES = 64, 512 << 10

_HASH_RANGE = 2**53


def compute_range_boundaries(
    df: DataFrame, key: Column, size: Column, range_bytes: int
) -> list[int]:
    """Return the sorted, inclusive integer upper bounds of all key ranges except the last.

    ``repartitionByRange`` balances row counts using a random sample. This function samples rows by
    key hash, weighted by size, so the boundaries depend only on the data and not on its
    partitioning or the cluster. At most about a million keys are collected to the driver.
    """
    with pinned(df.select(key.alias("key"), (size + 1).alias("size"))) as sizes:
        total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
        min_ranges = min(MIN_RANGES, total_bytes // MIN_RANGE_BYTES)
        n_ranges = min(
            max(math.ceil(total_bytes / range_bytes), min_ranges), MAX_RANGES
        )
        if n_ranges < 2:
            return []
        probability = F.col("size") * (n_ranges * SAMPLES_PER_RANGE / total_bytes)
        sample = sizes.where(
            F.pmod(F.xxhash64("key"), F.lit(_HASH_RANGE)) < probability * _HASH_RANGE
        )
        keys = sorted(sample.agg(F.collect_set("key")).first()[0])
    step = max(1, round(len(keys) / n_ranges))
    return keys[step - 1 : -1 : step]


def with_range_id(
    df: DataFrame, name: str, key: Column, boundaries: list[int]
) -> DataFrame:
    """Add the number of boundaries below each row's key, using a Spark-compiled binary search."""
    df = df.withColumn(name, F.lit(0))
    range_id = F.col(name)
    for bit in reversed(range(len(boundaries).bit_length())):
        pivot = F.get(
            boundary_array(boundaries[2**bit - 1 :: 2 ** (bit + 1)]), range_id
        )
        df = df.withColumn(name, 2 * range_id + F.when(pivot < key, 1).otherwise(0))
    return df


def boundary_array(boundaries: list[int]) -> Column:
    """Return the boundaries as an array column that the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(boundaries)), "array<bigint>")
