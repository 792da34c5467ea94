"""Single-pass approximate aggregations that shuffle only fixed-size sketches.

Sketches are merged in two stages, so no task has to read a sketch from every input partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from martwright.columns import to_column

MERGE_GROUPS = 256

# 2^16 retained hashes give a relative standard error of 0.4%, and exact counts below that number.
DISTINCT_SKETCH_BITS = 16


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with exact ``n_rows`` and ``n_nulls``, plus ``approx_distinct``.

    The distinct count is estimated with a theta sketch, which depends only on the set of non-null
    values and is unaffected by row order, duplicates or partitioning.
    """
    partial_aggs = [F.count("*").alias("rows")]
    profiles = []
    for index, name in enumerate(df.columns):
        column = to_column(name)
        nulls_col = f"nulls_{index}"
        sketch_col = f"sketch_{index}"
        value_hash = F.when(column.isNotNull(), F.xxhash64(column))
        partial_aggs += [
            (F.count("*") - F.count(column)).alias(nulls_col),
            F.theta_sketch_agg(value_hash, DISTINCT_SKETCH_BITS).alias(sketch_col),
        ]
        estimate = F.theta_sketch_estimate(
            F.theta_union_agg(sketch_col, DISTINCT_SKETCH_BITS)
        )
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.zeroifnull(F.sum("rows")).alias("n_rows"),
                F.zeroifnull(F.sum(nulls_col)).alias("n_nulls"),
                estimate.alias("approx_distinct"),
            )
        )
    merged = (
        _group_for_partial_merge(df)
        .agg(*partial_aggs)
        .agg(F.array(*profiles).alias("profiles"))
    )
    return merged.select(F.inline("profiles"))


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values that account for at least ``min_share`` of a column's non-null rows.

    There are no false negatives, and no value below half of ``min_share`` is returned. The error
    in ``approx_rows`` is at most ``min_share / 8`` of those rows, and ``total_rows`` is exact.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    # A sketch that tracks m values has a count error below 4 / m of the rows.
    max_tracked = F.lit(math.ceil(32 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    value = to_column(column)
    partial_sketches = _group_for_partial_merge(df.where(value.isNotNull())).agg(
        F.call_function("approx_top_k_accumulate", value, max_tracked).alias("sketch"),
        F.count("*").alias("rows"),
    )
    # Group by a constant so that empty input, which has no sketches to combine, yields no rows.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    top_values = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    candidates = merged.select(
        F.inline(top_values).alias(column, "approx_rows"), "total_rows"
    )
    return candidates.where(
        F.col("approx_rows") >= 0.75 * min_share * F.col("total_rows")
    )


def _group_for_partial_merge(df: DataFrame) -> GroupedData:
    return df.groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("_merge_group"))
