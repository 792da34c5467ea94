"""Joins and filters that avoid shuffling text columns and prevent skew from hot keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.columns import to_column

MAX_BROADCAST_MARKS = 2_000_000


def join_lookup(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Join a wide DataFrame to ``lookup_df``, a materialized table of a few numbers per key.

    Triggers a count of ``lookup_df``. With at most MAX_BROADCAST_MARKS rows it is broadcast to
    avoid shuffling ``df``; larger tables use a shuffle join. The column order of ``df`` is kept.
    """
    can_broadcast = lookup_df.count() <= MAX_BROADCAST_MARKS
    joined_df = df.join(
        F.broadcast(lookup_df) if can_broadcast else lookup_df, key, how
    )
    lookup_cols = joined_df.columns[len(df.columns) :]
    return joined_df.select(*map(to_column, [*df.columns, *lookup_cols]))


def prune_singleton_keys(df: DataFrame, key: str, *tiebreakers: str) -> DataFrame:
    """Keep all rows with a duplicate integer key and drop nearly all others, in one shuffle.

    Rows are range-partitioned by the key and ``tiebreakers``, which spreads a hot key over many
    tasks, and then sorted. A row is kept if an adjacent row has the same key, or if it is at a
    batch boundary, where a duplicate cannot be ruled out. The input is scanned twice.
    """

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            maybe_duplicate = np.concatenate([[True], keys[1:] == keys[:-1], [True]])
            yield batch.filter(maybe_duplicate[1:] | maybe_duplicate[:-1])

    sorted_df = df.repartitionByRange(key, *tiebreakers).sortWithinPartitions(key)
    return sorted_df.mapInArrow(filter_batches, df.schema)
