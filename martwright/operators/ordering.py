"""Window operations over a whole table or over groups of any size.

A standard window sends each group, or the whole table, to one task. Here the rows are first
range-partitioned into blocks of roughly equal size, so a large group spans many blocks. The window
runs within each block, and one summary row per block propagates results across block boundaries.

Blocks are defined by key values, not by the partitions of a particular run, so recomputing a lost
task gives the same result. The input is scanned more than once, mostly for its key columns only:
:func:`martwright.storage.pin` it first if it is expensive to compute or nondeterministic.

Keys always sort ascending with nulls last. The order of rows with equal keys is undefined.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from martwright.columns import Names, to_column, to_names
from martwright.session import get_min_task_rows
from martwright.storage import pin

TARGET_BLOCK_ROWS = 5_000_000
MAX_BLOCKS = 50_000
SAMPLES_PER_BLOCK = 50
MIN_SAMPLES = 5_000

_BLOCK = "_block"
_CARRIED = "_carried"
_TIE = "_tie"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def ascending(keys: Names) -> list[Column]:
    """Return sort expressions in the library's standard order: ascending with nulls last."""
    return [to_column(key).asc_nulls_last() for key in to_names(keys)]


def cluster(df: DataFrame, keys: Names, like: DataFrame | None = None) -> DataFrame:
    """Sort the rows into balanced partitions whose key ranges overlap only at their boundaries.

    ``repartitionByRange`` would recompute all columns for sampling. This samples only the keys,
    from ``like`` if given: a table that is cheaper to read and has a similar key distribution.
    """
    # Break ties by input partition so that even rows with the same key are spread out.
    tie_break = F.hash(F.spark_partition_id())
    sort_keys = [*to_names(keys), _TIE]
    keys_df = (df if like is None else like).select(*map(to_column, to_names(keys)))
    boundaries = _sample_keys(
        keys_df.withColumn(_TIE, tie_break), sort_keys, keys_df.count()
    )[1::2]
    blocks = _RangeBlocks(df.withColumn(_TIE, tie_break), [], sort_keys, boundaries)
    return (
        blocks.partitioned().drop(_BLOCK, _TIE).sortWithinPartitions(*ascending(keys))
    )


def sorts_after(later: DataFrame, earlier: DataFrame, keys: Names) -> bool:
    """Return whether every row of ``later`` sorts at or after every row of ``earlier``."""
    sort_key = _build_sort_key(to_names(keys))
    is_out_of_order = F.col("first") < earlier.agg(F.max(sort_key)).scalar()
    return (
        not later.agg(F.min(sort_key).alias("first")).select(is_out_of_order).first()[0]
    )


def add_row_number(
    df: DataFrame, name: str, order_by: Names, start: int = 1, tie_break: Names = ()
) -> DataFrame:
    """Add a gapless row number in sort order, beginning at ``start``.

    The ``tie_break`` columns order rows with equal keys and are read only once unless there is a
    hot key. Each output partition is one sorted key range, so the result is already clustered for
    writing. If the input changes between scans, this fails rather than assign duplicate numbers.
    """
    blocks = _RangeBlocks.cut(df, [], to_names(order_by), tie_break)
    # The low 33 bits of this id are the row index within a partition, which here is one block.
    row_index = F.monotonically_increasing_id() % 2**33
    numbered = (
        blocks.partitioned()
        .sortWithinPartitions(*ascending([*blocks.order, *to_names(tie_break)]))
        .withColumn(name, start + row_index)
    )
    if blocks.edges:
        offsets = blocks.offsets()
        block_id = F.col(_BLOCK)
        row_number = to_column(name) + F.get(offsets, block_id)
        error = F.raise_error(
            "the rows changed while they were numbered; pin them first"
        )
        is_in_range = row_number < start + F.get(offsets, block_id + 1)
        numbered = numbered.withColumn(
            name, F.when(is_in_range, row_number).otherwise(error)
        )
    return numbered.drop(_BLOCK, _TIE)


def add_running_total(
    df: DataFrame, name: str, column: str, order_by: Names, partition_by: Names = ()
) -> DataFrame:
    """Add the cumulative sum of ``column`` within each group, treating nulls as 0."""
    blocks = _RangeBlocks.cut(df, to_names(partition_by), to_names(order_by))
    value = F.zeroifnull(to_column(column))
    windowed = blocks.stitched(
        name,
        within=F.sum(value).over(
            _cumulative_window(blocks.window(), Window.currentRow)
        ),
        summary=F.sum(value),
        carry=lambda sums, window: F.sum(sums).over(_cumulative_window(window, -1)),
    )
    return windowed.withColumn(name, to_column(name) + F.zeroifnull(_CARRIED)).drop(
        _CARRIED
    )


def add_previous_value(
    df: DataFrame, name: str, column: str, order_by: Names, partition_by: Names = ()
) -> DataFrame:
    """Add the last non-null value of ``column`` from the preceding rows in each row's group."""
    blocks = _RangeBlocks.cut(df, to_names(partition_by), to_names(order_by))
    value = to_column(column)
    if to_names(order_by) == [column]:
        last_in_block = F.max(value)
    else:
        last_in_block = F.max_by(
            value, F.when(value.isNotNull(), _build_sort_key(blocks.order))
        )
    windowed = blocks.stitched(
        name,
        within=_last_preceding_value(value, blocks.window()),
        summary=last_in_block,
        carry=_last_preceding_value,
    )
    return windowed.withColumn(name, F.coalesce(to_column(name), _CARRIED)).drop(
        _CARRIED
    )


def add_next_row(
    df: DataFrame, name: str, columns: Names, order_by: Names, partition_by: Names = ()
) -> DataFrame:
    """Add a struct of the next row's ``columns``; it is null only for a group's last row."""
    blocks = _RangeBlocks.cut(df, to_names(partition_by), to_names(order_by))
    row = F.struct(*map(to_column, to_names(columns)))
    windowed = blocks.stitched(
        name,
        within=F.lead(row).over(blocks.window()),
        summary=F.min_by(row, _build_sort_key(blocks.order)),
        carry=lambda first_rows, window: F.lead(first_rows).over(window),
    )
    return windowed.withColumn(name, F.coalesce(to_column(name), _CARRIED)).drop(
        _CARRIED
    )


@dataclass(frozen=True)
class _RangeBlocks:
    """A DataFrame split into blocks by key range.

    ``edges`` holds the block boundaries: sorted values of ``group + order``, encoded as JSON.
    """

    rows: DataFrame
    group: list[str]
    order: list[str]
    edges: list[str]

    @classmethod
    def cut(
        cls, df: DataFrame, group: list[str], order: list[str], tie_break: Names = ()
    ) -> _RangeBlocks:
        n_rows = df.count()
        sampled_keys = _sample_keys(df, group + order, n_rows)
        if len(set(sampled_keys)) < len(sampled_keys):
            # A hot key fills about a block or more. Splitting it requires a materialized row id.
            df = pin(df.withColumn(_TIE, F.monotonically_increasing_id()))
            order = [*dict.fromkeys([*order, *to_names(tie_break)]), _TIE]
            sampled_keys = _sample_keys(df, group + order, n_rows)
        return cls(df, group, order, edges=sampled_keys[1::2])

    def placed(self) -> DataFrame:
        """Assign each row its _BLOCK id: the number of boundaries at or below its key.

        This is a binary search that finds one bit of the id per projection, so Spark can generate
        code for it and each row is compared with at most sixteen boundaries.
        """
        df = self.rows.withColumn(_BLOCK, F.lit(0))
        prefix = F.col(_BLOCK)
        for bit in reversed(range(len(self.edges).bit_length())):
            midpoints = self.edges[2**bit - 1 :: 2 ** (bit + 1)]
            in_upper_half = (prefix < len(midpoints)) & self._has_reached(
                midpoints, prefix
            )
            df = df.withColumn(
                _BLOCK, 2 * prefix + F.when(in_upper_half, 1).otherwise(0)
            )
        return df

    def partitioned(self) -> DataFrame:
        """Assign _BLOCK ids and repartition into one partition per block."""
        if not self.edges:
            return self.rows.repartition(1).withColumn(_BLOCK, F.spark_partition_id())
        return self.placed().repartitionById(len(self.edges) + 1, _BLOCK)

    def offsets(self) -> Column:
        """Return a constant array of each block's row offset, followed by the total row count."""
        sizes = dict(self.placed().groupBy(_BLOCK).count().collect())
        totals = accumulate(
            sizes.get(block_id, 0) for block_id in range(len(self.edges) + 1)
        )
        return F.from_json(F.lit(json.dumps([0, *totals])), "array<bigint>")

    def window(self) -> WindowSpec:
        """Return an ordered window partitioned by block and group."""
        block_window = Window.partitionBy(_BLOCK, *map(to_column, self.group))
        return block_window.orderBy(*ascending(self.order))

    def stitched(
        self,
        name: str,
        within: Column,
        summary: Column,
        carry: Callable[[Column, WindowSpec], Column],
    ) -> DataFrame:
        """Add ``within`` as ``name``, and the contribution of the group's other blocks as _CARRIED.

        ``summary`` aggregates a group's rows in one block. ``carry`` combines these summaries
        over an ordered window of the group's blocks.
        """
        df = self.partitioned().withColumn(name, within)
        if not self.edges:
            return df.withColumn(_CARRIED, F.lit(None)).drop(_BLOCK)

        # Only groups that span a boundary need summaries. There are at most two per block, which
        # bounds the size of both the cross-block window and the broadcast.
        group_key = _build_sort_key(self.group)
        summaries = (
            replace(self, rows=self._rows_of_cut_groups())
            .placed()
            .groupBy(_BLOCK, *map(to_column, self.group))
            .agg(summary.alias(_CARRIED))
            .select(
                F.col(_BLOCK).alias("_of_block"), group_key.alias("_of_group"), _CARRIED
            )
        )
        cross_block_window = Window.partitionBy("_of_group").orderBy("_of_block")
        carry_values = summaries.withColumn(
            _CARRIED, carry(F.col(_CARRIED), cross_block_window)
        )
        condition = (F.col(_BLOCK) == F.col("_of_block")) & (
            group_key == F.col("_of_group")
        )
        joined = df.join(F.broadcast(carry_values), condition, "left")
        return joined.drop(_BLOCK, _TIE, "_of_block", "_of_group")

    def _has_reached(self, boundaries: list[str], index: Column) -> Column:
        """Build a condition for whether a row sorts at or after the boundary at ``index``."""
        keys = self.group + self.order
        key_schema = self._comparable_type(keys)
        result = F.lit(True)
        for position, key in reversed(list(enumerate(map(to_column, keys)))):
            field = key_schema[f"value_{position}"]
            bound = F.get(_parse_boundaries(boundaries, StructType([field])), index)[
                field.name
            ]
            result = F.when(bound.eqNullSafe(key), result).otherwise(
                key.isNull() | (bound < key)
            )
        return result

    def _rows_of_cut_groups(self) -> DataFrame:
        if not self.group:
            return self.rows
        boundary_keys = _parse_boundaries(self.edges, self._comparable_type(self.group))
        boundary_groups = self.rows.sparkSession.tvf.explode(boundary_keys).toDF("_cut")
        condition = _build_sort_key(self.group) == F.col("_cut")
        return self.rows.join(F.broadcast(boundary_groups), condition, "left_semi")

    def _comparable_type(self, keys: list[str]) -> StructType:
        return self.rows.select(_build_sort_key(keys)).schema[0].dataType


def _sample_keys(df: DataFrame, keys: list[str], n_rows: int) -> list[str]:
    """Sample sorted keys at half-block intervals, so that every second key is a block boundary.

    There are at most MAX_BLOCKS blocks, and the sample size depends only on the block count.
    Sampling affects only how balanced the blocks are: any boundaries give the same results.
    """
    spark = df.sparkSession
    target_blocks = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / TARGET_BLOCK_ROWS)
    )
    n_blocks = min(
        target_blocks, math.ceil(n_rows / get_min_task_rows(spark)), MAX_BLOCKS
    )
    if n_blocks < 2:
        return []
    fraction = min(1.0, max(MIN_SAMPLES, SAMPLES_PER_BLOCK * n_blocks) / n_rows)
    sample = df.select(*map(to_column, dict.fromkeys(keys))).sample(fraction, seed=0)
    sorted_sample = sample.agg(
        F.sort_array(F.collect_list(_build_sort_key(keys))).alias("keys")
    )

    def get_quantile_key(half_block: Column) -> Column:
        index = (half_block / (2 * n_blocks) * F.size("keys")).cast("int")
        return F.to_json(F.get("keys", index), _LOSSLESS_JSON_OPTIONS)

    half_blocks = F.sequence(F.lit(1), F.lit(2 * n_blocks - 1))
    return sorted_sample.select(F.transform(half_blocks, get_quantile_key)).first()[0]


def _parse_boundaries(boundaries: list[str], schema: StructType) -> Column:
    """Parse the ``schema`` fields of each boundary into an array that Spark constant-folds."""
    return F.from_json(
        F.lit(f"[{','.join(boundaries)}]"), ArrayType(schema), _LOSSLESS_JSON_OPTIONS
    )


def _build_sort_key(keys: list[str]) -> Column:
    """Combine the keys into one struct with the same sort order as :func:`ascending`."""
    fields = []
    for position, key in enumerate(map(to_column, keys)):
        fields += [
            key.isNull().alias(f"null_{position}"),
            key.alias(f"value_{position}"),
        ]
    return F.struct(*fields)


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _last_preceding_value(value: Column, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(_cumulative_window(window, -1))
