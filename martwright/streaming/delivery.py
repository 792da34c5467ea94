"""Exactly-once writes of streaming micro-batches to warehouse tables.

Spark replays an unfinished micro-batch with the same id and the same rows. Every write is labeled
with that id and is skipped if its table already has the label, so a batch that writes to several
tables can safely be interrupted between any two of them.

Running totals are kept in the tables rather than in a state store. Data may arrive arbitrarily
late, so no watermark could expire the state without dropping rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.sinks.warehouse import DEFAULT_LABEL, Warehouse
from martwright.sources.tables import UNLIMITED_FILE_AGE_OPTIONS

# Number of loads between checks for whether a table needs compaction.
LOADS_PER_COMPACTION_CHECK = 8


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table with one row per key, updated by appending partial aggregates instead of rewriting.

    The partial aggregates are stored in :attr:`parts`, and ``name`` is a view that merges them by
    key using the SQL aggregates in ``combine``, which must be commutative and associative. The
    table is compacted once the appended loads exceed half the size of the base load, so total
    bytes written scale with the incoming data rather than the table size.
    """

    name: str
    keys: Sequence[str]
    combine: Mapping[str, str]

    @property
    def parts(self) -> str:
        """The name of the backing table."""
        return f"{self.name}_parts"

    def fold(self, df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""
        return df.groupBy(*self.keys).agg(*map(F.expr, self._aggregates()))

    def publish(self, warehouse: Warehouse) -> None:
        """Create the view if it is missing from the catalog and the backing table exists."""
        if warehouse.exists(self.name) or not warehouse.is_table(self.parts):
            return
        columns = ", ".join([*self.keys, *self._aggregates()])
        query = f"SELECT {columns} FROM {warehouse.qualified(self.parts)} GROUP BY ALL"
        warehouse.replace_view(self.name, query)

    def compact(self, warehouse: Warehouse) -> None:
        """Rewrite the backing table with one merged row per key."""
        merged_df = self.fold(warehouse.read(self.parts))
        warehouse.replace_table(self.parts, merged_df, warehouse.last_label(self.parts))

    def add(
        self, warehouse: Warehouse, df: DataFrame, label: str = DEFAULT_LABEL
    ) -> None:
        """Append partial aggregates and compact the table if needed."""
        warehouse.append(self.parts, self.fold(df), label)
        base_load, *appended_loads = warehouse.loads(self.parts)
        if appended_loads and len(appended_loads) % LOADS_PER_COMPACTION_CHECK == 0:
            if (
                2 * sum(load.usage().bytes for load in appended_loads)
                > base_load.usage().bytes
            ):
                self.compact(warehouse)

    def _aggregates(self) -> list[str]:
        return [
            f"{aggregate} AS {column}" for column, aggregate in self.combine.items()
        ]


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent writes."""

    rows: DataFrame
    warehouse: Warehouse
    label: str

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table unless this batch was already written to it."""
        if not self.warehouse.has_load(table, self.label):
            self.warehouse.append(table, df, self.label)

    def accumulate(self, table: MergeOnReadTable, df: DataFrame) -> None:
        """Append partial aggregates to a merge-on-read table unless already written."""
        if not self.warehouse.has_load(table.parts, self.label):
            table.add(self.warehouse, df, self.label)
        table.publish(self.warehouse)


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, **options: str
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders using an explicit schema.

    Files are read regardless of age. ``options`` are passed to Spark's file source;
    ``maxBytesPerTrigger`` splits a backlog into batches.
    """
    options = {"recursiveFileLookup": "true", **UNLIMITED_FILE_AGE_OPTIONS, **options}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def start_streaming_load(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start running ``process_batch`` on each micro-batch, resuming from ``name``'s checkpoint.

    The query stops once it has caught up, unless ``every`` sets a trigger interval such as
    ``"1 minute"``. The checkpoint is stored in the warehouse so it shares the tables' lifecycle.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.queryName(warehouse.prefix + name)
        .foreachBatch(
            lambda df, batch_id: process_batch(
                MicroBatch(df, warehouse, f"{name}_{batch_id}")
            )
        )
        .option("checkpointLocation", (warehouse.root / "_progress" / name).path)
        .trigger(**trigger)
        .start()
    )
