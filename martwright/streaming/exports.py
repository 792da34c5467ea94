"""Streaming ingestion of CSV exports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from martwright.session import run_concurrently
from martwright.sinks.seeds import LOADED_FILES_TABLE, sort_lines
from martwright.sinks.warehouse import Warehouse
from martwright.sources.csv import CsvFolder
from martwright.streaming.delivery import MicroBatch, start_streaming_load


def ingest_exports(
    warehouse: Warehouse,
    folder: CsvFolder,
    table_schemas: Mapping[str, str],
    schema: str = "raw",
    every: str | None = None,
) -> StreamingQuery:
    """Append each new file to its table, quarantine rejected lines and record the file as loaded.

    Files already loaded by :func:`martwright.sinks.seeds.load_seeds` are skipped.
    """
    loaded_files_table = f"{schema}.{LOADED_FILES_TABLE}"

    def process_batch(batch: MicroBatch) -> None:
        seeded_files = None
        if warehouse.is_table(loaded_files_table):
            seeded_files = warehouse.read(loaded_files_table).where("NOT streamed")
        with sort_lines(
            batch.rows, table_schemas, streamed=True, except_files=seeded_files
        ) as outputs:
            append_tasks = (
                partial(batch.append, f"{schema}.{table}", df)
                for table, df in outputs.items()
            )
            run_concurrently(warehouse.spark, append_tasks)

    return start_streaming_load(
        warehouse,
        f"{schema}_exports",
        folder.stream(warehouse.spark),
        process_batch,
        every,
    )
