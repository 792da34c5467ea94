"""Helpers for applying Arrow functions to text in size-bounded batch slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Processing a text uses tens of times its size in memory, so cap how much a task handles at once.
SLICE_BYTES = 2 << 20

Columns = Mapping[str, Any]


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch slice; it returns any number of rows as a mapping of columns.

    Null strings are replaced with empty strings before ``func`` is called.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch):
                yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)

    return df.mapInArrow(apply, schema)


def map_texts(
    text: Column, func: Callable[[pa.StringArray], Columns], schema: str
) -> Column:
    """Return a struct column computed by ``func`` from each text, treating null as empty."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(texts: pa.Array) -> pa.Array:
        chunks = _split_batch(pa.record_batch({"text": texts}))
        results = [
            pa.RecordBatch.from_pydict(func(chunk["text"]), arrow_schema)
            for chunk in chunks
        ]
        return pa.concat_arrays([result.to_struct_array() for result in results])

    return F.arrow_udf(apply, schema)(text.cast("string"))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices that exceed SLICE_BYTES by less than one row."""
    row_bytes = np.zeros(batch.num_rows, np.int64)
    for index, field in enumerate(batch.schema):
        if field.type in (pa.string(), pa.large_string()):
            texts = batch[index].cast(pa.string())
            texts = texts.fill_null("") if texts.null_count else texts
            batch = batch.set_column(index, field.name, texts)
            row_bytes += pc.binary_length(texts).to_numpy()
    slice_starts = np.unique(
        sizes_to_offsets(row_bytes)[:-1] // SLICE_BYTES, return_index=True
    )[1]
    for start, end in pairwise([*slice_starts, batch.num_rows]):
        yield batch.slice(start, end - start)
    # Python workers are reused across tasks and would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()
