"""Shared inputs and helpers for the corpus tests."""

import pyarrow.parquet as pq

from martwright.sources.tables import table_path
from tests.support import arrow_to_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b",
    "x",
    "É é\u00a0ß İ 😀\x00",
    "z" * 300_000,
    "la " * 100_000,
]
PYTHON_OPERATORS = ("EvalPython", "InArrow", "InPandas")


def read_source_rows(data_dir, name, *columns):
    return arrow_to_tuples(
        pq.read_table(table_path(data_dir, name), columns=list(columns))
    )


def collect_rows(df, *columns):
    return arrow_to_tuples(df.select(*columns or df.columns).toArrow())


def shingle_set(words, width=5):
    starts = range(max(1, len(words) - width + 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}
