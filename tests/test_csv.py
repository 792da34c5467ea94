"""Tests for CSV ingestion: every line after the header is either loaded or quarantined.

The malformed lines are synthetic test data.
"""

import csv
import gzip
import random
from datetime import date

import pytest

from martwright.sinks.seeds import infer_seed_tables, load_inferred_seeds, load_seeds
from martwright.sources.csv import CsvFolder
from tests.support import assert_rows, settings

TABLES = {"notes": "id bigint, day date, text string"}


@pytest.fixture
def exports(tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    return folder


def test_malformed_lines_are_quarantined_with_reject_reason(warehouse, exports):
    reject_reasons = {
        "": "empty_line",
        '1,,"open': "bad_quoting",
        '1,,in"side': "bad_quoting",
        "1,": "field_count",
        "1,,,": "field_count",
        " 1,,": "bad_value",
        "9223372036854775808,,": "bad_value",
        "1,2023-02-29,": "bad_value",
        "id,day,text": "bad_value",
    }
    lines = [
        "0,,a header that looks like data",
        '"-1","2024-02-29",""',
        ",,NULL",
        *reject_reasons,
    ]
    (exports / "notes.csv").write_text("\n".join(lines))
    (exports / "a+b 50%.csv").write_text("header\nline\n")
    (exports / "notes.txt").write_text("not\nan export\n")
    load_seeds(warehouse, CsvFolder(str(exports)), TABLES)
    assert_rows(
        warehouse.read("raw.notes"), (-1, date(2024, 2, 29), None), (None, None, "NULL")
    )
    quarantine_df = warehouse.read("raw.rejected_lines").select(
        "line_text", "reject_reason"
    )
    assert_rows(quarantine_df, *reject_reasons.items(), ("line", "unknown_table"))
    loaded_files_df = warehouse.read("raw.loaded_files").drop("streamed")
    assert_rows(
        loaded_files_df,
        ("notes.csv", "notes", 2, len(reject_reasons)),
        ("a+b 50%.csv", "a+b 50%", 0, 1),
    )


def test_csv_round_trip_with_split_and_gzipped_files(spark, warehouse, exports):
    texts = ['"', '""', ",", '","', " é🥪 ", "back\\slash", '"long, ' * 5_000]
    rows = [(i, date(2024, 1, 1), texts[i % len(texts)]) for i in range(30)]
    openers = {
        "notes_1.csv": open,
        "notes_2.csv": open,
        "notes_2024-01.csv.gz": gzip.open,
    }
    for name, opener in openers.items():
        with opener(exports / name, "wt", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows([("id", "day", "text"), *rows])
    warehouse.replace_table("raw.notes", spark.range(1))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 50_000}):
        load_seeds(warehouse, CsvFolder(str(exports)), TABLES)
    assert_rows(warehouse.read("raw.notes"), *rows * 3)
    assert warehouse.read("raw.rejected_lines").isEmpty()


def fields_by_hand(line):
    """Parse a CSV line with a reference state machine; return None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "quoted" if state == "quoted" else "bare"
    return None if state == "quoted" else fields


def test_random_lines_in_small_partitions_match_reference_parser(
    spark, warehouse, exports
):
    rng = random.Random(3)
    lines = ["".join(rng.choices('"",,é\r', k=rng.randrange(8))) for _ in range(1_500)]
    (exports / "pairs.csv").write_bytes(
        "".join(f"{line}\r\n" for line in ["", *lines]).encode()
    )
    folder = CsvFolder(str(exports), line_sep="\r\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 499}):
        load_seeds(warehouse, folder, {"pairs": "a string, b string"})
    valid_rows = [
        fields for fields in map(fields_by_hand, lines) if fields and len(fields) == 2
    ]
    assert_rows(
        warehouse.read("raw.pairs"), *((a or None, b or None) for a, b in valid_rows)
    )
    assert warehouse.read("raw.rejected_lines").count() == len(lines) - len(valid_rows)


def test_schema_is_inferred_from_all_table_files(warehouse, exports):
    (exports / "prices_1.csv").write_text(
        "id,price,since,zip,unit price\n1,2,2024-01-01,01234,\n"
    )
    (exports / "prices_2.csv").write_text(
        "id,price,since,zip,unit price\n2,2.5,,98765,\n"
    )
    folder = CsvFolder(str(exports))
    load_inferred_seeds(warehouse, folder, {"zip": "string"})
    prices_df = warehouse.read("raw.prices")
    assert [dtype for _, dtype in prices_df.dtypes] == [
        "bigint",
        "double",
        "date",
        "string",
        "string",
    ]
    assert_rows(
        prices_df,
        (1, 2.0, date(2024, 1, 1), "01234", None),
        (2, 2.5, None, "98765", None),
    )


def test_infers_timestamp_and_boolean_types(spark, exports):
    (exports / "t.csv").write_text(
        "seen,active\n2024-01-01,TRUE\n2024-01-01 08:00:00.5,false\n"
    )
    inferred = infer_seed_tables(spark, CsvFolder(str(exports)))
    assert inferred.tables == {"t": "`seen` timestamp_ntz, `active` boolean"}


def test_rejects_tables_with_invalid_or_mismatched_headers(spark, warehouse, exports):
    invalid_headers = {
        "blank": ["a,"],
        "broken": ['a,"b'],
        "narrower": ["a,b", "a"],
        "renamed": ["id,city", "id,name"],
        "twice": ["a,A"],
    }
    for name, headers in {**invalid_headers, "fine": ["a,b", '"a",b']}.items():
        for i, header in enumerate(headers):
            (exports / f"{name}_{i}.csv").write_text(f"{header}\n1,2\n{header}\n")
    warehouse.replace_table("raw.renamed", spark.range(1))
    assert load_inferred_seeds(warehouse, CsvFolder(str(exports))).refused == list(
        invalid_headers
    )
    assert_rows(warehouse.read("raw.renamed"), (0,))
    assert_rows(warehouse.read("raw.fine"), (1, 2), (1, 2))
    reason_counts_df = (
        warehouse.read("raw.rejected_lines").groupBy("reject_reason").count()
    )
    assert_rows(reason_counts_df, ("repeated_header", 2), ("unknown_table", 14))


def test_types_can_be_overridden_per_table(spark, exports):
    for name in "abc":
        (exports / f"{name}.csv").write_text("id,n\n1,2\n")
    overrides = {"a.id": "string", "n": "float", "c.n": "int"}
    assert infer_seed_tables(spark, CsvFolder(str(exports)), overrides).tables == {
        "a": "`id` string, `n` double",
        "b": "`id` bigint, `n` double",
        "c": "`id` bigint, `n` int",
    }


def test_table_per_file_loads_dated_files_separately(spark, warehouse, exports):
    for day in (1, 2):
        (exports / f"visits_2024010{day}.csv").write_text(f"day\n{day}\n")
    assert CsvFolder(str(exports)).table_names(spark) == ["visits"]
    folder = CsvFolder(str(exports), table_per_file=True)
    schemas = dict.fromkeys(folder.table_names(spark), "day int")
    load_seeds(
        warehouse, folder, schemas, schema_overrides={"visits_20240102": "recent"}
    )
    assert_rows(warehouse.read("raw.visits_20240101"), (1,))
    assert_rows(warehouse.read("recent.visits_20240102"), (2,))
