"""Tests that WARC archives round-trip, are deterministic and are committed atomically."""

import base64
import gzip
import hashlib
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException

from martwright.llm import jobs
from martwright.llm.warc import WarcOptions, read_warc, write_warc
from martwright.storage import OwnedFolder
from tests.llm.support import read_source_rows, collect_rows
from tests.support import assert_rows

PAGES_SCHEMA = "page_id long, url string, payload binary"
SMALL_FILE_OPTIONS = WarcOptions(shard_bytes=20_000, file_bytes=6_000)


@pytest.fixture
def pages():
    rng = random.Random(6)
    payloads = [b"hot" * 50 if i % 3 else rng.randbytes(900) for i in range(200)]
    return [(i, f"http://example.org/{i}", payloads[i]) for i in range(200)]


def read_warc_files(directory):
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("*.warc.gz"))
    }


def test_files_are_sorted_size_capped_in_manifest_and_deterministic(
    table, pages, tmp_path
):
    first_dir = tmp_path / "100% first"
    second_dir = tmp_path / "second"
    manifest = write_warc(
        table(PAGES_SCHEMA, *pages), str(first_dir), SMALL_FILE_OPTIONS
    ).collect()
    write_warc(
        table(PAGES_SCHEMA, *reversed(pages)).repartition(7),
        str(second_dir),
        SMALL_FILE_OPTIONS,
    )
    files = read_warc_files(first_dir)
    assert files == read_warc_files(second_dir)
    assert 1 < len({entry.shard for entry in manifest}) < len(manifest)
    assert {entry.file: (entry.bytes, entry.sha256) for entry in manifest} == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    assert max(map(len, files.values())) <= SMALL_FILE_OPTIONS.file_bytes
    lines = gzip.decompress(b"".join(files.values())).split(b"\r\n")
    assert [int(line[8:]) for line in lines if line.startswith(b"Page-ID:")] == list(
        range(200)
    )
    assert (
        lines[:2] == [b"WARC/1.1", b"WARC-Type: warcinfo"]
        and lines.count(b"hot" * 50) == 1
    )
    assert not list((first_dir / "_pending").iterdir())


def test_edge_case_rows_round_trip(spark, table, tmp_path):
    header_like = b"\r\n\r\nWARC/1.1\r\n\xff"
    large_payload = random.Random(0).randbytes(3_000_000)
    rows = [
        *[(1, "http://a/ b\r\nX: é", header_like)] * 2,
        *[
            (1, "http://a/", b"other"),
            (None, "http://a/", header_like),
            (None, None, large_payload),
        ],
        *[
            (3, None, None),
            (2, "", b""),
            (4, "http://a/", b"x"),
            (5, "http://a/", b"x"),
        ],
    ]
    write_warc(
        table(PAGES_SCHEMA, *rows).selectExpr("*", "1 AS shard", "2 AS content"),
        str(tmp_path),
    )
    records = read_warc(spark, str(tmp_path)).collect()
    by_id = {record.record_id: record for record in records}
    resolved = ((r, by_id[r.refers_to_record or r.record_id]) for r in by_id.values())
    actual = Counter(
        (r.page_id, r.url, r.record_type, original.page_id, original.payload)
        for r, original in resolved
    )
    assert actual == {
        (1, "http://a/%20b%0D%0AX:%20é", "response", 1, header_like): 1,
        (1, "http://a/%20b%0D%0AX:%20é", "revisit", 1, header_like): 1,
        (1, "http://a/", "response", 1, b"other"): 1,
        (None, "http://a/", "revisit", 1, header_like): 1,
        (None, "about:blank", "response", None, large_payload): 1,
        (2, "about:blank", "response", 2, b""): 1,
        (3, "about:blank", "revisit", 2, b""): 1,
        (4, "http://a/", "response", 4, b"x"): 1,
        (5, "http://a/", "revisit", 4, b"x"): 1,
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, table, tmp_path):
    rows = [(i, "http://a/", b"xx"[: i % 2 + 1]) for i in range(4)]
    write_warc(
        table(PAGES_SCHEMA, *rows), str(tmp_path), WarcOptions(min_revisit_bytes=2)
    )
    revisits = read_warc(spark, str(tmp_path)).where("record_type = 'revisit'")
    assert collect_rows(revisits, "page_id") == [(3,)]


def test_write_can_be_retried_after_failure_but_not_after_commit(
    spark, table, pages, tmp_path
):
    def fail(*_):
        raise OSError("made to fail")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(OwnedFolder, "move_to", fail)
        write_warc(
            table(PAGES_SCHEMA, *pages, (999, None, b"stale")),
            str(tmp_path),
            SMALL_FILE_OPTIONS,
        )
    assert read_warc_files(tmp_path) and not (tmp_path / "manifest").exists()
    write_warc(table(PAGES_SCHEMA, *pages), str(tmp_path), SMALL_FILE_OPTIONS)
    assert sorted(collect_rows(read_warc(spark, str(tmp_path)), "page_id")) == [
        (n,) for n in range(200)
    ]
    with pytest.raises(FileExistsError):
        write_warc(table(PAGES_SCHEMA), str(tmp_path))


def test_read_fails_on_corrupted_payload(spark, table, tmp_path):
    write_warc(table(PAGES_SCHEMA, (1, "http://a/", b"right")), str(tmp_path))
    [file] = tmp_path.glob("*.warc.gz")
    # Simulate payload corruption.
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"right", b"wrong"))
    )
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, table, tmp_path):
    assert write_warc(table(PAGES_SCHEMA), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()


def test_job_reports_full_payload_size_and_digest_per_page(
    spark, table, small_data, tmp_path
):
    rows = read_source_rows(small_data, "pages", "page_id", "url", "html")
    rows += [(-1, "http://a/", rows[3][2]), (900, None, None), (901, None, "")]
    table("page_id long, url string, html string", *rows).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    first_page_ids, expected = {}, []
    for page_id, _, html in sorted(rows):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in first_page_ids else "response"
        expected.append(
            (page_id, len(payload), digest, record_type, first_page_ids.get(payload))
        )
        first_page_ids.setdefault(payload, page_id)
    assert_rows(jobs.archived_pages(spark, str(tmp_path)), *expected)
