"""Write pages to byte-for-byte reproducible, sharded WARC archives and read them back.

Tasks access the folder through ``pyarrow.fs``, so it must be on a shared mount, HDFS or an object
store that PyArrow supports.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.llm.batches import SLICE_BYTES
from martwright.llm.ranges import compute_range_boundaries, with_range_id
from martwright.llm.warc_records import (
    IDENTICAL_PAYLOAD_PROFILE,
    PAGE_ID_HEADER,
    CorruptArchive,
    decode_records,
    digest,
    encode_record,
    record_id,
    target_uri,
)
from martwright.operators.skew import lookup_join
from martwright.storage import Folder, pin

Row = dict[str, Any]

MANIFEST_SCHEMA = "file string, shard int, records bigint, bytes bigint, sha256 string"
RECORD_SCHEMA = (
    "file string, record_id string, record_type string, page_id bigint, url string, "
    "payload_digest string, refers_to_record string, payload binary"
)


@dataclass(frozen=True)
class WarcOptions:
    """Options for record contents, sharding and file sizes.

    A shard holds about ``shard_bytes`` of payload, or less to keep small jobs parallel. A file
    rolls over before exceeding ``file_bytes``, but always holds at least one page. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated. ``date`` is fixed because using
    the current time would make the output non-deterministic.
    """

    date: str = "1970-01-01T00:00:00Z"
    content_type: str = "text/html; charset=utf-8"
    shard_bytes: int = 4 << 30
    file_bytes: int = 1_000_000_000
    min_revisit_bytes: int = 0
    gzip_level: int = 4


def write_warc(
    pages: DataFrame, path: str, options: WarcOptions = WarcOptions()
) -> DataFrame:
    """Write a record per row of ``page_id``, ``url`` and ``payload``, and return the manifest.

    Records are sorted by page ID across all files. Among pages with identical payloads, the lowest
    ID becomes a response and the rest become revisits of it. Payloads are shuffled only once.

    Each file is written under a temporary name and then renamed to include its digest, so retried
    and speculative tasks are idempotent. Writing the manifest commits the archive. A folder that
    already has a manifest raises ``FileExistsError``; a failed call can safely be retried.

    A null payload is written as empty and a null URL as ``about:blank``. Duplicate rows each get a
    record, all but one of them revisits. A row with a null ID is ordered by a hash, and becomes a
    response only if no row with an ID shares its payload. Empty input gives an empty manifest.
    """
    folder = Folder.at(pages.sparkSession, path)
    if (folder / "manifest").exists():
        raise FileExistsError(f"{folder.path} holds an archive already")
    page_id = F.col("page_id").cast("bigint")
    payload = F.col("payload")
    df = pages.select(
        page_id,
        F.col("url").cast("string"),
        F.coalesce(payload.cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("content", F.unhex(F.sha2(payload, 256)))
    df = df.withColumn("place", F.coalesce(page_id, F.xxhash64("url", "content")))
    metadata = pin(df.withColumn("size", F.length(payload)).drop("payload"))
    bounds = compute_range_boundaries(
        metadata, F.col("place"), F.col("size"), options.shard_bytes
    )

    # To avoid a join, a marker row referencing a page's original sorts just before that page.
    markers = _find_duplicate_payloads(
        metadata.where(F.col("size") >= options.min_revisit_bytes)
    )
    with_markers = df.unionByName(markers, allowMissingColumns=True)
    sorted_df = (
        with_range_id(with_markers, "shard", F.col("place"), bounds)
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("place", "page_id", "url", "content", payload.isNotNull())
    )
    location = folder.path
    arrow_schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_iter_rows(batches), itemgetter("shard")):
            entries = _write_shard(
                location, shard, _encode_page_records(rows, options), options
            )
            yield pa.RecordBatch.from_pylist(list(entries), arrow_schema)

    staging = folder.new_child("_manifest")
    sorted_df.mapInArrow(write_partition, MANIFEST_SCHEMA).write.json(staging.path)
    staging.move_to(folder / "manifest")
    return read_manifest(pages.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest: each ``file`` with its ``shard``, ``records``, ``bytes``, ``sha256``."""
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{path}/manifest")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read page records from the files in an archive's manifest, using ``RECORD_SCHEMA``.

    A revisit has an empty payload and references its response in ``refers_to_record``. The read
    fails on any file size, record count or digest mismatch.
    """
    manifest = read_manifest(spark, path)
    location = Folder.at(spark, path).path
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for entry in _iter_rows(batches):
            for row in _read_file(location, entry):
                buffer.append(row)
                buffer_bytes += len(row["payload"]) + len(row["url"]) + 256
                if buffer_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    num_shards = 1 + (manifest.agg(F.max("shard")).first()[0] or 0)
    return manifest.repartitionById(num_shards, "shard").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def _find_duplicate_payloads(metadata: DataFrame) -> DataFrame:
    """Return pages with duplicate payloads, each with the ID and URL of the first occurrence."""
    sort_key = F.struct(F.col("page_id").isNull().alias("is_last"), "page_id", "url")
    originals = (
        metadata.groupBy("content")
        .agg(
            F.min(sort_key).dropFields("is_last").alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    return lookup_join(metadata, originals, "content", "inner").drop("size", "copies")


def _encode_page_records(rows: Iterable[Row], options: WarcOptions) -> Iterator[bytes]:
    """Encode sorted pages with generated headers, using preceding marker rows to emit revisits."""
    for page_key, page_rows in groupby(rows, itemgetter("page_id", "url", "content")):
        page_id, url, sha256 = page_key
        original, occurrence = None, 0
        for row in page_rows:
            if row["payload"] is None:
                original = row["original"]
                continue
            current_id = record_id(*page_key, occurrence)
            payload = row["payload"]
            fields = {
                "WARC-Type": "response",
                "WARC-Record-ID": current_id,
                "WARC-Date": options.date,
                "WARC-Target-URI": target_uri(url),
                "WARC-Payload-Digest": digest(payload),
                PAGE_ID_HEADER: page_id,
                "Content-Type": "application/http; msgtype=response",
            }
            http_headers = (
                f"HTTP/1.1 200 OK\r\nContent-Type: {options.content_type}\r\n"
                f"Content-Length: {len(payload)}\r\n\r\n"
            )
            original_id = original and record_id(
                original["page_id"], original["url"], sha256, 0
            )
            if original_id and original_id != current_id:
                payload = b""
                fields |= {
                    "WARC-Type": "revisit",
                    "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
                    "WARC-Refers-To": original_id,
                    "WARC-Refers-To-Target-URI": target_uri(original["url"]),
                    "WARC-Refers-To-Date": options.date,
                    "WARC-Truncated": "length",
                }
            yield encode_record(
                fields, http_headers.encode() + payload, options.gzip_level
            )
            occurrence += 1


def _write_shard(
    location: str, shard: int, records: Iterator[bytes], options: WarcOptions
) -> Iterator[Row]:
    """Write records, rolling over to new files as needed, and yield each file's manifest entry."""
    pa_fs, folder = _resolve_filesystem(location)
    pa_fs.create_dir(f"{folder}/_pending")
    record, file_index = next(records, None), 0
    while record:
        stem = f"shard-{shard:05d}-{file_index:05d}"
        count = 0
        checksum = hashlib.sha256()
        temp_path = f"{folder}/_pending/{stem}-{uuid.uuid4().hex}"
        with pa_fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            warcinfo = _encode_warcinfo(stem, record, options)
            checksum.update(warcinfo)
            size = stream.write(warcinfo)
            while record and (not count or size + len(record) <= options.file_bytes):
                checksum.update(record)
                size += stream.write(record)
                record, count = next(records, None), count + 1
        sha256 = checksum.hexdigest()
        filename = f"{stem}-{sha256[:16]}.warc.gz"
        if pa_fs.get_file_info(f"{folder}/{filename}").is_file:
            pa_fs.delete_file(temp_path)
        else:
            pa_fs.move(temp_path, f"{folder}/{filename}")
        yield {
            "file": filename,
            "shard": shard,
            "records": count,
            "bytes": size,
            "sha256": sha256,
        }
        file_index += 1


def _encode_warcinfo(stem: str, first_record: bytes, options: WarcOptions) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(stem, digest(first_record)),
        "WARC-Date": options.date,
        "Content-Type": "application/warc-fields",
    }
    block = b"software: martwright\r\nformat: WARC File Format 1.1\r\n"
    return encode_record(fields, block, options.gzip_level)


def _read_file(location: str, entry: Row) -> Iterator[Row]:
    pa_fs, folder = _resolve_filesystem(location)
    path, count = f"{folder}/{entry['file']}", 0
    with pa_fs.open_input_stream(path, compression=None, buffer_size=1 << 20) as stream:
        for record in decode_records(stream):
            get_field = record.fields.get
            if get_field("warc-type") != "warcinfo":
                count += 1
                page_id = get_field(PAGE_ID_HEADER.lower())
                yield {
                    "file": entry["file"],
                    "record_id": get_field("warc-record-id"),
                    "record_type": get_field("warc-type"),
                    "page_id": page_id and int(page_id),
                    "url": get_field("warc-target-uri", ""),
                    "payload_digest": get_field("warc-payload-digest"),
                    "refers_to_record": get_field("warc-refers-to"),
                    "payload": record.payload,
                }
    if (count, pa_fs.get_file_info(path).size) != (entry["records"], entry["bytes"]):
        raise CorruptArchive(f"{entry['file']} is not the file that the manifest lists")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Row]:
    """Iterate over rows, converting them to Python objects in small slices to limit memory use."""
    slices = (
        batch.slice(i, 64) for batch in batches for i in range(0, batch.num_rows, 64)
    )
    return chain.from_iterable(batch_slice.to_pylist() for batch_slice in slices)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop path, which is not percent-encoded."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(location)
