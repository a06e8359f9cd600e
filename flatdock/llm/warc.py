"""Read and write Zstandard-compressed WARC files."""

from __future__ import annotations

import itertools
import math
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flatdock.llm import warc_format
from flatdock.llm.documents import digest
from flatdock.llm.files import create_output_dir, open_file, partition_file
from flatdock.llm.warc_format import BLANK_LINE, WarcError
from flatdock.llm.workspace import workspace
from flatdock.operators.columns import aggregate_by
from flatdock.storage import Storage
from flatdock.tasks import Batches, arrow_schema, map_batches

RECORD_COLUMNS = (
    "file string, offset bigint, length bigint, headers map<string, string>, "
    "http_headers string, payload binary, error string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 << 20
_TASK_BYTES = 64 << 20


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Read the ``.warc.zst`` files in a directory or glob, with schema :data:`RECORD_COLUMNS`.

    ``offset`` and ``length`` locate a record's frame in its ``file``. ``headers`` holds the WARC
    fields keyed by lowercase name. For HTTP messages, ``payload`` is the body following
    ``http_headers``; for other records it is the entire content block.

    Checksums, required fields, lengths and digests are validated. An invalid record fails the read
    if ``strict``, and otherwise produces a row with ``error`` set. Each task streams its files one
    record at a time. Empty files and directories produce no rows.
    """
    listing = spark.read.load(str(path), "binaryFile", pathGlobFilter="*.warc.zst")
    n_files, n_bytes = listing.selectExpr(
        "count(*)", "coalesce(sum(length), 0)"
    ).first()
    n_tasks = max(
        math.ceil(n_bytes / _TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    schema = arrow_schema(RECORD_COLUMNS)

    def read_records(file: str) -> Iterator[dict]:
        with open_file(file) as stream:
            for record in warc_format.read_archive(stream, max_record_bytes):
                if record.error and strict:
                    raise WarcError(f"{file}, byte {record.offset}: {record.error}")
                yield vars(record) | {"file": file}

    def read_partition(batches: Batches) -> Batches:
        files = (file for batch in batches for file in batch["path"].to_pylist())
        return _to_record_batches(
            itertools.chain.from_iterable(map(read_records, files)), schema
        )

    files = listing.select("path").repartition(max(min(n_tasks, n_files), 1))
    return map_batches(files, read_partition, RECORD_COLUMNS)


def write_warc(
    pages: DataFrame, path: str, *, captured_at: datetime | None = None
) -> int:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the record count.

    Payloads are deduplicated: among pages with identical HTML, the one with the largest id is the
    ``response``. The rest are ``revisit`` records, which keep the HTTP headers and reference that
    page in ``Refers-To-Page-ID``. ``path`` must not exist. One file is written per partition,
    followed by a ``_SUCCESS`` marker once all are complete.

    Null HTML is treated as empty, and a null URL becomes ``about:blank``. Null ids sort first and
    omit the ``Page-ID`` field. Rows tied for the largest id are all responses. Empty input writes
    no WARC files. Other columns are ignored.
    """
    spark = pages.sparkSession
    output_dir = create_output_dir(spark, path)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr("page_id", "url", "html", f"{digest('html')} AS content")

    def write_partition(batches: Batches) -> Batches:
        slices = (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256))
        records = (
            _format_page_record(date, **page)
            for rows in slices
            for page in rows.to_pylist()
        )
        if (first := next(records, None)) is not None:
            with partition_file(output_dir, ".warc.zst") as (_, stream):
                count = warc_format.write_archive(
                    stream, itertools.chain([first], records)
                )
            yield pa.record_batch({"n_records": [count]})

    with workspace(spark, "warc") as work:
        groups = aggregate_by(
            pages, ["content"], response_id="max(page_id)", n_pages="count(*)"
        )
        duplicate_groups = work.stage(groups.filter("n_pages > 1").drop("n_pages"))
        joined = pages.join(duplicate_groups, "content", "left").drop("content")
        counts = map_batches(joined, write_partition, "n_records bigint")
        ((total,),) = counts.selectExpr("coalesce(sum(n_records), 0)").collect()
    Storage(spark, output_dir).write_text("", "_SUCCESS")
    return total


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    html: str | None,
    response_id: int | None,
) -> bytes:
    payload = (html or "").encode()
    payload_digest = warc_format.format_sha1_digest(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, page_id, payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    ) % len(payload)
    if response_id in (None, page_id):
        return warc_format.format_record(headers, http_headers + BLANK_LINE + payload)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, response_id, payload_digest),
        "Refers-To-Page-ID": response_id,
    }
    return warc_format.format_record(headers, http_headers + BLANK_LINE)


def _record_id(date: str, page_id: int | None, payload_digest: str) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {page_id} {payload_digest}').urn}>"
    )


def _to_record_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        # Allow about 1 KB for each record's headers.
        buffered_bytes += len(row["payload"] or b"") + 1024
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
