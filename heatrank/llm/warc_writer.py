"""WARC writer that deduplicates page payloads using revisit records."""

import base64
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from heatrank.functions.columns import quoted_col
from heatrank.llm.frames import iter_rows
from heatrank.llm.warc_records import (
    BUFFER_BYTES,
    GZIP_SUFFIX,
    GZIP_WBITS,
    format_record,
)
from heatrank.operators.lookup import join_lookup
from heatrank.storage import FileSystemClient, materialize

MIN_REVISIT_BYTES = 1_000
GZIP_LEVEL = 1

PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
MISSING_URL = "about:blank"
URL_ESCAPES = {code: quote(chr(code)) for code in (*range(0x21), 0x7F)}


def write_warc(
    pages: DataFrame,
    output_dir: str,
    compress: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> DataFrame:
    """Write one record per row to a new directory; return each file's ``path`` and ``records``.

    Among rows with identical payloads of at least ``min_revisit_bytes``, the row with the largest
    ID becomes a response record and the rest become revisit records. Null IDs sort first, ties go
    to the larger URL, and exact duplicates of the response row produce duplicate records. Null
    payloads are written as empty, and payloads are never truncated. A null or empty URL becomes
    ``about:blank``, and spaces and control characters in URLs are percent-encoded. Other columns
    are ignored. Empty input leaves the directory empty.

    Each partition is written to a temporary file that is renamed on completion, so task retries
    produce neither duplicate nor partial records.
    """
    fs_client = FileSystemClient(pages.sparkSession, output_dir)
    if fs_client.exists(output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    fs_client.create(output_dir)
    uri = fs_client.uri(output_dir)
    suffix = ".warc" + GZIP_SUFFIX * compress
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches)
        if (first_row := next(rows, None)) is None:
            return
        file_system, root = FileSystem.from_uri(uri)
        name = f"part-{TaskContext.get().partitionId():06d}{suffix}"
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}.open"
        record_count = 0
        with file_system.open_output_stream(temp_path, None, BUFFER_BYTES) as stream:
            for row in chain([first_row], rows):
                record = _record(row, date)
                stream.write(
                    zlib.compress(record, GZIP_LEVEL, GZIP_WBITS)
                    if compress
                    else record
                )
                record_count += 1
        file_system.move(temp_path, f"{root}/{name}")
        yield pa.record_batch({"path": [f"{uri}/{name}"], "records": [record_count]})

    payload = coalesce(quoted_col(payload_column).cast("binary"), lit(b""))
    page = struct(
        quoted_col(id_column).alias("id"), quoted_col(url_column).alias("url")
    )
    payloads = pages.select(page.alias("page"), payload.alias("payload"))
    records = _with_originals(payloads, octet_length("payload") >= min_revisit_bytes)
    return materialize(
        records.mapInArrow(write_partition, "path string, records bigint")
    )


def _with_originals(df: DataFrame, is_revisit_eligible: Column) -> DataFrame:
    """Add the ``original`` page for each duplicate payload, aggregating only digests."""
    # WARC records store SHA-1, but it is not collision-resistant enough for deduplication.
    keyed = df.withColumn("content", unhex(sha2("payload", 256)))
    groups = keyed.filter(is_revisit_eligible).groupBy("content")
    counts = groups.agg(F.max("page").alias("original"), count(lit(1)).alias("copies"))
    originals = counts.filter(col("copies") > 1).drop("copies")
    return join_lookup(keyed, originals, ["content"], "left")


def _record(row: dict[str, Any], date: str) -> bytes:
    def build_record_id(page: dict[str, Any]) -> str:
        name = repr((page["id"], page["url"], row["content"].hex()))
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def build_target_uri(page: dict[str, Any]) -> str:
        return (page["url"] or MISSING_URL).translate(URL_ESCAPES)

    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    is_revisit = original not in (None, page)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(sha1(payload).digest()).decode(),
        PAGE_ID_FIELD: page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    if not is_revisit:
        return format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": build_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return format_record(fields | revisit_fields, http_header)
