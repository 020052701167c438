"""Build, read and write WARC 1.1 records as DataFrame rows.

A record has two binary columns. `header` holds every byte before the payload: the WARC fields and, for an HTTP message,
the HTTP headers. `payload` holds the rest of the record's content block.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    equal_null,
    get,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    substring_index,
    when,
)

from tillstar.llm.tasks import CHUNK_BYTES, ship_package
from tillstar.operators.joins import lookup_join
from tillstar.scratch import checkpoint_as_parquet

MIN_REVISIT_BYTES = 100
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_LINE_END = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_GZIP_MAGIC = b"\x1f\x8b"


def page_payload() -> Column:
    """Return the `html` column as UTF-8 bytes, treating null as empty."""
    return coalesce("html", lit("")).cast("binary")


def build_page_headers(
    pages: DataFrame,
    date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build a WARC `header` for each (page_id, url, html) row, shuffling digests rather than payloads.

    Among pages with an identical payload of at least `min_revisit_bytes`, the smallest id becomes a response record and
    the others become revisit records that refer to it. Duplicate rows produce duplicate records, and null ids sort
    last. A null url becomes `about:blank`, and line breaks in a url are percent-encoded.
    """
    digest = sha2(page_payload(), 256)
    size = octet_length(page_payload())
    digests = checkpoint_as_parquet(
        pages.select("page_id", "url", digest.alias("digest"), size.alias("size"))
    )
    first_ids = (
        digests.filter(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"))
    )

    is_revisit = col("first").isNotNull() & ~equal_null("first", "page_id")
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    http_header = concat(
        lit(_HTTP_HEADER), col("size").cast("string"), lit(2 * _LINE_END)
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("first")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    header = concat_ws(_LINE_END, lit("WARC/1.1"), *lines, lit(""), http_header)
    return lookup_join(digests, first_ids, "digest").select(
        header.cast("binary").alias("header")
    )


def field(name: str) -> Column:
    """Extract a WARC field from the `header` column, or null if it is missing."""
    fields = substring_index(col("header").cast("string"), 2 * _LINE_END, 1)
    return get(
        regexp_extract_all(fields, lit(rf"\n(?i:{re.escape(name)}):[ \t]*([^\r\n]*)")),
        0,
    )


def declared_digest() -> Column:
    """Extract the payload digest from the header in lowercase, or null if it is not a hex-encoded SHA-256."""
    return get(
        regexp_extract_all(
            lower(field("WARC-Payload-Digest")), lit("^sha256:([0-9a-f]{64})$")
        ),
        0,
    )


def extract_page_id(field_name: str) -> Column:
    """The page that a field such as WARC-Record-ID or WARC-Refers-To names, or null."""
    return regexp_extract(field(field_name), "^<urn:page:(-?[0-9]+):", 1).try_cast(
        "long"
    )


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the binary column `record` to a new directory, as one WARC file per partition."""
    # The text writer passes bytes through unchanged, and its line separator serves as the record terminator.
    records.select(col("record").cast("string")).write.text(
        path, compression=compression, lineSep=2 * _LINE_END
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files. A corrupt file raises an error.

    Each task holds one raw file and a few megabytes of parsed records in memory. Spark's `binaryFile` source cannot
    read files over 2 GB.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for content in (
            value.as_py() for batch in batches for value in batch["content"]
        ):
            stream = io.BytesIO(content)
            for header, payload in _parse_records(
                gzip.open(stream) if content.startswith(_GZIP_MAGIC) else stream
            ):
                records.append({"header": header, "payload": payload})
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(records)
                    records, buffered_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records)

    ship_package(spark)
    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(
        parse_files, "header binary, payload binary"
    )


def _record_id(id_column: str) -> Column:
    return concat(
        lit("<urn:page:"),
        concat_ws(":", id_column, concat(lit("sha256-"), "digest")),
        lit(">"),
    )


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    blank_line = 2 * _LINE_END.encode()
    while header := stream.readline():
        while not header.endswith(blank_line) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\nContent-Length:[ \t]*([0-9]+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"not a WARC record: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(blank_line)) != blank_line:
            raise ValueError(
                f"a WARC record does not end where it says: {header[:200]!r}"
            )
        is_http = re.search(rb"(?i)\nContent-Type:[ \t]*application/http", header)
        http_header, separator, payload = (
            block.partition(blank_line) if is_http else (b"", b"", block)
        )
        yield header + http_header + separator, payload
