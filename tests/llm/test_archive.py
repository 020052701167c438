"""Test byte-exact round trips of WARC records through the archive and WARC files. All pages and URLs are synthetic."""

import gzip
import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.support import run_reference_sql, table
from tests.support import assert_same_rows, to_sorted_tuples
from tillstar.llm import warc
from tillstar.llm.archive import archive_pages, archive_records, read_archive
from tillstar.llm.queries import archived_pages

PAGES_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_PAGES = [
    *((page_id, "http://example.com/é", "é" * 50) for page_id in (7, -3, 9)),
    *((page_id, None, "x" * 99) for page_id in (10, 11)),
    (12, "http://example.com/\r\nWARC-Type: revisit", None),
    (13, "", ""),
    (
        14,
        "http://example.com/long",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 50_000,
    ),
]


def make_warc_record(fields: str, block: bytes) -> bytes:
    return (
        f"WARC/1.0\r\n{fields}\r\ncontent-length:  {len(block)}\r\n\r\n".encode()
        + block
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        archived_pages(spark, data_dir),
        run_reference_sql(archived_pages, data_dir, "pages"),
    )


@pytest.mark.parametrize(
    "pages",
    [EDGE_CASE_PAGES, [], [*EDGE_CASE_PAGES[:3], *EDGE_CASE_PAGES[:3]]],
    ids=["odd", "empty", "repeated"],
)
def test_query_matches_reference_sql_on_edge_cases(
    spark, like_a_cluster, tmp_path, pages
):
    pq.write_table(
        table(spark, pages, PAGES_SCHEMA).toArrow(), tmp_path / "pages.parquet"
    )
    assert_same_rows(
        archived_pages(spark, str(tmp_path)),
        run_reference_sql(archived_pages, str(tmp_path), "pages"),
    )


def test_deduplicates_payloads_and_round_trips_through_warc_files(spark, tmp_path):
    archive_pages(
        table(spark, [*EDGE_CASE_PAGES, (None, None, "é" * 50)], PAGES_SCHEMA),
        str(tmp_path / "first"),
    )
    assert spark.read.parquet(str(tmp_path / "first" / "payloads")).count() == 4
    original_df = read_archive(spark, str(tmp_path / "first"))
    revisits_df = original_df.filter(warc.field("WARC-Type") == "revisit").filter(
        "record = header"
    )
    references_df = revisits_df.select(
        warc.extract_page_id("WARC-Record-ID"), warc.extract_page_id("WARC-Refers-To")
    )
    assert to_sorted_tuples(references_df) == [(None, -3), (7, -3), (9, -3)]

    warc.write_warc_files(original_df, str(tmp_path / "files"))
    archive_records(
        warc.read_warc_files(spark, str(tmp_path / "files")), str(tmp_path / "second")
    )
    assert_same_rows(read_archive(spark, str(tmp_path / "second")), original_df)


def test_third_party_records_round_trip_exactly(spark, tmp_path):
    content_type = "Content-Type: application/http"
    records = [
        make_warc_record("WARC-Type: warcinfo", b"software: made up\r\n"),
        make_warc_record(
            f"WARC-Type: response\r\n{content_type}",
            b"HTTP/1.1 200 OK\r\nX: \xff\r\n\r\n" + bytes(range(256)),
        ),
        make_warc_record("warc-type:resource\r\nX-Folded: a\r\n b", bytes(range(256))),
        make_warc_record(
            f"WARC-Type: revisit\r\nWARC-Payload-Digest: sha1:AAAA\r\n{content_type}",
            b"HTTP/1.1 304\r\n\r\n",
        ),
    ]
    (tmp_path / "in.warc.gz").write_bytes(
        b"".join(gzip.compress(record + b"\r\n\r\n") for record in records)
    )
    archive_records(
        warc.read_warc_files(spark, str(tmp_path / "in.warc.gz")),
        str(tmp_path / "archive"),
    )
    restored_df = read_archive(spark, str(tmp_path / "archive"))
    assert spark.read.parquet(str(tmp_path / "archive" / "payloads")).count() == 2

    warc.write_warc_files(
        restored_df.coalesce(1).sortWithinPartitions("record"),
        str(tmp_path / "out"),
        "none",
    )
    (output_file,) = (tmp_path / "out").glob("part-*")
    assert output_file.read_bytes() == b"".join(
        record + b"\r\n\r\n" for record in sorted(records)
    )


def test_detects_corruption(spark, tmp_path):
    # The stored payload, the declared digest and the file are corrupted on purpose.
    archive_pages(
        table(spark, [(1, None, "sound")], PAGES_SCHEMA), str(tmp_path / "archive")
    )
    (payload_file,) = tmp_path.glob("archive/payloads/*/*.parquet")
    corrupted_table = (
        pq.ParquetFile(payload_file).read().set_column(1, "payload", [[b"rotten"]])
    )
    pq.write_table(
        corrupted_table, payload_file.with_name(f"damaged-{payload_file.name}")
    )
    with pytest.raises(Exception, match="damaged or missing"):
        read_archive(spark, str(tmp_path / "archive")).collect()

    header = make_warc_record(
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(b'sound').hexdigest()}", b""
    )
    with pytest.raises(Exception, match="lacks its declared digest"):
        archive_records(
            table(spark, [(header, b"rotten")], "header binary, payload binary"),
            str(tmp_path / "other"),
        )

    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("WARC-Type: resource", b"a whole block")[:-3]
    )
    with pytest.raises(Exception, match="does not end where it says"):
        warc.read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


def test_rejects_payload_digest_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda *_: lit("0" * 64))
    with pytest.raises(Exception, match="different payloads have one digest"):
        archive_pages(
            table(spark, [(1, None, "one"), (2, None, "other")], PAGES_SCHEMA),
            str(tmp_path),
        )


def test_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        archive_pages(table(spark, [], PAGES_SCHEMA), str(tmp_path))


def test_read_uses_bucketed_scan_to_avoid_shuffling_unshared_payloads(
    spark, like_a_cluster, tmp_path
):
    archive_pages(table(spark, EDGE_CASE_PAGES, PAGES_SCHEMA), str(tmp_path))
    assert (
        "Bucketed: true"
        in read_archive(spark, str(tmp_path))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
