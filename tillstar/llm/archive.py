"""A content-addressed archive of WARC records. Payloads are deduplicated by SHA-256 and stored separately from headers.

    headers/       the raw bytes of every record's header, and the digest of its payload
    payloads/      every distinct payload, bucketed by digest to avoid shuffling payloads on read
    archive.json   the number of buckets; written last, so it also marks the archive as complete

Payloads shared by several records are stored in a separate partition. Only these can be hot keys, so only these use a
shuffle join, where Spark can split skewed partitions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    equal_null,
    lit,
    octet_length,
    raise_error,
    sha2,
    when,
)

from tillstar.llm import warc
from tillstar.llm.rows import get_shuffle_partitions
from tillstar.operators.joins import lookup_join
from tillstar.sources.files import Folder

_METADATA_FILE = "archive.json"
_HEADERS_SCHEMA = "header binary, digest string, has_payload boolean, shared boolean"


def archive_pages(
    pages_df: DataFrame, path: str, date: str = warc.UNKNOWN_DATE
) -> None:
    """Write a new archive with a response or revisit per (page_id, url, html) row; see `warc.build_page_headers`.

    Other columns are ignored, pages are never truncated, and empty input produces an empty archive.
    """
    has_payload = warc.field("WARC-Type") != "revisit"
    headers_df = warc.build_page_headers(pages_df, date).withColumns(
        {"digest": warc.declared_digest(), "has_payload": has_payload}
    )
    payloads_df = pages_df.select(warc.page_payload().alias("payload")).withColumn(
        "digest", sha2("payload", 256)
    )
    _write(headers_df, payloads_df, path)


def archive_records(records_df: DataFrame, path: str) -> None:
    """Write a new archive from arbitrary (header, payload) records, such as the output of `warc.read_warc_files`.

    A null payload is treated as empty. Raises if a payload does not match the SHA-256 declared in its header.
    """
    records_df = records_df.select(
        "header", coalesce("payload", lit(b"")).alias("payload")
    )
    has_payload = (octet_length("payload") > 0) | ~equal_null(
        warc.field("WARC-Type"), lit("revisit")
    )
    normalized_df = records_df.withColumn("payload", when(has_payload, col("payload")))
    digests_df = normalized_df.withColumns(
        {"actual": sha2("payload", 256), "declared": warc.declared_digest()}
    )
    digest_check = _raise_when(
        col("actual") != col("declared"),
        "a payload lacks its declared digest",
        "declared",
    )
    verified_df = digests_df.withColumns(
        {
            "digest": digest_check.otherwise(coalesce("actual", "declared")),
            "has_payload": col("payload").isNotNull(),
        }
    )
    _write(verified_df, verified_df.filter(col("digest").isNotNull()), path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per record with its `header`, full `payload`, and `record` (the bytes originally archived).

    A revisit's `payload` is the payload it references, or null if that is not in the archive. Every payload is
    verified against its digest on read, and a corrupt or missing payload raises an error.
    """
    folder = Folder(spark, path)
    table = _register_payload_table(
        spark, folder, folder.read_json(_METADATA_FILE)["buckets"]
    )
    spark.catalog.recoverPartitions(table)
    headers_df = spark.read.schema(_HEADERS_SCHEMA).parquet(folder.child("headers"))
    payloads_df = spark.table(table)

    is_shared = col("shared")
    unshared_df = headers_df.filter(~is_shared).join(
        payloads_df.filter(~is_shared).drop("shared"), "digest", "left"
    )
    shared_df = lookup_join(
        headers_df.filter(is_shared),
        payloads_df.filter(is_shared).drop("shared"),
        "digest",
    )
    is_corrupt = coalesce(sha2("payload", 256) != col("digest"), col("has_payload"))
    payload = _raise_when(
        is_corrupt, "a stored payload is damaged or missing", "digest"
    ).otherwise(col("payload"))
    record = when(col("has_payload"), concat("header", "payload")).otherwise(
        col("header")
    )
    verified_df = unshared_df.unionByName(shared_df).withColumn("payload", payload)
    return verified_df.select("header", "payload", record.alias("record"))


def _write(headers_df: DataFrame, payloads_df: DataFrame, path: str) -> None:
    """Write an archive from inputs with a row per record. Payloads are byte-compared and deduplicated pre-shuffle."""
    spark = headers_df.sparkSession
    folder = Folder(spark, path)
    num_buckets = get_shuffle_partitions(spark)
    if folder.matching("*"):
        raise FileExistsError(f"{folder.path} is not empty")

    deduped_df = payloads_df.groupBy("digest").agg(
        F.min("payload").alias("least"),
        F.max("payload").alias("greatest"),
        (count("*") > 1).alias("shared"),
    )
    collision_check = _raise_when(
        col("least") != col("greatest"), "different payloads have one digest", "digest"
    )
    table = _register_payload_table(spark, folder, num_buckets)
    deduped_df.select(
        "digest", collision_check.otherwise(col("least")), "shared"
    ).write.insertInto(table)

    flagged_df = lookup_join(
        headers_df,
        spark.table(table).filter("shared").select("digest", "shared"),
        "digest",
    )
    # Many revisits may have a null digest, which makes it a potential hot key, so mark them as shared too.
    is_shared = coalesce("shared", col("digest").isNull()).alias("shared")
    flagged_df.select("header", "digest", "has_payload", is_shared).write.parquet(
        folder.child("headers"), compression="zstd"
    )
    folder.write_json(_METADATA_FILE, {"buckets": num_buckets})


def _register_payload_table(
    spark: SparkSession, folder: Folder, num_buckets: int
) -> str:
    """Register the payloads as an external table named by path hash, since Spark tracks buckets only in its catalog."""
    table_name = (
        f"archived_payloads_{hashlib.sha256(folder.path.encode()).hexdigest()[:24]}"
    )
    location = folder.child("payloads").replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} (digest string, payload binary, shared boolean) USING parquet "
        f"OPTIONS (compression 'zstd') PARTITIONED BY (shared) "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {num_buckets} BUCKETS LOCATION '{location}'"
    )
    return table_name


def _raise_when(condition: Column, message: str, digest_col: str) -> Column:
    """Return an expression that fails the job where `condition` is true. Chain `otherwise` to supply the value."""
    return when(condition, raise_error(concat(lit(f"{message}: "), digest_col)))
