"""Replay stored data as an incremental stream. Each run processes only the data added since the previous run.

A folder is streamed in place. A single file or a DataFrame cannot be streamed directly, so its new rows are copied to
a dedicated landing folder for the stream.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillstar.schema import BRONZE, CSV_LINES
from tillstar.scratch import checkpoint_rows, resolve_work_folder
from tillstar.sources.csv_files import RESTORED_PREFIX, write_deliveries
from tillstar.sources.files import Folder
from tillstar.sources.inputs import Inputs, get_input_folder, read_folders, read_input
from tillstar.sources.warehouse import Warehouse, open_warehouse
from tillstar.streaming.arrivals import BYTES_PER_BATCH, Feed, run_available_now

# Minimum number of files per copy, and maximum fraction of the stream's landing folder read in one batch.
_FILES_PER_COPY, _LARGEST_SHARE = 24, 0.4
_ROWS_PER_FILE = 4_000_000

_SOURCE_BINDING_FILE = "source.json"
_COPIED_KEYS_PATH = "_copied/keys"


class SourceChangedError(ValueError):
    """Raised when a stream's source differs from the one its checkpoint is bound to."""


def replay_bronze(
    spark: SparkSession,
    inputs: Inputs,
    work_dir: str | None,
    writer_factory: Callable[[Feed, Warehouse], DataStreamWriter],
    required_columns: Sequence[str] = tuple(BRONZE.schema.names),
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> Warehouse:
    """Stream stored bronze data into the work folder's warehouse, resuming from the last checkpoint.

    If the input has to be copied, only `required_columns` and the key columns are included.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    stream_folder = Folder(spark, f"{work_dir}/streams/{writer_factory.__name__}")
    landing_folder = get_input_folder(spark, inputs, BRONZE)
    if landing_folder is None:
        bronze_df = read_input(spark, inputs, BRONZE).select(
            *dict.fromkeys(["transaction_id", "load_id", *required_columns])
        )
        feed = _copy_to_feed(
            bronze_df,
            stream_folder,
            ["transaction_id", "load_id"],
            _write_files,
            bytes_per_batch,
        )
    else:
        _bind_checkpoint_to_source(stream_folder, landing_folder.path)
        feed = Feed(
            landing_folder.path, stream_folder.child("checkpoint"), bytes_per_batch
        )
    warehouse = open_warehouse(spark, work_dir)
    run_available_now(writer_factory(feed, warehouse))
    return warehouse


def build_delivery_feed(spark: SparkSession, inputs: Inputs, work_dir: str) -> Feed:
    """Restore the archived CSV deliveries to files and return a feed that reads them."""
    lines_df = read_input(spark, inputs, CSV_LINES)
    stream_folder = Folder(spark, f"{work_dir}/streams/csv_ingest")
    return _copy_to_feed(
        lines_df,
        stream_folder,
        ["file_name", "line_no"],
        write_deliveries,
        BYTES_PER_BATCH,
    )


def _copy_to_feed(
    rows: DataFrame,
    stream_folder: Folder,
    key_columns: list[str],
    write_rows: Callable[[DataFrame, str], None],
    bytes_per_batch: int,
) -> Feed:
    """Copy new rows to the landing folder and return its feed. The rows and their keys are committed atomically."""
    _bind_checkpoint_to_source(stream_folder, "copies")
    landing_folder = stream_folder.subfolder("landing")
    copy_name = landing_folder.next_numbered(RESTORED_PREFIX)
    existing_copies = landing_folder.matching(f"{RESTORED_PREFIX}*")
    if existing_copies:
        key_paths = [
            landing_folder.child(f"{copy}/{_COPIED_KEYS_PATH}")
            for copy in existing_copies
        ]
        rows = checkpoint_rows(
            _find_uncopied_rows(
                rows,
                read_folders(
                    rows.sparkSession, rows.select(key_columns).schema, key_paths
                ),
            )
        )
    if not existing_copies or not rows.isEmpty():
        staging_name = Folder.staging_name()
        write_rows(rows, landing_folder.child(staging_name))
        rows.select(key_columns).write.parquet(
            landing_folder.child(f"{staging_name}/{_COPIED_KEYS_PATH}")
        )
        landing_folder.reveal(staging_name, copy_name)

    key_file_bytes = sum(
        landing_folder.subfolder(path).total_bytes()
        for path in landing_folder.matching(f"*/{_COPIED_KEYS_PATH}")
    )
    max_batch_bytes = max(
        math.ceil((landing_folder.total_bytes() - key_file_bytes) * _LARGEST_SHARE), 1
    )
    return Feed(
        landing_folder.path,
        stream_folder.child("checkpoint"),
        min(max_batch_bytes, bytes_per_batch),
    )


def _find_uncopied_rows(rows: DataFrame, copied_keys_df: DataFrame) -> DataFrame:
    """Return each key's rows in excess of the count already copied. Rows that share a key are assumed identical."""
    copied_counts_df = (
        copied_keys_df.groupBy(copied_keys_df.columns)
        .count()
        .withColumnRenamed("count", "copied")
    )
    counts_df = (
        rows.groupBy(rows.columns)
        .count()
        .join(copied_counts_df, copied_keys_df.columns, "left")
    )
    return counts_df.selectExpr(
        "*", "explode(array_repeat(0, int(count - zeroifnull(copied))))"
    ).select(rows.columns)


def _write_files(rows: DataFrame, path: str) -> None:
    rows.write.option(
        "maxRecordsPerFile",
        min(math.ceil(rows.count() / _FILES_PER_COPY), _ROWS_PER_FILE),
    ).parquet(path)


def _bind_checkpoint_to_source(stream_folder: Folder, source: str) -> None:
    """Record the stream's source on the first run and raise `SourceChangedError` if it later changes.

    A checkpoint tracks files by path, so the same rows from a different source would be reprocessed as new.
    """
    if not stream_folder.has(_SOURCE_BINDING_FILE):
        stream_folder.write_json(_SOURCE_BINDING_FILE, source)
    if (bound_source := stream_folder.read_json(_SOURCE_BINDING_FILE)) != source:
        raise SourceChangedError(
            f"the stream at {stream_folder.path} reads {bound_source}, not {source}; use a new work folder"
        )
