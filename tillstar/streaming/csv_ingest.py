"""Streaming ingestion of CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when
from pyspark.sql.streaming import DataStreamWriter

from tillstar.functions.aggregates import money_total, whole_total
from tillstar.operators.csv_records import (
    get_accepted_records,
    parse_lines,
    filter_data_lines,
    get_rejected_records,
)
from tillstar.parallel import run_in_parallel
from tillstar.plans.ingest.csv_batches import CSV_QUARANTINE
from tillstar.schema import APPEND_ONLY, BIGINT, MONEY_TOTAL, TEXT, Table, columns
from tillstar.scratch import checkpoint_rows, resolve_work_folder
from tillstar.sources.bronze import Bronze
from tillstar.sources.csv_files import number_lines, scan_lines, with_row_ids
from tillstar.sources.inputs import Inputs
from tillstar.sources.warehouse import Warehouse, open_warehouse
from tillstar.streaming.arrivals import Feed, run_available_now
from tillstar.streaming.replay import build_delivery_feed

CSV_RECEIPTS = Table(
    "csv_receipts",
    columns(
        file_name=TEXT,
        accepted_lines=BIGINT,
        rejected_lines=BIGINT,
        accepted_revenue=MONEY_TOTAL,
        accepted_units=BIGINT,
    ),
    APPEND_ONLY,
)


def build_csv_ingest_writer(
    feed: Feed, bronze: Bronze, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that loads each batch's valid records to bronze, quarantines the rest, and adds per-file receipts.

    Bronze and the warehouse each track their last committed batch, so a failure between the two commits does not
    cause duplicates on restart.
    """

    def write_to_bronze(records_df: DataFrame, batch_id: int) -> None:
        load_id = bronze.last_load_id() + 1
        origin = f"csv stream {feed.stream_id(warehouse.spark)}"
        last_receipt = bronze.last_receipt(origin)
        if last_receipt is None or last_receipt["batch_id"] < batch_id:
            bronze.land(
                get_accepted_records(records_df), load_id, origin, batch_id=batch_id
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = warehouse.draft()
        if not feed.claim_batch(draft, batch_id):
            return
        lines_df = number_lines(
            checkpoint_rows(parse_lines(with_row_ids(batch_df))), feed.landing
        )
        records_df = filter_data_lines(lines_df)
        run_in_parallel(
            warehouse.spark,
            lambda: write_to_bronze(records_df, batch_id),
            lambda: draft.append(CSV_QUARANTINE, get_rejected_records(records_df)),
            lambda: draft.append(CSV_RECEIPTS, _build_receipts(lines_df, records_df)),
        )
        draft.publish()

    return feed.each_batch(
        scan_lines(feed.reader(warehouse.spark), feed.landing), process_batch
    )


def read_receipts(warehouse: Warehouse) -> DataFrame:
    """Return receipts aggregated to one row per file, since a large file may span several batches."""
    return (
        warehouse.release()
        .read(CSV_RECEIPTS)
        .groupBy("file_name")
        .agg(
            whole_total("accepted_lines").alias("accepted_lines"),
            whole_total("rejected_lines").alias("rejected_lines"),
            money_total("accepted_revenue").alias("accepted_revenue"),
            whole_total("accepted_units").alias("accepted_units"),
        )
    )


def _build_receipts(lines_df: DataFrame, records_df: DataFrame) -> DataFrame:
    is_accepted = isnotnull("line_no") & isnull("reject_reason")
    all_files_df = lines_df.select("file_name").distinct()
    return (
        records_df.unionByName(all_files_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count_if(is_accepted).alias("accepted_lines"),
            count("reject_reason").alias("rejected_lines"),
            money_total(when(is_accepted, col("revenue"))).alias("accepted_revenue"),
            whole_total(when(is_accepted, col("units_sold"))).alias("accepted_units"),
        )
    )


def stream_csv_ingest(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Stream the archived CSV deliveries, writing valid records to bronze and quarantining the rest.

    Bronze has no primary key, so duplicate IDs are accepted. Returns one receipt per file, even if it has no records.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    bronze = Bronze(spark, f"{work_dir}/bronze")
    warehouse = open_warehouse(spark, work_dir)
    run_available_now(
        build_csv_ingest_writer(
            build_delivery_feed(spark, inputs, work_dir), bronze, warehouse
        )
    )
    return read_receipts(warehouse)
