"""CSV batch import and export for the operational sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import bit_xor, count, expr, xxhash64

from tillstar.functions.csv_format import format_record_sql
from tillstar.operators.csv_records import (
    REJECT_COLUMNS,
    get_accepted_records,
    parse_lines,
    filter_data_lines,
    reject_duplicates,
    get_rejected_records,
)
from tillstar.parallel import run_in_parallel
from tillstar.schema import (
    APPEND_ONLY,
    BIGINT,
    CSV_LINES,
    SALE,
    SALE_COLUMNS,
    SOURCE,
    TEXT,
    Table,
    columns,
)
from tillstar.scratch import (
    checkpoint_rows,
    checkpoint_as_parquet,
    new_run_folder,
    resolve_work_folder,
)
from tillstar.sources.csv_files import (
    number_lines,
    read_monthly_batches,
    scan_lines,
    with_row_ids,
    write_deliveries,
    write_monthly_batches,
)
from tillstar.sources.inputs import Inputs, read_input
from tillstar.sources.warehouse import Warehouse, open_warehouse

SALES_TABLE = Table(
    SOURCE.name, columns(*SALE, file_name=TEXT, line_no=BIGINT), APPEND_ONLY
)
CSV_QUARANTINE = Table("csv_quarantine", layout=APPEND_ONLY)
# Dry-run results. Each dry run overwrites this table, whereas every load appends to the quarantine.
REJECTED_LINES = Table("csv_refused_lines")


class ExportMismatchError(RuntimeError):
    """Raised when the exported files do not match the sales they were written from."""


def load_csv_batches(warehouse: Warehouse, folder: str) -> None:
    """Insert the valid, new records of the CSV files under `folder` into the sales table, and quarantine the rest.

    An invalid line never fails the load. Both tables are published atomically, and reloading a file inserts no sales.
    """
    draft = warehouse.draft()
    parsed = checkpoint_as_parquet(
        parse_lines(with_row_ids(scan_lines(warehouse.spark.read, folder)))
    )
    validated = reject_duplicates(
        filter_data_lines(number_lines(parsed, folder)), draft.read(SALES_TABLE)
    )
    run_in_parallel(
        warehouse.spark,
        lambda: draft.append(SALES_TABLE, get_accepted_records(validated)),
        lambda: draft.append(CSV_QUARANTINE, get_rejected_records(validated)),
    )
    draft.publish()


def export_sales(sales: DataFrame, folder: str) -> DataFrame:
    """Write sales as monthly CSV batches, verify their row count and checksum, and return the data read back."""
    write_monthly_batches(sales, folder)
    exported = read_monthly_batches(sales.sparkSession, folder)
    expected, actual = run_in_parallel(
        sales.sparkSession,
        lambda: _compute_checksum(sales),
        lambda: _compute_checksum(exported),
    )
    if actual != expected:
        raise ExportMismatchError(f"{folder} holds {actual} instead of {expected}")
    return exported


def _compute_checksum(sales: DataFrame) -> Row:
    return sales.agg(
        count("*").alias("sales"), bit_xor(xxhash64(*SALE_COLUMNS)).alias("checksum")
    ).first()


def csv_batch_load(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Restore the archived deliveries to CSV files and load them into the sales table, enforcing its constraints.

    The first valid record for each new id is inserted; all other records go to `csv_quarantine`. Returns the full sales
    table, with file name and line number on the inserted rows.
    """
    delivery_dir = resolve_work_folder(spark)
    write_deliveries(read_input(spark, inputs, CSV_LINES), delivery_dir)
    warehouse = open_warehouse(spark, work_dir, inputs, adopting=[SALES_TABLE])
    load_csv_batches(warehouse, delivery_dir)
    return warehouse.table(SALES_TABLE)


def csv_quarantine_lines(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """List the delivered lines that a load would reject, with reason and column, for the sender to fix.

    This is a dry run: it writes and returns `csv_refused_lines` without modifying the quarantine. `reject_reason` is the
    most severe that applies: malformed, bad_number, null_value, too_long, out_of_range, bad_channel, duplicate_key.
    `bad_column` is the leftmost field with that error.
    """
    records = parse_lines(
        filter_data_lines(read_input(spark, inputs, CSV_LINES))
    ).select(*REJECT_COLUMNS, "transaction_id")
    rejected = get_rejected_records(
        reject_duplicates(checkpoint_rows(records), read_input(spark, inputs, SOURCE))
    )
    return open_warehouse(spark, work_dir).save(REJECTED_LINES, rejected)


def sales_csv_export(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Export the sales table as monthly batches in the delivery format, for replay into another environment.

    Each run writes a new folder under `csv_export`, reads it back and verifies it against the table. Returns each sale's
    month and its exported CSV line.
    """
    exported = export_sales(
        read_input(spark, inputs, SOURCE), new_run_folder(spark, work_dir, "csv_export")
    )
    return exported.select(
        "transaction_id",
        "sale_year",
        "sale_month",
        expr(format_record_sql()).alias("line_text"),
    )
