"""Load CSV deliveries end to end into the star schema, and report the outcome of each line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit, when

from tillstar.frames import union_by_name
from tillstar.plans.gold.dimension_loads import LoadMode
from tillstar.plans.ingest.csv_batches import (
    CSV_QUARANTINE,
    SALES_TABLE,
    load_csv_batches,
)
from tillstar.plans.mart.load import MartPaths, load_mart
from tillstar.plans.versioned import read_pruned_for_batch
from tillstar.schema import CSV_LINES, FACT, TRANSACTION
from tillstar.scratch import checkpoint_rows, resolve_work_folder
from tillstar.sources.csv_files import write_deliveries
from tillstar.sources.inputs import Inputs, read_input
from tillstar.sources.warehouse import Release, Warehouse, open_warehouse

_LINE_KEY = ["file_name", "line_no"]


def load_deliveries(spark: SparkSession, folder: str, paths: MartPaths) -> Warehouse:
    """Append the CSV files under `folder` to the mart's own sales table, and load sales above the watermark into gold.

    Redelivering a file only affects the quarantine, so this is safe to retry after a failure.
    """
    warehouse = Warehouse(spark, paths.warehouse, paths.database)
    load_csv_batches(warehouse, folder)
    return load_mart(warehouse.release().read(SALES_TABLE), paths)


def get_line_outcomes(release: Release) -> DataFrame:
    """Return one row per delivered record with its `outcome`, plus its transaction id and fact row if it was 'loaded'.

    A record that was inserted into the sales table but has no fact row is 'behind_mark'. All others are 'quarantined'.
    """
    inserted = checkpoint_rows(
        release.read(SALES_TABLE)
        .filter(isnotnull("file_name"))
        .select(*_LINE_KEY, "transaction_id")
    )
    members = checkpoint_rows(
        read_pruned_for_batch(release, TRANSACTION.table, inserted).join(
            inserted, "transaction_id"
        )
    )
    loaded = members.join(
        read_pruned_for_batch(release, FACT, members, TRANSACTION.key), TRANSACTION.key
    )
    outcome = when(isnull("transaction_id"), "behind_mark").otherwise("loaded")
    # Exclude inserted lines: a redelivered line also appears in the quarantine, as a duplicate of itself.
    rejected = (
        release.read(CSV_QUARANTINE)
        .select(*_LINE_KEY)
        .distinct()
        .join(inserted, _LINE_KEY, "left_anti")
    )
    return union_by_name(
        [
            inserted.select(*_LINE_KEY)
            .join(loaded, _LINE_KEY, "left")
            .withColumn("outcome", outcome),
            rejected.withColumn("outcome", lit("quarantined")),
        ]
    ).select(*_LINE_KEY, "outcome", "transaction_id", *FACT.schema.names)


def csv_delivery_to_gold(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Load the archived CSV deliveries through the sales table, bronze and silver into the star schema.

    If the work folder has no mart, one is first built from the operational table. Returns the outcome of each line:
    'quarantined', 'behind_mark', or 'loaded' with its fact row.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    delivery_dir = resolve_work_folder(spark)
    paths = MartPaths.under(work_dir)
    release = open_warehouse(spark, work_dir, inputs, [SALES_TABLE]).release()
    if not release.has(FACT):
        load_mart(release.read(SALES_TABLE), paths, LoadMode.INITIAL)
    write_deliveries(read_input(spark, inputs, CSV_LINES), delivery_dir)
    return get_line_outcomes(load_deliveries(spark, delivery_dir, paths).release())
