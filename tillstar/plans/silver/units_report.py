"""Incremental maintenance of the materialized report of units by store and year.

A narrow ledger table records which version of each sale the report includes, so that a correction can retract exactly
that sale's previous contribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tillstar.frames import union_by_name
from tillstar.functions.aggregates import whole_total
from tillstar.operators.versions import (
    get_latest_versions,
    filter_newer_versions,
    get_replaced_versions,
    join_stored_version,
)
from tillstar.parallel import run_in_parallel
from tillstar.plans.versioned import stage_versions, read_pruned_for_batch
from tillstar.schema import BIGINT, BRONZE, BY_ID_BLOCK, INT, TEXT, Table, columns
from tillstar.scratch import checkpoint_rows
from tillstar.sources.inputs import Inputs, read_input
from tillstar.sources.warehouse import Warehouse, open_warehouse

PUBLISHED_AT = "2024-01-01 00:00:00"

REPORT_KEY = ("sale_year", "store_name")
COUNTER_COLUMNS = ("sale_count", "sales_with_units", "units")
UNITS_REPORT = Table(
    "units_report",
    columns(sale_year=INT, store_name=TEXT, **dict.fromkeys(COUNTER_COLUMNS, BIGINT)),
)
UNITS_LEDGER = Table(
    "units_ledger",
    columns(
        transaction_id=TEXT,
        load_id=BIGINT,
        sale_year=INT,
        store_name=TEXT,
        units_sold=INT,
    ),
    BY_ID_BLOCK,
)


def update_units_report(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Merge a batch into the report and return the applied changes. Idempotent and safe for out-of-order batches."""
    draft = warehouse.draft()
    sales = get_latest_versions(batch).select(*UNITS_LEDGER.schema.names)
    changes = checkpoint_rows(
        filter_newer_versions(
            join_stored_version(
                sales, read_pruned_for_batch(draft, UNITS_LEDGER, batch)
            )
        )
    )
    report = (
        union_by_name(
            [
                draft.read(UNITS_REPORT),
                _to_signed_deltas(changes, 1),
                _to_signed_deltas(get_replaced_versions(changes), -1),
            ]
        )
        .groupBy(*REPORT_KEY)
        .agg(*(whole_total(name).alias(name) for name in COUNTER_COLUMNS))
        .filter(col("sale_count") > 0)
    )
    run_in_parallel(
        warehouse.spark,
        lambda: draft.write(UNITS_REPORT, report),
        lambda: stage_versions(draft, UNITS_LEDGER, changes),
    )
    draft.publish()
    return changes


def read_units_report(warehouse: Warehouse) -> DataFrame:
    """Read the materialized report. The total is null if `units_sold` is null for every sale in the group."""
    total = when(col("sales_with_units") > 0, col("units"))
    return (
        warehouse.release()
        .read(UNITS_REPORT)
        .select(*REPORT_KEY, "sale_count", total.alias("total_units_sold"))
    )


def _to_signed_deltas(sales: DataFrame, sign: int) -> DataFrame:
    return sales.select(
        *REPORT_KEY,
        lit(sign).alias("sale_count"),
        (isnotnull("units_sold").cast(INT) * sign).alias("sales_with_units"),
        (col("units_sold").cast(BIGINT) * sign).alias("units"),
    )


def units_report_restatement(
    spark: SparkSession,
    inputs: Inputs,
    work_dir: str | None = None,
    published_at: str = PUBLISHED_AT,
) -> DataFrame:
    """Materialize the units report as of `published_at`, apply later loads, and break down each change by cause.

    Returns one row per year and store name, where
    `published_units + new_sale_units + correction_units = current_units`.
    """
    bronze = read_input(spark, inputs, BRONZE)
    before_cutoff = col("loaded_at") < lit(published_at).cast("timestamp_ntz")
    warehouse = open_warehouse(spark, work_dir)
    update_units_report(warehouse, bronze.filter(before_cutoff))
    published = warehouse.release().read(UNITS_REPORT)
    changes = update_units_report(warehouse, bronze.filter(~before_cutoff))

    combined = union_by_name(
        [
            published.select(*REPORT_KEY, col("units").alias("published")),
            changes.filter(isnull("replaced")).select(
                *REPORT_KEY, col("units_sold").alias("new")
            ),
            warehouse.table(UNITS_REPORT).select(
                *REPORT_KEY, col("units").alias("current")
            ),
        ]
    )
    return combined.groupBy(*REPORT_KEY).agg(
        whole_total("published").alias("published_units"),
        whole_total("new").alias("new_sale_units"),
        (whole_total("current") - whole_total("published") - whole_total("new")).alias(
            "correction_units"
        ),
        whole_total("current").alias("current_units"),
    )
