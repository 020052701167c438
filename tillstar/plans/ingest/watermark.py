"""The high watermark: the transaction id up to which the operational table is considered extracted.

Ids are compared as strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tillstar.frames import create_literal_df
from tillstar.schema import SOURCE, WATERMARK
from tillstar.sources.inputs import Inputs, read_input
from tillstar.sources.warehouse import Draft, Warehouse, open_warehouse

# Sorts below every id in use. Using the smallest id would skip that sale, since an extract's lower bound is exclusive.
INITIAL_WATERMARK = "TXN00000"


def get_current_watermark(control_df: DataFrame) -> str:
    """Return the highest watermark in the control table, or the initial watermark if there is none.

    The table has no constraints, so it may be empty, contain nulls or have multiple rows.
    """
    watermark = control_df.agg(F.max("last_load")).first()[0]
    return INITIAL_WATERMARK if watermark is None else watermark


def stage_mark(draft: Draft, watermark: str) -> None:
    """Overwrite the control table with `watermark` as its only row. Takes effect when the draft is published."""
    draft.write(
        WATERMARK, create_literal_df(draft.spark, [(watermark,)], WATERMARK.schema)
    )


def create_control_table(warehouse: Warehouse) -> None:
    """Create the control table with the initial watermark if it does not exist."""
    draft = warehouse.draft()
    if not draft.has(WATERMARK):
        stage_mark(draft, INITIAL_WATERMARK)
        draft.publish()


def watermark_setup(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Initialize the control table if it does not exist, and check its watermark against the source.

    Returns one row: the watermark, the source's minimum and maximum id, and the number of sales that are above the
    watermark (`pending_sales`) or would never be extracted (`unreachable_sales`).
    """
    warehouse = open_warehouse(spark, work_dir)
    create_control_table(warehouse)
    watermark = get_current_watermark(warehouse.table(WATERMARK))
    is_pending = col("transaction_id") > watermark
    return read_input(spark, inputs, SOURCE).agg(
        lit(watermark).alias("last_load"),
        F.min("transaction_id").alias("min_transaction_id"),
        F.max("transaction_id").alias("max_transaction_id"),
        count_if(is_pending).alias("pending_sales"),
        count_if(~is_pending).alias("unreachable_sales"),
    )
