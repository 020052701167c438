"""Backfills for what an id-based extract misses: late-arriving sales and corrections to already ingested sales.

Each backfill appends one bronze load, which the next mart load propagates to silver and gold. The watermark is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tillstar.frames import union_by_name
from tillstar.functions.aggregates import money_total
from tillstar.functions.sales import list_differing_columns
from tillstar.operators.joins import broadcast_if_small
from tillstar.operators.ordering import number_rows
from tillstar.operators.versions import get_latest_versions, join_stored_version
from tillstar.plans.ingest.watermark import get_current_watermark
from tillstar.schema import BRONZE, SALE_COLUMNS, SOURCE, WATERMARK
from tillstar.scratch import checkpoint_rows, resolve_work_folder
from tillstar.sources.bronze import Bronze
from tillstar.sources.inputs import Inputs, read_input


def find_missing_sales(
    source: DataFrame, bronze_df: DataFrame, watermark: str
) -> DataFrame:
    """Return source sales at or below the watermark that are missing from bronze.

    Missing sales that are adjacent in id order share the same `run` value.
    """
    expected = (
        union_by_name(
            [
                source.select("transaction_id", "revenue"),
                bronze_df.select("transaction_id", "load_id"),
            ]
        )
        .filter(col("transaction_id") <= watermark)
        .groupBy("transaction_id")
        .agg(
            F.max("revenue").alias("revenue"),
            count("load_id").alias("landings"),
            count("*").alias("rows"),
        )
        .filter(col("rows") > col("landings"))
        .select("transaction_id", "revenue", (col("landings") == 0).alias("is_missed"))
    )
    missing = number_rows(expected, ["transaction_id"], "among_all").filter("is_missed")
    # Gaps and islands: the difference between the two row numbers only changes at an ingested sale, where it grows by one.
    gap_id = col("among_all") - col("among_missed")
    return number_rows(missing, ["among_all"], "among_missed").select(
        "transaction_id", "revenue", gap_id.alias("run")
    )


def backfill_gaps(source: DataFrame, bronze: Bronze, watermark: str) -> DataFrame:
    """Ingest missing sales at or below the watermark as one new load, and return one row per contiguous gap."""
    load_id = bronze.last_load_id() + 1
    missing = find_missing_sales(source, bronze.read(), watermark)
    if not missing.isEmpty():
        missing_ids = broadcast_if_small(missing.select("transaction_id"))
        bronze.land(
            source.join(missing_ids, "transaction_id", "left_semi"),
            load_id,
            "gap backfill",
        )
    return (
        missing.groupBy("run")
        .agg(
            F.min("transaction_id").alias("first_id"),
            F.max("transaction_id").alias("last_id"),
            count("*").alias("missing_sales"),
            money_total().alias("missing_revenue"),
        )
        .drop("run")
    )


def backfill_corrections(source: DataFrame, bronze: Bronze) -> DataFrame:
    """Ingest source sales that differ from their latest bronze version, and return them with `changed_columns`."""
    load_id = bronze.last_load_id() + 1
    latest_versions = get_latest_versions(bronze.read()).select(*SALE_COLUMNS)
    corrected = checkpoint_rows(
        join_stored_version(source, latest_versions)
        .withColumn("sale", struct(*SALE_COLUMNS))
        .filter(col("sale") != col("replaced"))
        .select(
            *SALE_COLUMNS,
            list_differing_columns("sale", "replaced").alias("changed_columns"),
        )
    )
    if not corrected.isEmpty():
        bronze.land(corrected, load_id, "correction backfill")
    return corrected


def _open_bronze_with_history(
    spark: SparkSession, inputs: Inputs, work_dir: str | None
) -> Bronze:
    return Bronze(
        spark,
        f"{resolve_work_folder(spark, work_dir)}/bronze",
        history=read_input(spark, inputs, BRONZE),
    )


def watermark_gap_backfill(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Backfill sales at or below the watermark that never reached bronze.

    Returns one row per gap (consecutive missing sales in id order) with its first and last id, count and revenue. Only an
    ingested sale ends a gap; an unused id does not.
    """
    watermark = get_current_watermark(read_input(spark, inputs, WATERMARK))
    return backfill_gaps(
        read_input(spark, inputs, SOURCE),
        _open_bronze_with_history(spark, inputs, work_dir),
        watermark,
    )


def source_correction_backfill(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Backfill sales that were corrected in the operational table after they were extracted.

    Returns the current source version of each, with the names of the columns that differ from its previous bronze version.
    """
    return backfill_corrections(
        read_input(spark, inputs, SOURCE),
        _open_bronze_with_history(spark, inputs, work_dir),
    )
