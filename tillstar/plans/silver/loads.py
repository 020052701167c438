"""The silver layer: deduplicated sales, enriched with category code and revenue per unit.

`append_new_sales` maintains a plain Parquet folder for append-only sources. For sources that send corrections,
`refresh_silver` upserts into a warehouse table and rewrites the affected partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, equal_null, lit, struct, when

from tillstar.frames import create_literal_df, union_by_name
from tillstar.functions.aggregates import money_total
from tillstar.operators.joins import broadcast_if_small, lookup_join
from tillstar.operators.versions import (
    is_newer,
    filter_newer_versions,
    to_silver,
    join_stored_version,
)
from tillstar.plans.versioned import stage_versions, read_pruned_for_batch
from tillstar.schema import (
    BRONZE,
    BY_MONTH,
    INT,
    SALE_COLUMNS,
    SILVER,
    SILVER_SALE,
    Table,
    columns,
)
from tillstar.scratch import checkpoint_rows, resolve_work_folder
from tillstar.sources.files import Folder
from tillstar.sources.inputs import Inputs, read_input
from tillstar.sources.warehouse import Release, Warehouse, open_warehouse

# Partitioned by month for date filters. The mart's main silver table is partitioned by ID, which suits loads better.
MONTHLY_SILVER = Table("silver_sales_by_month", SILVER.schema, BY_MONTH)

LAST_REFRESH = "2024-10-01 00:00:00"


def append_new_sales(batch: DataFrame, path: str) -> None:
    """Append sales that are not yet in the silver folder. Idempotent: a rerun appends nothing."""
    spark = batch.sparkSession
    if Folder(spark, path).matching("*.parquet"):
        # Anti-join on IDs only, to avoid shuffling the full rows of sales already in silver.
        existing = spark.read.schema(SILVER_SALE).parquet(path)
        new_ids = checkpoint_rows(
            batch.select("transaction_id")
            .distinct()
            .join(existing, "transaction_id", "left_anti")
        )
        if new_ids.isEmpty():
            return
        batch = lookup_join(
            batch, broadcast_if_small(new_ids), "transaction_id", "left_semi"
        )
    to_silver(batch).select(*SILVER_SALE.names).write.mode("append").parquet(path)


def compare_with_silver(
    release: Release, batch: DataFrame, table: Table = SILVER
) -> DataFrame:
    """Return the latest version of each incoming sale in the silver schema, with the stored version as `replaced`."""
    return join_stored_version(
        to_silver(batch), read_pruned_for_batch(release, table, batch)
    )


def is_new_or_changed() -> Column:
    """Check whether a sale from `compare_with_silver` is new, or newer than and different from the stored version."""
    stored_values = struct(*(f"replaced.{name}" for name in SALE_COLUMNS))
    return is_newer() & ~equal_null(struct(*SALE_COLUMNS), stored_values)


def refresh_silver(
    warehouse: Warehouse,
    batch: DataFrame,
    table: Table = SILVER,
    loads_in_order: bool = True,
) -> None:
    """Upsert a batch into a silver table, creating it if needed. An older version never overwrites a newer one.

    With `loads_in_order`, a sale that is redelivered unchanged is skipped. Otherwise its new `load_id` must be stored
    so that late-arriving intermediate versions are rejected.
    """
    draft = warehouse.draft()
    if loads_in_order:
        changes = compare_with_silver(draft, batch, table).filter(is_new_or_changed())
    else:
        # Only the join key, load ID and partitioning columns of stored sales are needed here.
        stored = read_pruned_for_batch(draft, table, batch).select(
            "transaction_id", "load_id", "sale_year", "sale_month"
        )
        changes = filter_newer_versions(join_stored_version(to_silver(batch), stored))
    stage_versions(draft, table, checkpoint_rows(changes))
    draft.publish()


def compare_months(before: Release, after: Release) -> DataFrame:
    """Compare monthly sale counts and revenue between two `MONTHLY_SILVER` releases, flagging rewritten partitions."""
    month_schema = columns(sale_year=INT, sale_month=INT)
    rewritten = create_literal_df(
        after.spark,
        after.partitions_changed_since(before, MONTHLY_SILVER),
        month_schema,
    )
    combined = union_by_name(
        [
            before.read(MONTHLY_SILVER).select(
                *month_schema.names, "revenue", lit("before").alias("side")
            ),
            after.read(MONTHLY_SILVER).select(
                *month_schema.names, "revenue", lit("after").alias("side")
            ),
            rewritten.withColumn("side", lit("rewritten")),
        ]
    )
    is_before = col("side") == "before"
    is_after = col("side") == "after"
    return combined.groupBy(*month_schema.names).agg(
        count_if(is_before).alias("sales_before"),
        count_if(is_after).alias("sales_after"),
        money_total(when(is_before, col("revenue"))).alias("revenue_before"),
        money_total(when(is_after, col("revenue"))).alias("revenue_after"),
        bool_or(col("side") == "rewritten").alias("was_rewritten"),
    )


def silver_sales_load(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Append bronze sales to a silver folder, running twice by default to demonstrate idempotency.

    Returns the folder's contents, queried by path: the latest version of each transaction, unvalidated, plus
    `product_category_code` (the SKU up to its first dash) and `revenue_per_unit` (null when there are no units).
    """
    path = f"{resolve_work_folder(spark, work_dir)}/silver"
    for _ in range(runs):
        append_new_sales(read_input(spark, inputs, BRONZE), path)
    return spark.sql(f"SELECT * FROM parquet.`{path}`")


def silver_month_refresh(
    spark: SparkSession,
    inputs: Inputs,
    work_dir: str | None = None,
    last_refresh: str = LAST_REFRESH,
) -> DataFrame:
    """Build the monthly silver table as of `last_refresh`, then upsert late-arriving sales and corrections.

    Returns one row per month with its sale count and revenue before and after. `was_rewritten` is true if a sale was
    added to, removed from or updated in that partition. Files in all other partitions are left untouched.
    """
    bronze = read_input(spark, inputs, BRONZE)
    before_cutoff = col("loaded_at") < lit(last_refresh).cast("timestamp_ntz")
    warehouse = open_warehouse(spark, work_dir)
    refresh_silver(warehouse, bronze.filter(before_cutoff), MONTHLY_SILVER)
    initial_release = warehouse.release()
    refresh_silver(warehouse, bronze.filter(~before_cutoff), MONTHLY_SILVER)
    return compare_months(initial_release, warehouse.release())
