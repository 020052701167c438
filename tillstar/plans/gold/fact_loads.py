"""Load sales into the fact table as rows of four surrogate keys and two measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import greatest, isnull

from tillstar.frames import union_by_name
from tillstar.functions.dates import date_key, sale_date
from tillstar.operators.merge import apply_changes, find_changes, filter_updates
from tillstar.operators.star import fact_rows, with_surrogate_keys
from tillstar.parallel import run_in_parallel
from tillstar.plans.gold.calendar import stage_dates
from tillstar.plans.gold.dimension_loads import read_catalog_dimensions
from tillstar.plans.versioned import read_current_sales, read_pruned_for_batch
from tillstar.schema import (
    BUSINESS_KEYS,
    DATE_KEY,
    DIMENSION_TABLES,
    FACT,
    FACT_DETAILS,
    FACT_KEYS,
    MEASURES,
    SALE,
    SHARED_DIMENSIONS,
    STAR_TABLES,
    TRANSACTION,
    Table,
    columns,
)
from tillstar.scratch import checkpoint_as_parquet
from tillstar.sources.inputs import Inputs
from tillstar.sources.layout import COMPRESSION
from tillstar.sources.warehouse import Draft, Release, Warehouse, open_warehouse

HELD_BACK_SALES = Table(
    "held_back_sales", columns(*(SALE[name] for name in BUSINESS_KEYS), *FACT.schema)
)


def get_fact_value_columns(release: Release, sales: DataFrame) -> list[Column | str]:
    """Return the value columns to select from `sales`: the measures and any detail columns present in the fact table."""
    detail_columns = (name for name in FACT_DETAILS if name in release.columns(FACT))
    derived_columns = (
        {}
        if DATE_KEY in sales.columns
        else {DATE_KEY: date_key(sale_date()).alias(DATE_KEY)}
    )
    return [*MEASURES, *(derived_columns.get(name, name) for name in detail_columns)]


def stage_fact_merge(
    draft: Draft, keyed_sales: DataFrame, has_all_members: bool = False
) -> None:
    """Upsert sales with business and surrogate keys into the draft's fact table, matching on all four surrogate keys.

    Only partitions with changed values are rewritten. A sale with a null key would never match and would be
    reinserted on every run, so it is quarantined in `held_back_sales` until it arrives with all its keys.

    `has_all_members` means the dimensions contain every referenced member, so a missing key can only come from a null
    product, store or vendor. Those sales are then filtered out before the lookups, and the remaining sales drop each
    business key after its lookup.
    """
    keyed_sales = keyed_sales.select(
        *BUSINESS_KEYS, *FACT_KEYS, *get_fact_value_columns(draft, keyed_sales)
    )
    if has_all_members:
        has_null_key = greatest(
            *(isnull(dimension.business_key) for dimension in SHARED_DIMENSIONS)
        )
        incoming = checkpoint_as_parquet(
            keyed_sales.filter(~has_null_key).drop(*BUSINESS_KEYS), COMPRESSION
        )
    else:
        has_null_key = greatest(*(isnull(key) for key in FACT_KEYS))
        keyed_sales = checkpoint_as_parquet(keyed_sales, COMPRESSION)
        incoming = keyed_sales.filter(~has_null_key).drop(*BUSINESS_KEYS)

    def merge_facts() -> None:
        changes = find_changes(
            read_pruned_for_batch(draft, FACT, incoming, TRANSACTION.key),
            incoming,
            FACT_KEYS,
        )
        draft.rewrite(
            FACT,
            filter_updates(changes),
            lambda existing: apply_changes(existing, changes, FACT_KEYS),
        )
        stage_dates(draft)

    def quarantine_sales() -> None:
        # Selecting only distinct IDs lets Spark optimize away the lookup joins.
        incoming_ids = keyed_sales.select("transaction_id").distinct()
        still_quarantined = draft.read(HELD_BACK_SALES).join(
            incoming_ids, "transaction_id", "left_anti"
        )
        draft.write(
            HELD_BACK_SALES,
            union_by_name([still_quarantined, keyed_sales.filter(has_null_key)]),
        )

    run_in_parallel(draft.spark, merge_facts, quarantine_sales)


def load_fact(warehouse: Warehouse, sales: DataFrame) -> None:
    """Look up surrogate keys in the catalog's dimension tables, then create the fact table or merge the sales into it."""
    draft = warehouse.draft()
    sales = sales.select(*BUSINESS_KEYS, *get_fact_value_columns(draft, sales))
    dimensions = read_catalog_dimensions(warehouse)
    if draft.has(FACT):
        stage_fact_merge(draft, with_surrogate_keys(sales, dimensions))
    else:
        draft.write(FACT, fact_rows(sales, dimensions))
    draft.publish()


def fact_sales_first_load(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Create the fact table by replacing each sale's business keys with surrogate keys from the stored dimensions.

    Returns the table, with exactly one row per sale. An unmatched business key yields a null surrogate key, and a store
    with duplicate dimension rows resolves to its lowest key.
    """
    warehouse = open_warehouse(spark, work_dir, inputs, adopting=DIMENSION_TABLES)
    load_fact(warehouse, read_current_sales(spark, inputs))
    return warehouse.table(FACT)


def fact_sales_merge(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Merge the sales into the stored fact table: corrected amounts overwrite and new sales are added.

    Returns the whole table. Nothing is deleted, so repeated rows stay, as does the old row of a sale whose keys have
    changed. Sales without all four members go to `held_back_sales`.
    """
    warehouse = open_warehouse(spark, work_dir, inputs, adopting=STAR_TABLES)
    load_fact(warehouse, read_current_sales(spark, inputs))
    return warehouse.table(FACT)
