"""Rebuild the gold layer from stored silver when the star schema is corrupted or bronze has been archived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.star import denormalize_fact, with_surrogate_keys
from tillstar.parallel import run_in_parallel
from tillstar.plans.gold.calendar import stage_dates
from tillstar.plans.gold.dimension_loads import (
    read_release_dimensions,
    read_catalog_dimensions,
)
from tillstar.plans.gold.fact_loads import HELD_BACK_SALES, get_fact_value_columns
from tillstar.plans.gold.star_loads import stage_dimension_members
from tillstar.plans.reports.stores import build_units_report
from tillstar.plans.versioned import read_current_sales
from tillstar.schema import (
    BUSINESS_KEYS,
    DIMENSION_TABLES,
    FACT,
    FACT_KEYS,
    SILVER,
    TRANSACTION,
    Table,
)
from tillstar.scratch import checkpoint_as_parquet
from tillstar.sources.inputs import Inputs
from tillstar.sources.layout import COMPRESSION
from tillstar.sources.warehouse import Draft, Warehouse, open_warehouse

STORE_YEAR_UNITS = Table("units_by_store_year")


def stage_star(draft: Draft) -> None:
    """Upsert the dimensions from the draft's silver table and overwrite the fact table with one row per silver sale."""
    sales = draft.read(SILVER)
    facts = sales.select(
        *BUSINESS_KEYS, *get_fact_value_columns(draft, sales), "load_id"
    )
    facts = with_surrogate_keys(facts, read_release_dimensions(draft, [TRANSACTION]))
    if draft.has(TRANSACTION.table):
        facts = checkpoint_as_parquet(facts, COMPRESSION)
    keyed_sales = stage_dimension_members(draft, sales, facts=facts)
    draft.write(
        FACT,
        keyed_sales.select(*FACT_KEYS, *get_fact_value_columns(draft, keyed_sales)),
    )
    draft.forget(HELD_BACK_SALES)
    stage_dates(draft)


def rebuild_gold(warehouse: Warehouse) -> None:
    """Rebuild the star schema and the units report from the warehouse's silver table, and publish them together."""
    draft = warehouse.draft()
    if not draft.has(SILVER):
        raise LookupError(
            f"the warehouse at {warehouse.root.path} has no silver table to rebuild gold from"
        )
    run_in_parallel(
        warehouse.spark,
        lambda: stage_star(draft),
        lambda: draft.write(STORE_YEAR_UNITS, build_units_report(draft.read(SILVER))),
    )
    draft.publish()


def gold_rebuild_from_silver(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema and the units report from stored silver, preserving existing surrogate keys.

    Silver is written first if the work directory has none; after that, bronze is not read. Returns one denormalized
    fact row per sale. A null business key yields a null surrogate key.
    """
    warehouse = open_warehouse(spark, work_dir, inputs, adopting=DIMENSION_TABLES)
    if not warehouse.release().has(SILVER):
        warehouse.save(SILVER, read_current_sales(spark, inputs, by_transaction=False))
    rebuild_gold(warehouse)
    return denormalize_fact(
        warehouse.table(FACT),
        read_catalog_dimensions(warehouse),
        "product_category_code",
        "store_name",
    )
