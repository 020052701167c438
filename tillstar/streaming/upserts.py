"""Streaming upserts into silver, the star schema and the units report.

A correction may arrive months after its sale, so streaming state can never expire. It is kept in tables rather than in
Spark's state store: each row has a load_id and is only replaced by a row with a higher one. This makes the upserts
idempotent and independent of arrival order.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillstar.operators.star import denormalize_fact
from tillstar.operators.versions import (
    get_latest_versions,
    filter_newer_versions,
    get_replaced_versions,
    join_stored_version,
)
from tillstar.parallel import run_in_parallel
from tillstar.plans.gold.dimension_loads import read_release_dimensions
from tillstar.plans.gold.star_loads import (
    SALE_ORDER,
    stage_dimension_members,
    lookup_transaction_keys,
)
from tillstar.plans.silver.loads import refresh_silver
from tillstar.plans.silver.units_report import (
    UNITS_LEDGER,
    read_units_report,
    update_units_report,
)
from tillstar.plans.versioned import (
    stage_replacement,
    stage_versions,
    read_pruned_for_batch,
)
from tillstar.schema import (
    BIGINT,
    BRONZE,
    BY_ID_BLOCK,
    FACT,
    MEASURES,
    SILVER,
    TRANSACTION,
    Table,
    columns,
)
from tillstar.scratch import checkpoint_rows
from tillstar.sources.inputs import Inputs
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.arrivals import Feed
from tillstar.streaming.replay import replay_bronze

VERSIONED_FACT = replace(FACT, schema=columns(*FACT.schema, load_id=BIGINT))

# Tracks which version of each sale is in the star schema, plus the columns needed to recompute store names.
_LEDGER_COLUMNS = (*SALE_ORDER, "load_id", "store_id", "store_name")
STAR_LEDGER = Table(
    "star_ledger",
    columns(*(BRONZE.schema[name] for name in _LEDGER_COLUMNS)),
    BY_ID_BLOCK,
)

_STAR_COLUMNS = (*_LEDGER_COLUMNS, "product_sku", "vendor_id", *MEASURES)


def silver_writer(feed: Feed, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that upserts each batch into silver."""
    stream_df = feed.landed_rows(warehouse.spark)
    return feed.each_batch(
        stream_df,
        lambda batch_df, _: refresh_silver(warehouse, batch_df, loads_in_order=False),
    )


def units_report_writer(feed: Feed, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that applies each batch to the stored report of units by store and year."""
    stream_df = feed.landed_rows(warehouse.spark).select(*UNITS_LEDGER.schema.names)
    return feed.each_batch(
        stream_df, lambda batch_df, _: update_units_report(warehouse, batch_df)
    )


def star_writer(feed: Feed, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that upserts each batch into the four dimensions and then into the fact table."""
    stream_df = feed.landed_rows(warehouse.spark).select(*_STAR_COLUMNS)
    return feed.each_batch(
        stream_df, lambda batch_df, _: upsert_star(warehouse, batch_df)
    )


def upsert_star(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Add the batch's dimension members, then upsert its fact rows by transaction, all in one release.

    Unlike the nightly merge on four keys, this replaces a sale's row even if a correction has changed its keys. This
    requires a ledger of applied versions, so it cannot be used on a star schema built by nightly loads.
    """
    draft = warehouse.draft()
    stored_versions_df = read_pruned_for_batch(draft, STAR_LEDGER, batch_df).select(
        "transaction_id", "load_id"
    )
    changes_df = filter_newer_versions(
        join_stored_version(
            get_latest_versions(batch_df.select(*_STAR_COLUMNS)), stored_versions_df
        )
    )
    changes_df = checkpoint_rows(lookup_transaction_keys(changes_df, draft, batch_df))
    ledger_df = draft.read(STAR_LEDGER) if draft.has(STAR_LEDGER) else None

    def stage_star() -> None:
        fact_df = stage_dimension_members(
            draft, changes_df, ledger_df, get_replaced_versions(changes_df)
        ).select(*VERSIONED_FACT.schema.names)
        stage_replacement(
            draft,
            VERSIONED_FACT,
            changes_df.filter("replaced IS NOT NULL"),
            fact_df,
            TRANSACTION.key,
        )

    run_in_parallel(
        warehouse.spark,
        stage_star,
        lambda: stage_versions(draft, STAR_LEDGER, changes_df),
    )
    draft.publish()


def stream_silver_upsert(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Replay bronze as a stream into an empty silver table.

    Returns the silver table: the latest version of each sale by load_id, with that load_id, regardless of arrival order.
    """
    return replay_bronze(spark, inputs, work_dir, silver_writer).release().read(SILVER)


def stream_store_year_units(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Replay bronze as a stream into an incrementally updated report of units by year and store name.

    Returns the final report. Duplicates are counted once, and a correction retracts the sale's previous contribution,
    even from a different report row. Rows with no remaining sales are removed.
    """
    return read_units_report(
        replay_bronze(
            spark, inputs, work_dir, units_report_writer, UNITS_LEDGER.schema.names
        )
    )


def stream_star_upsert(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Replay bronze as a stream into an empty star schema, loading dimensions before the facts that reference them.

    Returns one fact row per sale, with its business keys. Surrogate keys depend on arrival order but never change.
    """
    release = replay_bronze(
        spark, inputs, work_dir, star_writer, _STAR_COLUMNS
    ).release()
    return denormalize_fact(
        release.read(VERSIONED_FACT), read_release_dimensions(release)
    )
