"""Repair data quality issues left in the star schema by earlier loads. Each repair publishes its tables in one release."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tillstar.frames import union_by_name
from tillstar.functions.sales import dimension_member_columns
from tillstar.operators.dimensions import build_key_lookup
from tillstar.operators.joins import broadcast_if_small, lookup_join
from tillstar.operators.ordering import number_rows
from tillstar.operators.star import (
    Dimensions,
    with_surrogate_keys,
    with_dimension_columns,
)
from tillstar.parallel import run_in_parallel
from tillstar.plans.gold.calendar import stage_dates
from tillstar.plans.gold.dimension_loads import (
    read_release_dimensions,
    greatest_stored_key,
)
from tillstar.plans.gold.fact_loads import get_fact_value_columns
from tillstar.schema import (
    APPEND_ONLY,
    BRONZE,
    BUSINESS_KEYS,
    DIMENSIONS,
    FACT,
    FACT_DETAILS,
    SHARED_DIMENSIONS,
    SOURCE,
    STAR_TABLES,
    STORE,
    TRANSACTION,
    Dimension,
    Table,
)
from tillstar.scratch import checkpoint_rows
from tillstar.sources.inputs import Inputs, read_input
from tillstar.sources.warehouse import Draft, Warehouse, open_warehouse

UNRESOLVED_FACT_ROWS = Table("fact_broken_keys")
REMOVED_FACT_ROWS = Table("fact_removed_rows", layout=APPEND_ONLY)
MERGED_STORE_KEYS = Table("dim_store_merged_keys", layout=APPEND_ONLY)
RETIRED_MEMBERS = Table("retired_members", layout=APPEND_ONLY)


def key_map_table(dimension: Dimension) -> Table:
    """Return the table that logs a dimension's old-to-new key mappings, for external consumers that hold old keys."""
    return Table(f"{dimension.table.name}_key_map", layout=APPEND_ONLY)


def repair_missing_keys(warehouse: Warehouse, source: DataFrame) -> None:
    """Resolve null and orphaned product, store and vendor keys from each fact row's source sale, then deduplicate.

    Rows with a null transaction key cannot be identified as duplicates, so they are all retained.
    """
    draft = warehouse.draft()
    fact = draft.read(FACT)
    dimensions = read_release_dimensions(draft)
    checked = checkpoint_rows(_with_valid_keys(fact, dimensions))
    all_keys_valid = least(
        *(_is_valid_key(dimension) for dimension in SHARED_DIMENSIONS)
    )
    repaired = checkpoint_rows(
        _repair_keys(checked.filter(~all_keys_valid), source, dimensions)
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        df = df.select(*fact.columns)
        return union_by_name(
            [
                df.filter(isnotnull(TRANSACTION.key)).distinct(),
                df.filter(isnull(TRANSACTION.key)),
            ]
        )

    run_in_parallel(
        warehouse.spark,
        lambda: draft.write(
            FACT, deduplicate(union_by_name([checked.filter(all_keys_valid), repaired]))
        ),
        lambda: draft.write(
            UNRESOLVED_FACT_ROWS, deduplicate(repaired.filter(~all_keys_valid))
        ),
    )
    draft.publish()


def _is_valid_key(dimension: Dimension) -> Column:
    return isnotnull(f"sound_{dimension.key}")


def _with_valid_keys(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add a `sound_<key>` copy of each shared dimension key, null if the key has no matching member."""
    for dimension in SHARED_DIMENSIONS:
        members = dimensions[dimension].select(
            dimension.key, col(dimension.key).alias(f"sound_{dimension.key}")
        )
        fact = lookup_join(fact, members, dimension.key)
    return fact


def _repair_keys(
    invalid_rows: DataFrame, source: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Replace each invalid key with the surrogate key looked up from the row's source sale, if there is a match."""
    keys = [dimension.key for dimension in SHARED_DIMENSIONS]
    transactions = dimensions[TRANSACTION].join(
        invalid_rows.select(TRANSACTION.key).distinct(), TRANSACTION.key
    )
    sales = source.select(*BUSINESS_KEYS).join(transactions, "transaction_id")
    keyed_sales = with_surrogate_keys(
        sales, {dimension: dimensions[dimension] for dimension in SHARED_DIMENSIONS}
    )
    return (
        lookup_join(
            invalid_rows,
            keyed_sales.select(TRANSACTION.key, struct(*keys).alias("wanted")),
            TRANSACTION.key,
        )
        .withColumns(
            {f"sound_{key}": coalesce(f"sound_{key}", f"wanted.{key}") for key in keys}
        )
        .withColumns({key: coalesce(f"sound_{key}", key) for key in keys})
        .drop("wanted")
    )


def sync_with_source(warehouse: Warehouse, source: DataFrame) -> None:
    """Replace each transaction's fact rows with one current row, or remove them if it was deleted from the source.

    The four-key upsert can do neither. Removed rows are logged as 'deleted', or as 'set_aside' if they have no match in
    the transaction dimension. Columns not populated by any load keep their maximum value per transaction.
    """
    draft = warehouse.draft()
    fact = draft.read(FACT)
    loaded_columns = {*FACT.schema.names, *FACT_DETAILS}
    extra_column_aggs = (
        F.max(name).alias(name) for name in fact.columns if name not in loaded_columns
    )
    fact_by_transaction = fact.groupBy(TRANSACTION.key).agg(
        count("*").alias("fact_rows"), *extra_column_aggs
    )
    transactions = fact_by_transaction.join(
        draft.read(TRANSACTION.table), TRANSACTION.key, "left"
    )
    sales = source.select(
        *BUSINESS_KEYS,
        *get_fact_value_columns(draft, source),
        lit(True).alias("in_source"),
    )
    reconciled = checkpoint_rows(
        lookup_join(transactions.drop("fact_rows"), sales, "transaction_id")
    )

    def stage_synced_rows() -> None:
        synced = with_surrogate_keys(
            reconciled.filter("in_source"),
            read_release_dimensions(draft, SHARED_DIMENSIONS),
        )
        draft.write(FACT, synced.select(*fact.columns))
        stage_dates(draft)

    def log_removed_rows() -> None:
        reason = when(isnull("transaction_id"), "set_aside").otherwise("deleted")
        removed = reconciled.filter(isnull("in_source")).select(
            TRANSACTION.key, "transaction_id", reason.alias("reason")
        )
        draft.append(
            REMOVED_FACT_ROWS,
            lookup_join(fact, broadcast_if_small(removed), TRANSACTION.key, "inner"),
        )

    run_in_parallel(warehouse.spark, stage_synced_rows, log_removed_rows)
    draft.publish()


def merge_duplicate_stores(warehouse: Warehouse) -> None:
    """Deduplicate stores, keeping each store's lowest surrogate key and remapping its fact rows to that key."""
    draft = warehouse.draft()
    stores = draft.read(STORE.table)
    fact = draft.read(FACT)
    deduplicated_stores = build_key_lookup(stores, STORE).select(*stores.columns)
    surviving_keys = deduplicated_stores.select(
        "store_id", col(STORE.key).alias("surviving_key")
    )
    key_map = lookup_join(stores, surviving_keys, "store_id").filter(
        col(STORE.key) != col("surviving_key")
    )
    key_map = checkpoint_rows(key_map.select(STORE.key, "surviving_key"))
    joined = lookup_join(fact, broadcast_if_small(key_map), STORE.key)
    remapped = joined.withColumn(STORE.key, coalesce("surviving_key", STORE.key))
    # The catalog is updated in write order, so even queries by table name never see an orphaned store key.
    draft.write(FACT, remapped.select(*fact.columns))
    draft.write(STORE.table, deduplicated_stores)
    draft.append(MERGED_STORE_KEYS, key_map.withColumnRenamed(STORE.key, "removed_key"))
    draft.publish()


def retire_unused_members(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Remove and log dimension members that are not referenced by any fact or bronze row.

    The member with the maximum surrogate key is always retained; otherwise the next load would reuse that key.
    """
    draft = warehouse.draft()
    fact = draft.read(FACT)

    def retire_members(dimension: Dimension) -> DataFrame:
        members = draft.read(dimension.table)
        key = dimension.key
        unused = checkpoint_rows(
            members.filter(col(key) < greatest_stored_key(draft, dimension))
            .join(fact.select(key).distinct(), key, "left_anti")
            .join(
                bronze.select(dimension.business_key).distinct(),
                dimension.business_key,
                "left_anti",
            )
        )
        draft.write(
            dimension.table,
            members.join(broadcast_if_small(unused.select(key)), key, "left_anti"),
        )
        return unused.select(
            *dimension_member_columns(dimension), col(key).alias("member_key")
        )

    retired = run_in_parallel(
        warehouse.spark,
        *(partial(retire_members, dimension) for dimension in DIMENSIONS),
    )
    draft.append(RETIRED_MEMBERS, union_by_name(retired))
    draft.publish()


def compact_keys(warehouse: Warehouse) -> None:
    """Renumber each dimension's surrogate keys from 1, preserving their order, and remap the fact table's keys.

    Orphaned keys are set to null, since they could otherwise reference an unrelated member after renumbering.
    """
    draft = warehouse.draft()
    fact = draft.read(FACT)
    renumber_tasks = (
        partial(_stage_renumbered_dimension, draft, dimension)
        for dimension in DIMENSIONS
    )
    for dimension, key_map in zip(
        DIMENSIONS, run_in_parallel(warehouse.spark, *renumber_tasks)
    ):
        fact = (
            lookup_join(fact, key_map, dimension.key)
            .withColumn(dimension.key, col("new_key"))
            .drop("new_key")
        )
    draft.write(FACT, fact)
    draft.publish()


def _stage_renumbered_dimension(draft: Draft, dimension: Dimension) -> DataFrame:
    """Write the dimension with consecutive keys and return the persisted mapping from its old key to `new_key`."""
    renumbered = number_rows(draft.read(dimension.table), [dimension.key], "new_key")
    draft.write(
        dimension.table,
        renumbered.withColumn(dimension.key, col("new_key")).drop("new_key"),
    )
    draft.append(
        key_map_table(dimension),
        renumbered.select(col(dimension.key).alias("old_key"), "new_key"),
    )
    return draft.read_last_write(key_map_table(dimension)).withColumnRenamed(
        "old_key", dimension.key
    )


def fact_missing_key_repair(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Repair null and orphaned keys in the fact table from the source sales, and drop the resulting duplicates.

    Returns the repaired fact table. Unresolved rows are retained and also written to `fact_broken_keys`.
    """
    warehouse = open_warehouse(spark, work_dir, inputs, adopting=STAR_TABLES)
    repair_missing_keys(warehouse, read_input(spark, inputs, SOURCE))
    return warehouse.table(FACT)


def fact_source_sync(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Apply source updates and deletes to the fact table, matching by transaction.

    Returns the table, with one row for each of its transactions that still exists in the source. New sales are not
    inserted. Removed rows are logged in `fact_removed_rows`.
    """
    warehouse = open_warehouse(spark, work_dir, inputs, adopting=STAR_TABLES)
    sync_with_source(warehouse, read_input(spark, inputs, SOURCE))
    return warehouse.table(FACT)


def dim_store_duplicate_repair(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the store dimension, keeping the lowest surrogate key for each store.

    Returns the remapped fact rows joined to their stores. The key mapping is logged in `dim_store_merged_keys`.
    """
    warehouse = open_warehouse(spark, work_dir, inputs, adopting=[STORE.table, FACT])
    merge_duplicate_stores(warehouse)
    return with_dimension_columns(
        warehouse.table(FACT), {STORE: warehouse.table(STORE.table)}
    )


def unused_member_cleanup(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Retire dimension members with no fact or bronze rows so that they no longer appear in reports.

    Returns the log of retired members with their former surrogate keys. Other keys are unchanged, and no key is reused.
    """
    warehouse = open_warehouse(spark, work_dir, inputs, adopting=STAR_TABLES)
    retire_unused_members(warehouse, read_input(spark, inputs, BRONZE))
    return warehouse.table(RETIRED_MEMBERS)


def surrogate_key_compaction(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Remove gaps in the surrogate keys of all four dimensions, preserving key order.

    Returns the fact table with the new keys. It is published together with the dimensions and their key maps.
    """
    warehouse = open_warehouse(spark, work_dir, inputs, adopting=STAR_TABLES)
    compact_keys(warehouse)
    return warehouse.table(FACT)
