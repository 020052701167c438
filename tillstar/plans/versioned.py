"""Read the latest version of each sale, and upsert new versions at a cost that scales with batch size, not history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstar.frames import union_by_name
from tillstar.operators.joins import (
    broadcast_if_small,
    lookup_join,
    prefilter_by_batch_keys,
)
from tillstar.operators.versions import get_replaced_versions, to_silver
from tillstar.schema import BRONZE, ID_NUMBER, SILVER, TRANSACTION, Table
from tillstar.sources.inputs import Inputs, has_input, read_input
from tillstar.sources.warehouse import Draft, Release

# Maps each join key to a SQL expression that buckets its values into contiguous ranges.
_KEY_BUCKET_EXPRS = {
    "transaction_id": f"{ID_NUMBER} div {2**16}",
    TRANSACTION.key: f"{TRANSACTION.key} div {2**16}",
}


def read_current_sales(
    spark: SparkSession, inputs: Inputs, by_transaction: bool = True
) -> DataFrame:
    """Read the latest version of each sale from silver if available (as in a mart), or else derive it from bronze.

    For `by_transaction`, see `get_latest_versions`.
    """
    if has_input(spark, inputs, SILVER):
        return read_input(spark, inputs, SILVER)
    return to_silver(read_input(spark, inputs, BRONZE), by_transaction)


def read_pruned_for_batch(
    release: Release, table: Table, batch: DataFrame, key: str = "transaction_id"
) -> DataFrame:
    """Read a table, pruned to the rows that could match the batch on `key`. A missing table is read as empty."""
    stored = release.read(table)
    return (
        prefilter_by_batch_keys(stored, batch, key, expr(_KEY_BUCKET_EXPRS[key]))
        if release.has(table)
        else stored
    )


def stage_versions(draft: Draft, table: Table, changes: DataFrame) -> None:
    """Stage an upsert of `changes`, the checkpointed output of `filter_newer_versions`."""
    stage_replacement(
        draft,
        table,
        get_replaced_versions(changes),
        changes.select(*table.schema.names),
    )


def stage_replacement(
    draft: Draft,
    table: Table,
    stale_rows: DataFrame,
    new_rows: DataFrame,
    key: str = "transaction_id",
) -> None:
    """Stage a delete of the rows matching the checkpointed `stale_rows` on `key`, and an insert of `new_rows`.

    Only partitions with deletes are rewritten. Insert-only partitions get an additional folder.
    """
    if draft.has(table):
        stale_keys = broadcast_if_small(stale_rows.select(key))
        draft.rewrite(
            table,
            stale_rows,
            lambda stored: union_by_name(
                [lookup_join(stored, stale_keys, key, "left_anti"), new_rows]
            ),
        )
    else:
        draft.write(table, new_rows)
