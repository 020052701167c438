"""Deduplicate bronze records. A sale may be ingested many times; the version with the highest load ID is current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, isnotnull, struct

from tillstar.frames import union_by_name
from tillstar.functions.sales import category_code, revenue_per_unit
from tillstar.operators.joins import split_by_bloom_filter
from tillstar.operators.ordering import top_n_per_group
from tillstar.schema import SILVER


def get_latest_versions(bronze_df: DataFrame, by_transaction: bool = True) -> DataFrame:
    """Return the row with the highest load ID for each transaction. Duplicates are pruned before the shuffle.

    With `by_transaction`, the result is partitioned by transaction ID, which a downstream join on that key reuses.
    Callers without such a join can disable it. IDs are then counted first, and only potential duplicates are shuffled
    as full rows.
    """
    if by_transaction:
        return top_n_per_group(
            bronze_df, ["transaction_id"], [desc("load_id")], 1, "_version"
        ).drop("_version")
    candidates_df, unique_df = split_by_bloom_filter(
        bronze_df,
        bronze_df.groupBy("transaction_id").count().filter("count > 1").drop("count"),
    )
    return union_by_name([unique_df, get_latest_versions(candidates_df)])


def get_earliest_versions(bronze_df: DataFrame) -> DataFrame:
    """Return the row with the lowest load ID for each transaction."""
    return top_n_per_group(
        bronze_df, ["transaction_id"], ["load_id"], 1, "_version"
    ).drop("_version")


def with_silver_columns(sales_df: DataFrame) -> DataFrame:
    """Add the category code and revenue per unit to bronze sales and project to the silver schema."""
    derived_cols = {
        "product_category_code": category_code(),
        "revenue_per_unit": revenue_per_unit(),
    }
    return sales_df.withColumns(derived_cols).select(*SILVER.schema.names)


def to_silver(bronze_df: DataFrame, by_transaction: bool = True) -> DataFrame:
    """Return the latest version of each bronze sale in the silver schema."""
    return with_silver_columns(get_latest_versions(bronze_df, by_transaction))


def join_stored_version(
    incoming_df: DataFrame, stored_df: DataFrame, join_key: str = "transaction_id"
) -> DataFrame:
    """Left join each incoming row to its stored version on `join_key`, adding it as the `replaced` struct.

    Both sides are unique on the key, so this is a regular join, which reuses the shuffle from `get_latest_versions`.
    """
    return incoming_df.join(
        stored_df.select(join_key, struct(*stored_df.columns).alias("replaced")),
        join_key,
        "left",
    )


def is_newer() -> Column:
    """Return a predicate for `join_stored_version` rows that are new or have a higher load ID than the stored row."""
    return expr("replaced IS NULL OR load_id > replaced.load_id")


def filter_newer_versions(joined_df: DataFrame) -> DataFrame:
    """Filter the output of `join_stored_version` to the rows to upsert."""
    return joined_df.filter(is_newer())


def get_replaced_versions(changes_df: DataFrame) -> DataFrame:
    """Return the stored rows superseded by the output of `filter_newer_versions`."""
    return changes_df.filter(isnotnull("replaced")).select("replaced.*")
