"""DataFrame helpers to select, filter and deduplicate a corpus, avoiding shuffling the text where possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tillstar.operators.joins import lookup_join
from tillstar.scratch import checkpoint_as_parquet

# Maximum number of ids to broadcast. At this size the hash table takes a few dozen megabytes.
BROADCAST_IDS = 1_000_000

_UNIFORM_BITS = 53


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return documents.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1). It is deterministic, so task retries get the same result."""
    return shiftrightunsigned(xxhash64(*columns), 64 - _UNIFORM_BITS) / float(
        2**_UNIFORM_BITS
    )


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose `doc_id` is in `ids`. Broadcasts up to `BROADCAST_IDS` numeric ids to avoid a shuffle."""
    return lookup_join(documents, _broadcast_ids_if_small(ids), "doc_id", "left_semi")


def exclude_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` is in `ids`. Broadcasts up to `BROADCAST_IDS` numeric ids to avoid a shuffle."""
    return lookup_join(documents, _broadcast_ids_if_small(ids), "doc_id", "left_anti")


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", order_by: Sequence[str] = ("text",)
) -> DataFrame:
    """Keep the row with the greatest `order_by` values for each key, dropping rows with a null key.

    In the common case with no duplicates, only the key column is scanned.
    """
    keyed_rows = rows.filter(col(key).isNotNull())
    duplicate_keys = keyed_rows.groupBy(key).count().filter(col("count") > 1)
    if duplicate_keys.count() == 0:
        return keyed_rows
    duplicate_keys = _broadcast_ids_if_small(duplicate_keys, key)
    deduplicated = lookup_join(keyed_rows, duplicate_keys, key, "left_semi").groupBy(
        key
    )
    deduplicated = deduplicated.agg(
        max_by(struct("*"), struct(*order_by)).alias("row")
    ).select("row.*")
    return lookup_join(keyed_rows, duplicate_keys, key, "left_anti").union(deduplicated)


def _broadcast_ids_if_small(ids: DataFrame, key: str = "doc_id") -> DataFrame:
    checkpointed = checkpoint_as_parquet(ids.select(key))
    is_broadcastable = (
        isinstance(checkpointed.schema[key].dataType, NumericType)
        and checkpointed.count() <= BROADCAST_IDS
    )
    return broadcast(checkpointed) if is_broadcastable else checkpointed
