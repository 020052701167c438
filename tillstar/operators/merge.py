"""MERGE for tables without native support, in two steps: detect changed rows, then apply them to the target.

Between the steps, callers can identify the partitions that contain changes and avoid rewriting the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, struct

from tillstar.frames import union_by_name
from tillstar.operators.joins import is_broadcastable, split_by_bloom_filter
from tillstar.scratch import checkpoint_rows


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows share a merge key, making the result ambiguous."""


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update target rows that match a source row on all `keys`, insert unmatched source rows, and keep the rest.

    Null keys never match, duplicate target rows are preserved, and target-only columns keep their values.
    """
    return apply_changes(target, find_changes(target, source, keys), keys)


def find_changes(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the new or changed source rows, checkpointed, with the number of matching target rows in `stored_rows`.

    Uses a union and one aggregation instead of a join, so duplicates are combined map-side before the shuffle.
    Raises `AmbiguousMergeError` if two source rows share all `keys`. Rows with a null key are inserts and may repeat.
    """
    fields = [name for name in source.columns if name not in keys]
    keys_not_null = expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))

    # Compare the non-key fields as one struct, which is null-safe and avoids shuffling per-column aggregates.
    combined = union_by_name(
        [
            target.select(*keys, struct(*fields).alias("_old")),
            source.select(*keys, struct(*fields).alias("_new")),
        ]
    )
    diff = (
        combined.filter(keys_not_null)
        .groupBy(*keys)
        .agg(
            count("_new").alias("incoming_rows"),
            count("_old").alias("stored_rows"),
            F.max("_new").alias("_new"),
            F.min("_old").alias("_least"),
            F.max("_old").alias("_greatest"),
        )
        .filter(
            "incoming_rows > 0 AND (incoming_rows > 1 OR stored_rows = 0 OR _new != _least OR _new != _greatest)"
        )
        .withColumns({name: col("_new")[name] for name in fields})
        .select(*source.columns, "incoming_rows", "stored_rows")
    )
    changes = checkpoint_rows(
        union_by_name(
            [diff, source.filter(~keys_not_null).withColumn("stored_rows", lit(0))]
        )
    )
    if duplicate := changes.filter("incoming_rows > 1").orderBy(*keys).first():
        key = {name: duplicate[name] for name in keys}
        raise AmbiguousMergeError(
            f"{duplicate.incoming_rows} incoming rows share the key {key}"
        )
    return changes.drop("incoming_rows")


def filter_updates(changes: DataFrame) -> DataFrame:
    """Return the rows from `find_changes` that update target rows."""
    return changes.filter("stored_rows > 0").drop("stored_rows")


def filter_inserts(changes: DataFrame) -> DataFrame:
    """Return the rows from `find_changes` that match no target row."""
    return changes.filter("stored_rows = 0").drop("stored_rows")


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the updates and inserts in `changes` to `target`, which only needs to contain the rows being updated."""
    updates, unchanged = filter_updates(changes), target.limit(0)
    if is_broadcastable(updates):
        updates = broadcast(updates)
    else:
        target, unchanged = split_by_bloom_filter(target, updates.select(*keys))
    fields = [name for name in updates.columns if name not in keys]
    joined = target.join(
        updates.select(*keys, struct(*fields).alias("_new")), list(keys), "left"
    )
    merged = joined.withColumns(
        {name: expr(f"if(_new IS NULL, {name}, _new.{name})") for name in fields}
    )
    return union_by_name(
        [merged.select(*target.columns), unchanged, filter_inserts(changes)]
    )
