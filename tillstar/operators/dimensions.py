"""Generic SCD Type 1 dimension loading: extract members from sales, assign surrogate keys, overwrite attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit, max_by, min_by, when

from tillstar.functions.dates import sale_order
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordering import number_rows
from tillstar.schema import Dimension
from tillstar.scratch import checkpoint_rows


def latest_value(name: str) -> Column:
    """Aggregate a column to its latest non-null value, in sale order."""
    return max_by(name, when(isnotnull(name), sale_order()))


def extract_members(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per non-null business key in `sales`, with its latest non-null attribute values."""
    sales_with_key = sales.filter(isnotnull(dimension.business_key))
    group_cols = [dimension.business_key, *dimension.derived]
    if not dimension.described:
        return sales_with_key.select(*group_cols).distinct()
    return sales_with_key.groupBy(*group_cols).agg(
        *(latest_value(name).alias(name) for name in dimension.described)
    )


def get_max_surrogate_key(existing: DataFrame, dimension: Dimension) -> int:
    """Return the highest assigned surrogate key, or 0 for an empty dimension."""
    return existing.agg(coalesce(F.max(dimension.key), lit(0))).first()[0]


def build_new_members(
    members: DataFrame, existing: DataFrame, dimension: Dimension, after_key: int
) -> DataFrame:
    """Return members not in `existing`, with consecutive surrogate keys from `after_key` + 1 in business key order."""
    existing_keys = build_key_lookup(existing, dimension).select(dimension.business_key)
    new_members = members.join(existing_keys, dimension.business_key, "left_anti")
    if dimension.large:
        # Sorting reads its input twice, and this join is too expensive to recompute.
        new_members = checkpoint_rows(new_members)
    keyed_members = number_rows(
        new_members, [dimension.business_key], dimension.key, after=after_key
    )
    return keyed_members.select(dimension.key, *members.columns)


def overwrite_attributes(
    existing: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Overwrite the attributes of existing rows with non-null values from `members`, preserving their keys."""
    if not dimension.attributes:
        return existing
    aliases = {name: f"_incoming_{name}" for name in dimension.attributes}
    joined = lookup_join(
        existing, members.withColumnsRenamed(aliases), dimension.business_key
    )
    updated = joined.withColumns(
        {name: coalesce(alias, name) for name, alias in aliases.items()}
    )
    return updated.select(*existing.columns)


def build_key_lookup(existing: DataFrame, dimension: Dimension) -> DataFrame:
    """Build the surrogate key lookup for sales, deduplicating by business key and keeping the lowest surrogate key."""
    if not dimension.may_repeat:
        return existing
    value_cols = [
        name
        for name in existing.columns
        if name not in (dimension.key, dimension.business_key)
    ]
    return existing.groupBy(dimension.business_key).agg(
        F.min(dimension.key).alias(dimension.key),
        *(min_by(name, dimension.key).alias(name) for name in value_cols),
    )
