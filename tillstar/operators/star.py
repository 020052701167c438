"""Star schema joins that map business keys to surrogate keys and back."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillstar.operators.dimensions import build_key_lookup
from tillstar.operators.joins import lookup_join
from tillstar.schema import BUSINESS_KEYS, FACT, Dimension

Dimensions = Mapping[Dimension, DataFrame]


def with_surrogate_keys(sales_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Look up each sale's surrogate keys by business key, null if unmatched. No rows are dropped or duplicated.

    A large dimension has no key skew, so it is joined first with a regular join, which reuses the partitioning by
    transaction from deduplicating the sales.
    """
    for dimension in sorted(dimensions, key=lambda dimension: not dimension.large):
        lookup_df = build_key_lookup(dimensions[dimension], dimension).select(
            dimension.business_key, dimension.key
        )
        if dimension.large:
            sales_df = sales_df.join(lookup_df, dimension.business_key, "left")
        else:
            sales_df = lookup_join(sales_df, lookup_df, dimension.business_key)
    return sales_df


def fact_rows(sales_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build one fact row per sale."""
    return with_surrogate_keys(sales_df, dimensions).select(*FACT.schema.names)


def with_dimension_columns(fact_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Left join each dimension's columns to the fact rows by surrogate key. Unmatched keys yield nulls."""
    for dimension, dim_df in dimensions.items():
        fact_df = lookup_join(fact_df, dim_df, dimension.key)
    return fact_df


def denormalize_fact(
    fact_df: DataFrame, dimensions: Dimensions, *attributes: str
) -> DataFrame:
    """Return the fact rows with their four business keys prepended and any dimension `attributes` appended."""
    return with_dimension_columns(fact_df, dimensions).select(
        *BUSINESS_KEYS, *FACT.schema.names, *attributes
    )
