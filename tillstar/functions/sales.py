"""Column expressions that derive values from a sale or compare two versions of it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, substring_index, try_divide

from tillstar.schema import SALE_COLUMNS, Dimension


def category_code() -> Column:
    """Return the SKU prefix before the first dash, or the whole SKU if it has no dash."""
    return substring_index("product_sku", "-", 1)


def revenue_per_unit() -> Column:
    """Return revenue divided by units sold, to 13 decimal places, or null if no units were sold."""
    return try_divide("revenue", "units_sold")


def dimension_member_columns(dimension: Dimension) -> tuple[Column, Column]:
    """Return a row's dimension member as `dimension_name` and `business_key`, so all dimensions share one schema."""
    return lit(dimension.name).alias("dimension_name"), col(
        dimension.business_key
    ).alias("business_key")


def list_matching_conditions(conditions: Mapping[str, str]) -> Column:
    """Return the comma-separated names of the SQL conditions that are true, in alphabetical order."""
    name_exprs = (
        f"if({conditions[name]}, '{name}', NULL)" for name in sorted(conditions)
    )
    return expr(f"concat_ws(',', {', '.join(name_exprs)})")


def list_differing_columns(left: str, right: str) -> Column:
    """Return the comma-separated names of the sales columns that differ between two structs (null-safe comparison)."""
    return list_matching_conditions(
        {
            name: f"{left}.{name} IS DISTINCT FROM {right}.{name}"
            for name in SALE_COLUMNS
        }
    )
