"""Load the four dimensions from silver sales. Existing members keep their surrogate keys; new ones continue the sequence.

New keys are assigned in business key order, so they do not depend on input ordering or partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from enum import Enum
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, isnotnull, isnull, lit, when

from tillstar.frames import union_by_name
from tillstar.functions.sales import dimension_member_columns
from tillstar.operators.dimensions import (
    get_max_surrogate_key,
    build_key_lookup,
    extract_members,
    build_new_members,
    overwrite_attributes,
)
from tillstar.operators.star import Dimensions
from tillstar.parallel import run_in_parallel
from tillstar.plans.versioned import read_current_sales
from tillstar.schema import (
    BRONZE,
    DIMENSIONS,
    FACT,
    PRODUCT,
    STORE,
    TEXT,
    TRANSACTION,
    VENDOR,
    Dimension,
)
from tillstar.scratch import checkpoint_rows
from tillstar.sources.inputs import Inputs, has_input, read_dimensions, read_input
from tillstar.sources.warehouse import (
    Draft,
    Release,
    Warehouse,
    adopt_tables,
    open_warehouse,
)


class LoadMode(str, Enum):
    """Whether a load is initial or incremental. `AUTO` loads incrementally if the target table exists."""

    AUTO = "auto"
    INITIAL = "initial"
    INCREMENTAL = "incremental"


def read_release_dimensions(
    release: Release, dimensions: Iterable[Dimension] = DIMENSIONS
) -> Dimensions:
    """Read the given dimension tables from a release or draft. Defaults to all four."""
    return {dimension: release.read(dimension.table) for dimension in dimensions}


def read_catalog_dimensions(warehouse: Warehouse) -> Dimensions:
    """Read the four published dimension tables from the catalog."""
    return {dimension: warehouse.table(dimension.table) for dimension in DIMENSIONS}


def resolve_stored_dimension(release: Release, dimension: Dimension) -> Dimension:
    """Return the dimension with `described` extended by the optional attributes present in its stored table."""
    optional_attributes = tuple(
        name for name in dimension.optional if name in release.columns(dimension.table)
    )
    return replace(dimension, described=dimension.described + optional_attributes)


def greatest_stored_key(release: Release, dimension: Dimension) -> int:
    """Return the maximum surrogate key. Keys only increase, so it is in the last write unless that write was empty."""
    table = dimension.table
    if not release.has(table):
        return 0
    return get_max_surrogate_key(
        release.read_last_write(table), dimension
    ) or get_max_surrogate_key(release.read(table), dimension)


def stage_dimension(draft: Draft, dimension: Dimension, sales: DataFrame) -> None:
    """Upsert the members in `sales` into the draft's dimension table, treating a missing table as empty."""
    dimension = resolve_stored_dimension(draft, dimension)
    existing = draft.read(dimension.table)
    incoming = extract_members(sales, dimension)
    if dimension.attributes:
        incoming = checkpoint_rows(incoming)
    new_members = build_new_members(
        incoming, existing, dimension, after_key=greatest_stored_key(draft, dimension)
    )
    if dimension.large:
        draft.append(dimension.table, new_members)
    else:
        draft.write(
            dimension.table,
            union_by_name(
                [overwrite_attributes(existing, incoming, dimension), new_members]
            ),
        )


def load_dimensions(
    warehouse: Warehouse,
    dimensions: Sequence[Dimension],
    sales: DataFrame,
    mode: LoadMode | str = LoadMode.AUTO,
) -> None:
    """Create or update dimension tables and publish them together.

    Initial mode reassigns surrogate keys, so it is rejected if a fact table still references the old ones.
    """
    draft = warehouse.draft()
    if LoadMode(mode) is LoadMode.INITIAL:
        if draft.has(FACT):
            raise ValueError(
                "new keys would not fit the stored fact table; run an initial load of the whole mart"
            )
        draft.forget(*(dimension.table for dimension in dimensions))
    run_in_parallel(
        warehouse.spark,
        *(
            partial(stage_dimension, draft, dimension, sales)
            for dimension in dimensions
        ),
    )
    draft.publish()


def preview_changes(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compare the stored and incoming value of each member in `sales` and classify it as new, changed or unchanged."""

    def compare_members(dimension: Dimension) -> DataFrame:
        business_key = col(dimension.business_key).alias("business_key")
        value = _first_attribute(dimension)
        incoming = extract_members(sales, dimension).select(
            business_key, value.alias("incoming_value")
        )
        existing = build_key_lookup(dimensions[dimension], dimension).select(
            business_key,
            col(dimension.key).alias("stored_key"),
            value.alias("stored_value"),
        )
        return incoming.join(existing, "business_key", "left").withColumn(
            "dimension_name", lit(dimension.name)
        )

    is_changed = isnotnull("incoming_value") & ~equal_null(
        "incoming_value", "stored_value"
    )
    change_kind = (
        when(isnull("stored_key"), "new")
        .when(is_changed, "changed")
        .otherwise("unchanged")
    )
    return (
        union_by_name(map(compare_members, dimensions))
        .select(
            "dimension_name",
            "business_key",
            "stored_key",
            "stored_value",
            "incoming_value",
        )
        .withColumn("change_kind", change_kind)
    )


def _first_attribute(dimension: Dimension) -> Column:
    return (
        col(dimension.attributes[0]) if dimension.attributes else lit(None).cast(TEXT)
    )


def _checkpoint_sales(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Checkpoint the current sales, keeping only the columns needed to build the four dimensions."""
    column_names = (
        name
        for dimension in DIMENSIONS
        for name in (dimension.business_key, *dimension.attributes, *dimension.optional)
    )
    return checkpoint_rows(
        read_current_sales(spark, inputs).select(
            *column_names, "sale_year", "sale_month", "sale_day"
        )
    )


def _load_stored_dimension(
    sales: DataFrame,
    dimension: Dimension,
    inputs: Inputs,
    work_dir: str | None,
    mode: str,
) -> DataFrame:
    warehouse = open_warehouse(sales.sparkSession, work_dir)
    if has_input(sales.sparkSession, inputs, dimension.table):
        adopt_tables(warehouse, inputs, [dimension.table])
    load_dimensions(warehouse, [dimension], sales, mode)
    return warehouse.table(dimension.table)


def dim_product_load(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None, mode: str = "auto"
) -> DataFrame:
    """Overwrite the category codes of existing SKUs and insert new SKUs.

    Returns the product dimension. Members not referenced by any current sale are left unchanged.
    """
    return _load_stored_dimension(
        read_current_sales(spark, inputs), PRODUCT, inputs, work_dir, mode
    )


def dim_store_load(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None, mode: str = "auto"
) -> DataFrame:
    """Update existing stores with the latest non-null name from their sales and insert new stores.

    Returns the store dimension. A store with duplicate rows keeps all its surrogate keys, and every row is updated.
    """
    return _load_stored_dimension(
        read_current_sales(spark, inputs), STORE, inputs, work_dir, mode
    )


def dim_vendor_load(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None, mode: str = "auto"
) -> DataFrame:
    """Insert the new vendors found in the current sales.

    Returns the vendor dimension. IDs that appear only in superseded versions of a sale are not inserted.
    """
    return _load_stored_dimension(
        read_current_sales(spark, inputs), VENDOR, inputs, work_dir, mode
    )


def dim_transaction_load(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None, mode: str = "auto"
) -> DataFrame:
    """Assign consecutive surrogate keys to new transactions in lexicographic ID order.

    Returns the transaction dimension. It is as large as the fact table, so incremental loads only append to it.
    """
    # All versions of a sale share the same ID, so there is no need to select the latest version.
    return _load_stored_dimension(
        read_input(spark, inputs, BRONZE), TRANSACTION, inputs, work_dir, mode
    )


def dimensions_first_load(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Run the initial load of all four dimensions, each with consecutive surrogate keys starting at 1.

    Returns the union of the four written tables' members, with the product category code or store name as the attribute.
    """
    warehouse = open_warehouse(spark, work_dir)
    load_dimensions(warehouse, DIMENSIONS, _checkpoint_sales(spark, inputs))
    return union_by_name(
        warehouse.table(dimension.table).select(
            *dimension_member_columns(dimension),
            col(dimension.key).alias("member_key"),
            _first_attribute(dimension).alias("attribute_value"),
        )
        for dimension in DIMENSIONS
    )


def dimension_change_preview(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview the changes a load would make to the dimensions, without writing any table.

    Returns one row per member referenced by the sales, with its stored and incoming attribute values and `change_kind`:
    'new', 'changed' or 'unchanged'. An incoming null never overwrites a stored value.
    """
    return preview_changes(
        _checkpoint_sales(spark, inputs), read_dimensions(spark, inputs)
    )
