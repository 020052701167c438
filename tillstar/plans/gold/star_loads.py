"""Upsert all four dimensions from one batch of sales. Used by both the nightly and streaming loads.

Products, stores and vendors are extracted in one aggregation and assigned keys in one sort. Each attribute, such as a
store name, takes the latest non-null value from the member's sales. `ATTRIBUTE_SOURCES` tracks the source sale of each
value. Batches are compared against it, so late-arriving sales cannot restore stale values and loads need not scan the
history. A member's other sales are read only when one of its tracked source sales is corrected.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillstar.frames import union_by_name
from tillstar.functions.sales import category_code, dimension_member_columns
from tillstar.operators.joins import broadcast_if_small, lookup_join
from tillstar.operators.ordering import number_rows
from tillstar.operators.star import with_surrogate_keys
from tillstar.parallel import run_in_parallel
from tillstar.plans.gold.dimension_loads import (
    resolve_stored_dimension,
    read_release_dimensions,
    greatest_stored_key,
)
from tillstar.plans.gold.fact_loads import get_fact_value_columns
from tillstar.plans.versioned import read_pruned_for_batch
from tillstar.schema import (
    BUSINESS_KEYS,
    SALE,
    SHARED_DIMENSIONS,
    TEXT,
    TRANSACTION,
    Dimension,
    Table,
    columns,
)
from tillstar.scratch import checkpoint_rows
from tillstar.sources.warehouse import Draft, Release

SALE_ORDER = ("sale_year", "sale_month", "sale_day", "transaction_id")

_MEMBER_KEY = ["dimension_name", "business_key"]
_ATTRIBUTE_KEY = [*_MEMBER_KEY, "attribute_name"]
# Release metadata key listing the attributes that are fully tracked in `ATTRIBUTE_SOURCES`.
_DESCRIBED_ATTRIBUTES_KEY = "described_attributes"

ATTRIBUTE_SOURCES = Table(
    "describing_sales",
    columns(
        *(SALE[name] for name in SALE_ORDER),
        **dict.fromkeys([*_ATTRIBUTE_KEY, "attribute_value"], TEXT),
    ),
)


def lookup_transaction_keys(
    sales: DataFrame, release: Release, batch: DataFrame
) -> DataFrame:
    """Add the transaction surrogate key to sales derived from `batch`. The key is null for new transactions."""
    return with_surrogate_keys(
        sales, {TRANSACTION: read_pruned_for_batch(release, TRANSACTION.table, batch)}
    )


def stage_dimension_members(
    draft: Draft,
    sales: DataFrame,
    prior_sales: DataFrame | None = None,
    superseded_ids: DataFrame | None = None,
    *,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Upsert all four dimensions and return the sales with their four surrogate keys and fact value columns.

    `sales` comes from `lookup_transaction_keys` and is read several times, so it should be checkpointed or stored. For
    incremental loads, `prior_sales` holds the previously stored sales and `superseded_ids` marks those no longer valid.

    To avoid joining every column of stored sales, pass `facts`: the same sales with their transaction key, projected to
    the business keys, load ID and fact value columns. `sales` then does not need the transaction key lookup.
    """
    facts = sales if facts is None else facts
    dimensions = [
        resolve_stored_dimension(draft, dimension) for dimension in SHARED_DIMENSIONS
    ]

    def stage_shared() -> None:
        candidates = [_unpivot_attributes(sales, dimensions)]
        if prior_sales is not None:
            candidates.append(
                _get_prior_attribute_values(
                    draft,
                    prior_sales,
                    superseded_ids.select("transaction_id"),
                    dimensions,
                )
            )
        latest = F.max(
            struct(
                isnotnull("attribute_value").alias("is_stated"),
                *SALE_ORDER,
                "attribute_value",
            )
        )
        attribute_sources = (
            union_by_name(candidates)
            .groupBy(*_ATTRIBUTE_KEY)
            .agg(latest.alias("latest"))
            .select(*_ATTRIBUTE_KEY, "latest.*")
        )
        draft.write(ATTRIBUTE_SOURCES, attribute_sources.drop("is_stated"))
        draft.notes[_DESCRIBED_ATTRIBUTES_KEY] = _get_described_attributes(dimensions)
        _stage_shared_dimensions(draft, dimensions)

    keyed_sales, _ = run_in_parallel(
        draft.spark, lambda: _stage_transactions(draft, facts), stage_shared
    )
    return with_surrogate_keys(
        keyed_sales, read_release_dimensions(draft, SHARED_DIMENSIONS)
    )


def _stage_transactions(draft: Draft, sales: DataFrame) -> DataFrame:
    """Stage new transactions, assigning keys directly on the sales to avoid a join with an equally large dimension."""
    sales = sales.select(
        *BUSINESS_KEYS,
        *get_fact_value_columns(draft, sales),
        "load_id",
        TRANSACTION.key,
    )
    is_new = isnull(TRANSACTION.key)
    max_key = greatest_stored_key(draft, TRANSACTION)
    new_sales = number_rows(
        sales.filter(is_new).drop(TRANSACTION.key),
        ["transaction_id"],
        TRANSACTION.key,
        max_key,
    )
    draft.append(TRANSACTION.table, new_sales.select(*TRANSACTION.table.schema.names))
    return union_by_name([sales.filter(~is_new), new_sales])


def _get_described_attributes(dimensions: Sequence[Dimension]) -> list[str]:
    return [name for dimension in dimensions for name in dimension.described]


def _unpivot_attributes(sales: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Unpivot to one row per sale and attribute. A dimension with no `described` attributes yields a key-only row."""

    def build_struct_expr(dimension: Dimension, attribute: str | None) -> str:
        member_exprs = [f"'{dimension.name}'", dimension.business_key]
        attribute_exprs = (
            [f"'{attribute}'", attribute, *SALE_ORDER]
            if attribute
            else ["NULL"] * (2 + len(SALE_ORDER))
        )
        fields = zip(
            [*_ATTRIBUTE_KEY, "attribute_value", *SALE_ORDER],
            [*member_exprs, *attribute_exprs],
        )
        return f"struct({', '.join(f'{value} AS {name}' for name, value in fields)})"

    struct_exprs = (
        build_struct_expr(dimension, name)
        for dimension in dimensions
        for name in dimension.described or [None]
    )
    return sales.selectExpr(f"inline(array({', '.join(struct_exprs)}))").filter(
        isnotnull("business_key")
    )


def _get_prior_attribute_values(
    draft: Draft,
    prior_sales: DataFrame,
    superseded_ids: DataFrame,
    dimensions: Sequence[Dimension],
) -> DataFrame:
    """Return attribute values from prior sales that are still valid, using `ATTRIBUTE_SOURCES` where possible."""

    def unpivot_prior_sales() -> DataFrame:
        valid_sales = prior_sales.join(
            broadcast_if_small(superseded_ids), "transaction_id", "left_anti"
        )
        return _unpivot_attributes(
            valid_sales, [dimension for dimension in dimensions if dimension.described]
        )

    if draft.notes.get(_DESCRIBED_ATTRIBUTES_KEY) != _get_described_attributes(
        dimensions
    ):
        return unpivot_prior_sales()
    stored_values = draft.read(ATTRIBUTE_SOURCES).filter(isnotnull("attribute_value"))
    stale_keys = checkpoint_rows(
        stored_values.join(superseded_ids, "transaction_id", "left_semi").select(
            *_ATTRIBUTE_KEY
        )
    )
    if stale_keys.isEmpty():
        return stored_values
    stale_keys = broadcast_if_small(stale_keys)
    return union_by_name(
        [
            lookup_join(stored_values, stale_keys, _ATTRIBUTE_KEY, "left_anti"),
            lookup_join(unpivot_prior_sales(), stale_keys, _ATTRIBUTE_KEY, "left_semi"),
        ]
    )


def _stage_shared_dimensions(draft: Draft, dimensions: Sequence[Dimension]) -> None:
    """Insert new members from the staged `ATTRIBUTE_SOURCES` table and refresh the attributes of all members."""
    existing = union_by_name(
        draft.read(dimension.table).select(
            *dimension_member_columns(dimension), col(dimension.key).alias("key")
        )
        for dimension in dimensions
    )
    new_members = union_by_name(
        [existing, draft.read(ATTRIBUTE_SOURCES).select(*_MEMBER_KEY)]
    ).groupBy(*_MEMBER_KEY)
    new_members = number_rows(
        new_members.agg(count("key").alias("keys")).filter("keys = 0"),
        _MEMBER_KEY,
        "position",
    )
    key_offsets = (
        union_by_name([existing, new_members])
        .groupBy("dimension_name")
        .agg(zeroifnull(F.max("key")) + 1 - F.min("position"))
    )
    offset_by_dimension = dict(key_offsets.collect())

    def stage_members(dimension: Dimension) -> None:
        inserts = new_members.filter(col("dimension_name") == dimension.name).select(
            (col("position") + (offset_by_dimension.get(dimension.name) or 0)).alias(
                dimension.key
            ),
            col("business_key").alias(dimension.business_key),
        )
        members = union_by_name([draft.read(dimension.table), inserts])
        draft.write(
            dimension.table,
            _with_attributes(members, draft.read(ATTRIBUTE_SOURCES), dimension),
        )

    run_in_parallel(
        draft.spark, *(partial(stage_members, dimension) for dimension in dimensions)
    )


def _with_attributes(
    members: DataFrame, attribute_sources: DataFrame, dimension: Dimension
) -> DataFrame:
    """Update attributes from `attribute_sources`. A null clears an optional attribute but leaves a declared one as is."""
    if not dimension.attributes:
        return members
    dimension_sources = attribute_sources.filter(
        col("dimension_name") == dimension.name
    )
    column_names = members.columns
    for name in dimension.described or [None]:
        attribute_lookup = dimension_sources.filter(
            equal_null("attribute_name", lit(name))
        )
        attribute_lookup = attribute_lookup.selectExpr(
            f"business_key AS {dimension.business_key}",
            "attribute_value",
            "true AS is_named",
        )
        new_values = {derived: category_code() for derived in dimension.derived}
        if name:
            new_values[name] = coalesce(
                "attribute_value", lit(None) if name in dimension.optional else name
            )
        updates = {
            column: when(col("is_named"), value).otherwise(col(column))
            for column, value in new_values.items()
        }
        members = (
            lookup_join(members, attribute_lookup, dimension.business_key)
            .withColumns(updates)
            .select(*column_names)
        )
    return members
