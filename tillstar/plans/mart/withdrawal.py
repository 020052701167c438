"""Roll back bad loads from a mart. Bronze retains them; silver and gold are restated as if they had never been loaded."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, isnull, when

from tillstar.functions.rules import NOT_NULL
from tillstar.operators.joins import broadcast_if_small, lookup_join
from tillstar.operators.star import denormalize_fact
from tillstar.operators.versions import to_silver
from tillstar.parallel import run_in_parallel
from tillstar.plans.gold.calendar import stage_dates
from tillstar.plans.gold.dimension_loads import read_release_dimensions
from tillstar.plans.gold.fact_loads import HELD_BACK_SALES, get_fact_value_columns
from tillstar.plans.gold.rebuild import stage_star
from tillstar.plans.gold.star_loads import (
    stage_dimension_members,
    lookup_transaction_keys,
)
from tillstar.plans.mart.load import (
    LAST_LOAD_ID_KEY,
    WITHDRAWN_LOADS_KEY,
    MartPaths,
    exclude_withdrawn_loads,
)
from tillstar.plans.versioned import stage_replacement
from tillstar.schema import (
    BRONZE,
    FACT,
    FACT_KEYS,
    MEASURES,
    SHARED_DIMENSIONS,
    SILVER,
    TRANSACTION,
)
from tillstar.scratch import checkpoint_as_parquet, resolve_work_folder
from tillstar.sources.bronze import Bronze
from tillstar.sources.inputs import Inputs, input_path, read_input
from tillstar.sources.warehouse import Release, Warehouse

# A load is incomplete if more than 1 in N of its rows have a missing value.
INCOMPLETE_ONE_IN = 10


def find_incomplete_loads(bronze_df: DataFrame) -> list[int]:
    """Return the IDs of loads that exceed the missing-value threshold. Only the IDs are collected to the driver."""
    is_incomplete = count_if(expr(NOT_NULL.broken)) * INCOMPLETE_ONE_IN > count("*")
    return [
        row.load_id
        for row in bronze_df.groupBy("load_id")
        .agg(is_incomplete.alias("is_bad"))
        .filter("is_bad")
        .collect()
    ]


def withdraw_loads(
    warehouse: Warehouse, bronze: Bronze, load_ids: Collection[int]
) -> None:
    """Revert each sale in the given loads to its latest remaining version, or delete it if it has none, in one release.

    Only the silver and fact blocks containing affected sales are rewritten. Dimension members keep their surrogate
    keys, and their attributes are recomputed from the remaining sales. The withdrawn load IDs are recorded in the
    release metadata so that later loads skip them.
    """
    draft = warehouse.draft()
    already_withdrawn = draft.notes.get(WITHDRAWN_LOADS_KEY, [])
    if not (to_withdraw := sorted(set(load_ids) - set(already_withdrawn))):
        return
    if to_withdraw[-1] > bronze.last_load_id():
        raise ValueError(
            f"load {to_withdraw[-1]} has not landed, so it cannot be withdrawn"
        )
    draft.notes[WITHDRAWN_LOADS_KEY] = sorted([*already_withdrawn, *to_withdraw])

    bronze_df = bronze.read()
    affected_ids = checkpoint_as_parquet(
        bronze_df.filter(col("load_id").isin(to_withdraw))
        .select("transaction_id")
        .distinct()
    )
    remaining_sales = lookup_join(
        exclude_withdrawn_loads(bronze_df, draft),
        broadcast_if_small(affected_ids),
        "transaction_id",
        "left_semi",
    )
    remaining_sales = to_silver(
        remaining_sales.filter(col("load_id") <= draft.notes.get(LAST_LOAD_ID_KEY, 0))
    )
    # Also rewrite sales corrected by a later load: the withdrawn version may have left a stale fact row.
    affected_sales = lookup_transaction_keys(
        affected_ids.join(remaining_sales, "transaction_id", "left"),
        draft,
        affected_ids,
    )
    affected_sales = checkpoint_as_parquet(
        affected_sales.filter(isnotnull(TRANSACTION.key))
    )
    restored_sales = affected_sales.filter(isnotnull("load_id"))
    previous_silver = draft.read(SILVER)

    keyed_sales, _ = run_in_parallel(
        warehouse.spark,
        lambda: stage_dimension_members(
            draft, restored_sales, previous_silver, affected_sales
        ),
        lambda: stage_replacement(
            draft, SILVER, affected_sales, restored_sales.select(SILVER.schema.names)
        ),
    )
    stage_replacement(
        draft,
        FACT,
        affected_sales,
        keyed_sales.select(*FACT_KEYS, *get_fact_value_columns(draft, keyed_sales)),
        TRANSACTION.key,
    )
    stage_dates(draft)
    if draft.has(HELD_BACK_SALES):
        draft.write(
            HELD_BACK_SALES,
            draft.read(HELD_BACK_SALES).join(
                affected_sales, "transaction_id", "left_anti"
            ),
        )
    draft.publish()


def get_withdrawal_outcomes(release: Release, bronze_df: DataFrame) -> DataFrame:
    """Return each bronze transaction with its outcome, latest load ID before and after withdrawal, and fact values."""
    is_active_load = ~col("load_id").isin(release.notes.get(WITHDRAWN_LOADS_KEY, []))
    latest_loads = bronze_df.groupBy("transaction_id").agg(
        F.max("load_id").alias("load_before"),
        F.max(when(is_active_load, col("load_id"))).alias("load_after"),
    )
    outcome = when(isnull("load_after"), "removed").when(
        expr("load_after = load_before"), "kept"
    )
    return latest_loads.join(
        denormalize_fact(release.read(FACT), read_release_dimensions(release)),
        "transaction_id",
        "left",
    ).select(
        "transaction_id",
        outcome.otherwise("restored").alias("outcome"),
        "load_before",
        "load_after",
        *(dimension.business_key for dimension in SHARED_DIMENSIONS),
        *MEASURES,
    )


def bad_load_withdrawal(
    spark: SparkSession,
    inputs: Inputs,
    work_dir: str | None = None,
    load_ids: Collection[int] | int | None = None,
) -> DataFrame:
    """Roll back bad loads from the silver and fact tables, preserving the data from all other loads.

    Builds a mart from all of bronze first if the work folder has none. `load_ids` defaults to the loads in which more
    than 10% of rows have a missing value. Returns each transaction as 'kept', 'restored' or 'removed', with its values.
    """
    paths = MartPaths.under(resolve_work_folder(spark, work_dir))
    warehouse = Warehouse(spark, paths.warehouse)
    bronze = Bronze(spark, paths.bronze, read_input(spark, inputs, BRONZE))
    if not (draft := warehouse.draft()).has(SILVER):
        bronze.record_history(
            None if isinstance(inputs, Mapping) else input_path(inputs, BRONZE)
        )
        draft.notes[LAST_LOAD_ID_KEY] = last_load_id = bronze.last_load_id()
        draft.write(
            SILVER,
            checkpoint_as_parquet(to_silver(bronze.read(through_load=last_load_id))),
        )
        stage_star(draft)
        draft.publish()
    if load_ids is None:
        load_ids = find_incomplete_loads(bronze.read())
    withdraw_loads(
        warehouse, bronze, [load_ids] if isinstance(load_ids, int) else load_ids
    )
    return get_withdrawal_outcomes(warehouse.release(), bronze.read())
