"""End-to-end mart load: operational table to bronze, silver, the four dimensions and the fact table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from tillstar.operators.joins import lookup_join
from tillstar.operators.ordering import top_n_per_group
from tillstar.operators.star import (
    denormalize_fact,
    with_surrogate_keys,
    with_dimension_columns,
)
from tillstar.operators.versions import (
    get_replaced_versions,
    to_silver,
    with_silver_columns,
)
from tillstar.parallel import run_in_parallel
from tillstar.plans.gold.calendar import DIM_DATE
from tillstar.plans.gold.dimension_loads import (
    LoadMode,
    read_release_dimensions,
    read_catalog_dimensions,
)
from tillstar.plans.gold.extensions import enrich_dimensions, enrich_fact
from tillstar.plans.gold.fact_loads import HELD_BACK_SALES, stage_fact_merge
from tillstar.plans.gold.star_loads import (
    stage_dimension_members,
    lookup_transaction_keys,
)
from tillstar.plans.ingest.extract import (
    compute_id_ranges,
    land_above_watermark,
    land_sales,
)
from tillstar.plans.ingest.watermark import (
    INITIAL_WATERMARK,
    get_current_watermark,
    stage_mark,
)
from tillstar.plans.silver.loads import compare_with_silver, is_new_or_changed
from tillstar.plans.versioned import read_current_sales, stage_versions
from tillstar.schema import (
    BRONZE,
    BUSINESS_KEYS,
    DATE_KEY,
    FACT,
    FACT_DETAILS,
    FACT_KEYS,
    MEASURES,
    PRODUCT,
    SHARED_DIMENSIONS,
    SILVER,
    SOURCE,
    STAR_TABLES,
    TRANSACTION,
    VENDOR,
    WATERMARK,
    Table,
)
from tillstar.scratch import checkpoint_as_parquet, resolve_work_folder
from tillstar.sources.bronze import Bronze
from tillstar.sources.files import ConcurrentLoadError
from tillstar.sources.inputs import Inputs, LiveTables, input_path, read_input
from tillstar.sources.layout import COMPRESSION
from tillstar.sources.warehouse import (
    BLOCK_ROWS_KEY,
    Draft,
    Release,
    Warehouse,
    open_warehouse,
)

log = logging.getLogger(__name__)

# Release metadata key for the id of the last bronze load reflected in the fact table.
LAST_LOAD_ID_KEY = "bronze_load_id"
# Release metadata key for the ids of the bronze loads that have been withdrawn.
WITHDRAWN_LOADS_KEY = "withdrawn_loads"
# Concurrent loads can conflict at four points: the history, bronze, dimension and fact writes.
MAX_RETRIES = 4


class LoadStep(str, Enum):
    """The steps of a load, reported to `on_step` as each is reached."""

    LANDED = "landed"
    MEMBERS_WRITTEN = "silver and dimensions written"
    FACT_WRITTEN = "fact written"
    PUBLISHED = "published"
    OVERTAKEN = "overtaken by another load"


StepCallback = Callable[[LoadStep], None]


@dataclass(frozen=True)
class MartPaths:
    """A mart's storage locations: its bronze folder, its warehouse folder, and the catalog database for its tables."""

    bronze: str
    warehouse: str
    database: str | None = None

    @classmethod
    def under(cls, folder: str, database: str | None = None) -> MartPaths:
        return cls(f"{folder}/bronze", f"{folder}/warehouse", database)


def _log_step(step: LoadStep) -> None:
    log.info("mart load: %s", step.value)


def load_mart(
    source: DataFrame,
    paths: MartPaths,
    mode: LoadMode | str = LoadMode.AUTO,
    *,
    up_to: str | None = None,
    history: DataFrame | str | None = None,
    block_rows: int | None = None,
    on_step: StepCallback = _log_step,
    retries: int = MAX_RETRIES,
) -> Warehouse:
    """Bring the mart up to date with the operational table, and return its warehouse.

    An initial load rebuilds the mart from all of `source`. An incremental load processes the sales above the stored
    watermark, plus any other rows added to bronze since the last load. In both modes the fact table and the watermark are
    published atomically as the last step, so a failed load leaves both unchanged and is safe to rerun.
    A load that conflicts with a concurrent load is retried automatically, at most `retries` times.

    `up_to` defers sales above the given id to later loads. `history` supplies bronze rows ingested elsewhere before this
    mart was created; the first incremental load picks them up, and they remain part of the mart's bronze. A Parquet path
    is read in place, whereas a DataFrame is copied. `block_rows` sets the block size of silver and the fact table for this
    and later loads, and takes effect when those tables are next fully rewritten.
    """
    spark = source.sparkSession
    history_path = history if isinstance(history, str) else None
    warehouse = Warehouse(spark, paths.warehouse, paths.database)
    bronze = Bronze(
        spark,
        paths.bronze,
        spark.read.schema(BRONZE.schema).parquet(history) if history_path else history,
    )
    sales = source if up_to is None else source.filter(col("transaction_id") <= up_to)
    while True:
        draft = warehouse.draft()
        is_empty = not any(draft.has(table) for table in STAR_TABLES)
        if block_rows:
            draft.notes[BLOCK_ROWS_KEY] = block_rows
        try:
            bronze.record_history(history_path)
            if LoadMode(mode) is LoadMode.INITIAL or (
                LoadMode(mode) is LoadMode.AUTO and is_empty
            ):
                _load_initial(
                    sales,
                    bronze,
                    draft,
                    on_step,
                    (
                        INITIAL_WATERMARK
                        if up_to is None
                        else min(INITIAL_WATERMARK, up_to)
                    ),
                )
            else:
                _load_incremental(sales, bronze, draft, on_step)
            return warehouse
        except ConcurrentLoadError:
            if retries <= 0:
                raise
            retries -= 1
            on_step(LoadStep.OVERTAKEN)


def load_in_ranges(
    source: DataFrame, paths: MartPaths, ranges: int, block_rows: int | None = None
) -> Warehouse:
    """Load a large history in evenly sized batches. If rerun after a failure, it resumes from the watermark."""
    upper_bounds = sorted(
        row.up_to_id for row in compute_id_ranges(source, ranges).collect()
    )
    for up_to in upper_bounds[:-1]:
        load_mart(source, paths, up_to=up_to, block_rows=block_rows)
    return load_mart(source, paths, block_rows=block_rows)


def read_mart(warehouse: Warehouse, *attributes: str) -> DataFrame:
    """Return the fact rows with their business keys, any dimension `attributes` and the watermark, all from one release."""
    release = warehouse.release()
    fact = denormalize_fact(
        release.read(FACT), read_release_dimensions(release), *attributes
    )
    return fact.withColumn(
        "last_load", lit(get_current_watermark(release.read(WATERMARK)))
    )


def get_mart_inputs(spark: SparkSession, paths: MartPaths) -> LiveTables:
    """Return the latest release's tables and bronze (excluding withdrawn loads) as job inputs."""
    release = Warehouse(spark, paths.warehouse, paths.database).release()
    if release.number == 0:
        raise FileNotFoundError(f"nothing has been published at {paths.warehouse}")
    tables = {name: release.read(Table(name)) for name in release.files}
    bronze = Bronze(spark, paths.bronze)
    can_read_folder_directly = not bronze.recorded_history() and not release.notes.get(
        WITHDRAWN_LOADS_KEY
    )
    folders = (
        {BRONZE.name: bronze.folder}
        if can_read_folder_directly and bronze.folder.exists()
        else {}
    )
    return LiveTables(
        {**tables, BRONZE.name: exclude_withdrawn_loads(bronze.read(), release)},
        folders,
    )


def exclude_withdrawn_loads(bronze_df: DataFrame, release: Release) -> DataFrame:
    """Filter out the bronze rows that belong to withdrawn loads."""
    withdrawn_ids = release.notes.get(WITHDRAWN_LOADS_KEY)
    return (
        bronze_df.filter(~col("load_id").isin(withdrawn_ids))
        if withdrawn_ids
        else bronze_df
    )


def _load_initial(
    source: DataFrame,
    bronze: Bronze,
    draft: Draft,
    on_step: StepCallback,
    default_watermark: str,
) -> None:
    """Rebuild the mart in a single release, since regenerated surrogate keys would not match the old fact table."""
    extract = land_sales(
        source, bronze, above=None, purpose=f"initial load after release {draft.number}"
    )
    on_step(LoadStep.LANDED)

    last_load_id = bronze.last_load_id()
    bronze_df = bronze.read(extract.after_load, last_load_id)
    # A single load from the operational table contains each sale once, so deduplication can be skipped.
    is_single_load = (
        extract.up_to is not None and last_load_id == extract.after_load + 1
    )
    silver = (
        with_silver_columns(bronze_df)
        if is_single_load
        else checkpoint_as_parquet(to_silver(bronze_df))
    )
    draft.forget(*STAR_TABLES, HELD_BACK_SALES)
    sales = lookup_transaction_keys(silver, draft, bronze_df)
    keyed_sales, _ = run_in_parallel(
        draft.spark,
        lambda: stage_dimension_members(draft, sales),
        lambda: draft.write(SILVER, silver),
    )
    on_step(LoadStep.MEMBERS_WRITTEN)

    draft.write(FACT, keyed_sales.select(*FACT.schema.names))
    _finalize_load(
        draft,
        default_watermark if extract.up_to is None else extract.up_to,
        last_load_id,
        on_step,
    )


def _load_incremental(
    source: DataFrame, bronze: Bronze, draft: Draft, on_step: StepCallback
) -> None:
    """Load new and changed sales, publishing silver and the dimensions first so a retry reuses their surrogate keys."""
    watermark = get_current_watermark(draft.read(WATERMARK))
    new_watermark = land_above_watermark(source, bronze, watermark)
    on_step(LoadStep.LANDED)

    last_load_id = bronze.last_load_id()
    if new_watermark == watermark and last_load_id == draft.notes.get(LAST_LOAD_ID_KEY):
        return
    bronze_df = exclude_withdrawn_loads(
        bronze.read(draft.notes.get(LAST_LOAD_ID_KEY), last_load_id), draft
    )
    # A single shuffle by transaction selects the latest versions, compares them with silver and looks up their keys.
    # Later steps only need the id of a replaced version.
    compared = lookup_transaction_keys(
        compare_with_silver(draft, bronze_df), draft, bronze_df
    )
    replaced = when(isnotnull("replaced"), struct("transaction_id"))
    sales = checkpoint_as_parquet(
        compared.withColumns({"is_change": is_new_or_changed(), "replaced": replaced}),
        COMPRESSION,
    )
    changes = sales.filter("is_change")
    existing_silver = draft.read(SILVER) if draft.has(SILVER) else None
    keyed_sales, _ = run_in_parallel(
        draft.spark,
        lambda: stage_dimension_members(
            draft, sales, existing_silver, get_replaced_versions(changes)
        ),
        lambda: stage_versions(draft, SILVER, changes),
    )
    draft.publish()
    on_step(LoadStep.MEMBERS_WRITTEN)

    stage_fact_merge(draft, keyed_sales, has_all_members=True)
    _finalize_load(draft, new_watermark, last_load_id, on_step)


def _finalize_load(
    draft: Draft, watermark: str, last_load_id: int, on_step: StepCallback
) -> None:
    on_step(LoadStep.FACT_WRITTEN)
    stage_mark(draft, watermark)
    draft.notes[LAST_LOAD_ID_KEY] = last_load_id
    draft.publish()
    on_step(LoadStep.PUBLISHED)


def mart_initial_load(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Build the full mart from the operational table: bronze, silver, four dimensions, the fact table and the watermark.

    Returns one row per sale: its fact row joined to all four dimensions, and the stored watermark.
    """
    paths = MartPaths.under(resolve_work_folder(spark, work_dir))
    warehouse = load_mart(read_input(spark, inputs, SOURCE), paths, LoadMode.INITIAL)
    return read_mart(warehouse, "product_category_code", "store_name")


def mart_incremental_load(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Run the nightly load against an existing bronze, star schema and watermark.

    Extracts the sales above the watermark, then updates silver and gold. Returns every fact row after the load, with its
    business keys.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    open_warehouse(spark, work_dir, inputs, adopting=[*STAR_TABLES, WATERMARK])
    release = _run_nightly_load(spark, inputs, work_dir).release()
    return denormalize_fact(release.read(FACT), read_release_dimensions(release))


def wide_star_upkeep(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Add the optional columns to the star schema if missing, then run the nightly load, which keeps them populated.

    Returns one row per current sale that has all four keys: its fact row with the detail columns and calendar date, and
    the category, brand and vendor name from its dimensions.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    warehouse = open_warehouse(
        spark, work_dir, inputs, adopting=[*STAR_TABLES, WATERMARK]
    )
    existing_columns = {
        name for table in STAR_TABLES for name in warehouse.release().columns(table)
    }
    attributes = (*PRODUCT.optional, *VENDOR.optional)
    if not existing_columns.issuperset(attributes):
        enrich_dimensions(
            warehouse, read_current_sales(spark, inputs, by_transaction=False)
        )
    if not existing_columns.issuperset(FACT_DETAILS):
        enrich_fact(warehouse, read_current_sales(spark, inputs))
    _run_nightly_load(spark, inputs, work_dir)

    # The fact table also contains duplicates (identical after the load) and stale rows that predate a key correction.
    # A single shuffle on the fact keys drops both and adds the transaction id to each remaining row.
    dimensions = read_catalog_dimensions(warehouse)
    shared_dimensions = {
        dimension: dimensions[dimension] for dimension in SHARED_DIMENSIONS
    }
    current_keys = with_surrogate_keys(
        warehouse.table(SILVER).select(*BUSINESS_KEYS), shared_dimensions
    )
    current_keys = with_surrogate_keys(
        current_keys, {TRANSACTION: dimensions[TRANSACTION]}
    )
    fact = top_n_per_group(warehouse.table(FACT), FACT_KEYS, MEASURES, 1, "_repeat")
    fact = fact.join(current_keys.select(*FACT_KEYS, "transaction_id"), list(FACT_KEYS))
    star = lookup_join(
        with_dimension_columns(fact, shared_dimensions),
        warehouse.table(DIM_DATE),
        DATE_KEY,
    )
    detail_columns = (name for name in FACT_DETAILS if name != DATE_KEY)
    return star.select(
        *BUSINESS_KEYS,
        *MEASURES,
        *detail_columns,
        DATE_KEY,
        "calendar_date",
        *attributes,
    )


def _run_nightly_load(spark: SparkSession, inputs: Inputs, work_dir: str) -> Warehouse:
    history = (
        read_input(spark, inputs, BRONZE)
        if isinstance(inputs, Mapping)
        else input_path(inputs, BRONZE)
    )
    return load_mart(
        read_input(spark, inputs, SOURCE),
        MartPaths.under(work_dir),
        LoadMode.INCREMENTAL,
        history=history,
    )
