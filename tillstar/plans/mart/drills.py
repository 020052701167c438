"""Recovery drills that run on real data in a work folder: an interrupted load and two concurrent loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    every,
    greatest,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from tillstar.frames import union_by_name
from tillstar.functions.aggregates import money_total, whole_total
from tillstar.plans.gold.dimension_loads import LoadMode
from tillstar.plans.ingest.watermark import get_current_watermark
from tillstar.plans.mart.load import MartPaths, LoadStep, load_mart, read_mart
from tillstar.schema import DIMENSIONS, FACT, SOURCE, STAR_TABLES, WATERMARK
from tillstar.scratch import checkpoint_rows, resolve_work_folder
from tillstar.sources.catalog import STAR_VIEW
from tillstar.sources.inputs import Inputs, read_input
from tillstar.sources.warehouse import open_warehouse


class SimulatedCrash(RuntimeError):
    """Raised to deliberately abort a load."""


class RecoveryDrillError(RuntimeError):
    """Raised when the mart fails a recovery drill."""


def load_with_simulated_crash(
    source: DataFrame, paths: MartPaths, crash_after: LoadStep
) -> None:
    """Start an incremental load and simulate a crash after the given step."""

    def inject_crash(step: LoadStep) -> None:
        if step is crash_after:
            raise SimulatedCrash(f"stopped after: {step.value}")

    load_mart(source, paths, LoadMode.INCREMENTAL, on_step=inject_crash)


def star_figures(star: DataFrame, source: DataFrame, after_id: str) -> DataFrame:
    """Return one row of star view metrics: totals, referential integrity, and completeness from `after_id` to the watermark."""
    transaction_id = col("transaction_id")
    is_missing = col("rows") == 0
    is_dangling = greatest(
        *(
            isnotnull(dimension.key) & isnull(dimension.business_key)
            for dimension in DIMENSIONS
        )
    )
    # Only new sales keep their id, so all other fact rows are partially aggregated before the shuffle.
    loaded = star.withColumns(
        {
            "dangling": is_dangling,
            "transaction_id": when(transaction_id > after_id, transaction_id),
        }
    )
    sales = union_by_name(
        [loaded, source.filter(transaction_id > after_id).select("transaction_id")]
    ).groupBy("transaction_id")
    sales = sales.agg(
        count("dangling").alias("rows"),
        count_if("dangling").alias("lost"),
        F.sum("revenue").alias("revenue"),
        F.max("last_load").alias("last_load"),
    )
    watermark = coalesce(F.max("last_load"), lit(after_id))
    return sales.agg(
        watermark.alias("last_load"),
        whole_total("rows").alias("fact_rows"),
        money_total().alias("total_revenue"),
        whole_total("lost").alias("dangling_rows"),
        coalesce(F.min(when(is_missing, transaction_id)) > watermark, lit(True)).alias(
            "is_complete"
        ),
    )


def mart_restart_after_stop(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Load the source up to the stored watermark, crash the next load before it writes the fact table, and rerun it.

    Returns the fact rows with their business keys and the final watermark, which match those of two uninterrupted loads.
    """
    source = read_input(spark, inputs, SOURCE)
    watermark = get_current_watermark(read_input(spark, inputs, WATERMARK))
    paths = MartPaths.under(resolve_work_folder(spark, work_dir))
    warehouse = load_mart(source, paths, LoadMode.INITIAL, up_to=watermark)
    release_before = warehouse.release()
    try:
        load_with_simulated_crash(source, paths, LoadStep.MEMBERS_WRITTEN)
    except SimulatedCrash as exc:
        release_after = warehouse.release()
        if any(
            release_after.files[table.name] != release_before.files[table.name]
            for table in (FACT, WATERMARK)
        ):
            raise RecoveryDrillError(
                "a stopped load changed the fact table or the mark"
            ) from exc
    return read_mart(load_mart(source, paths, LoadMode.INCREMENTAL))


def overlapping_load_guard(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Interleave two nightly loads, query the catalog's star view after every step, and report the observed states.

    The second load runs once the first has written bronze, so the first hits a write conflict and retries from the
    second's result. Returns one row per state; two are expected, before and after. `seen_at` lists the steps at which the
    state was observed. A state is consistent if the fact table contains every new sale up to the watermark read with it,
    and has no more dangling rows than before the loads.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    warehouse = open_warehouse(
        spark, work_dir, inputs, adopting=[*STAR_TABLES, WATERMARK]
    )
    warehouse.restore_names()
    source = read_input(spark, inputs, SOURCE)
    start_watermark = get_current_watermark(warehouse.table(WATERMARK))
    paths = MartPaths.under(work_dir)
    snapshots = []
    steps = []

    def record_snapshot(label: str) -> None:
        metrics = star_figures(
            warehouse.database.read(STAR_VIEW), source, start_watermark
        )
        snapshots.append(
            checkpoint_rows(
                metrics.withColumns(
                    {"number": lit(len(snapshots)), "moment": lit(label)}
                )
            )
        )

    def on_first_load_step(step: LoadStep) -> None:
        record_snapshot(f"first load: {step.value}")
        steps.append(step)
        if steps == [LoadStep.LANDED]:
            load_mart(
                source,
                paths,
                LoadMode.INCREMENTAL,
                on_step=lambda s: record_snapshot(f"second load: {s.value}"),
            )

    record_snapshot("before")
    load_mart(source, paths, LoadMode.INCREMENTAL, on_step=on_first_load_step)
    observed = union_by_name(snapshots).withColumn(
        "dangling_before", snapshots[0].select("dangling_rows").scalar()
    )
    return observed.groupBy("last_load", "fact_rows", "total_revenue").agg(
        F.max("dangling_rows").alias("dangling_rows"),
        every(
            col("is_complete") & (col("dangling_rows") <= col("dangling_before"))
        ).alias("is_consistent"),
        array_join(
            sort_array(collect_list(struct("number", "moment")))["moment"], "; "
        ).alias("seen_at"),
    )
