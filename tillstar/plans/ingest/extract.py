"""Extract sales from the operational table to bronze: the nightly extract, and id ranges for the initial extract."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from tillstar.functions.aggregates import money_total
from tillstar.operators.ordering import number_rows
from tillstar.plans.ingest.watermark import get_current_watermark, stage_mark
from tillstar.schema import SOURCE, WATERMARK
from tillstar.scratch import checkpoint_rows, resolve_work_folder
from tillstar.sources.bronze import Bronze
from tillstar.sources.inputs import Inputs, read_input
from tillstar.sources.warehouse import Warehouse, open_warehouse

EXTRACT_RANGES = 64

_ORIGIN = "extract"


@dataclass(frozen=True)
class Extract:
    """The progress of an extract, also stored as the receipt of each bronze load it writes.

    Ids in the range (`above`, `up_to`] are in the loads after `after_load`. `above` is None for a full extract, and
    `up_to` is None until a sale has been ingested. Runs with the same `purpose` can resume from each other's progress.
    """

    purpose: str
    above: str | None
    after_load: int
    up_to: str | None = None

    def has_begun(self, requested: Extract) -> bool:
        """Return whether this extract has the same purpose as `requested` and already covers the start of its range."""
        if self.purpose != requested.purpose:
            return False
        return requested.above is None or self.above <= requested.above < self.up_to


def land_sales(
    source: DataFrame, bronze: Bronze, above: str | None, purpose: str
) -> Extract:
    """Ingest the source sales with ids greater than `above` (all sales if None) as a new bronze load.

    If an interrupted or concurrent run has already ingested some of them, only the remainder is extracted, so no sale is
    ingested twice.
    """
    last_load_id = bronze.last_load_id()
    extract = Extract(purpose, above, last_load_id)
    receipt = bronze.last_receipt(_ORIGIN)
    if receipt and Extract(**receipt).has_begun(extract):
        extract = Extract(**receipt)
        above = extract.up_to

    batch = source if above is None else source.filter(col("transaction_id") > above)
    up_to = batch.agg(F.max("transaction_id")).first()[0]
    # A full extract is written even if it is empty, so that its receipt supersedes those of earlier extracts.
    if up_to is not None or above is None:
        extract = replace(extract, up_to=up_to)
        # The source is live, so cap the batch and leave newer rows for the next extract.
        batch = batch.filter(col("transaction_id") <= lit(up_to))
        bronze.land(batch, last_load_id + 1, _ORIGIN, **asdict(extract))
    return extract


def land_above_watermark(source: DataFrame, bronze: Bronze, watermark: str) -> str:
    """Ingest the sales above the watermark, and return the new watermark to store once they have been processed."""
    return (
        land_sales(source, bronze, watermark, purpose="above the mark").up_to
        or watermark
    )


def run_extract(source: DataFrame, bronze: Bronze, warehouse: Warehouse) -> str:
    """Ingest new sales, then advance the watermark and return its previous value. A failure leaves it unchanged."""
    draft = warehouse.draft()
    watermark = get_current_watermark(draft.read(WATERMARK))
    new_watermark = land_above_watermark(source, bronze, watermark)
    if new_watermark != watermark:
        stage_mark(draft, new_watermark)
        draft.publish()
    return watermark


def compute_id_ranges(source: DataFrame, count: int = EXTRACT_RANGES) -> DataFrame:
    """Split the ids into `count` ranges (after_id, up_to_id] whose sizes differ by at most one, with control totals."""
    numbered = number_rows(
        source.select("transaction_id", "revenue"), ["transaction_id"], "position"
    )
    range_no = expr(
        f"1 + {count} * (position - 1) div {max(numbered.count(), 1)}"
    ).cast("int")
    ranges = checkpoint_rows(
        numbered.groupBy(range_no.alias("range_no")).agg(
            F.max("transaction_id").alias("up_to_id"),
            F.count("*").alias("sale_count"),
            money_total().alias("total_revenue"),
            F.max("position").alias("last_position"),
        )
    )
    previous_ranges = ranges.select(struct(*ranges.columns).alias("lower"))
    is_adjacent = col("last_position") - col("sale_count") == col("lower.last_position")
    return ranges.join(previous_ranges, is_adjacent, "left").select(
        "range_no",
        col("lower.up_to_id").alias("after_id"),
        "up_to_id",
        "sale_count",
        "total_revenue",
    )


def watermark_extract(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Incrementally copy the sales above the stored watermark to bronze, then advance the watermark.

    Returns the sales in the bronze folder, with the watermark before and after the run. A run that fails between writing
    bronze and advancing the watermark can be retried without ingesting any sale twice.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    warehouse = open_warehouse(spark, work_dir, inputs, adopting=[WATERMARK])
    bronze = Bronze(spark, f"{work_dir}/bronze")
    previous_watermark = run_extract(
        read_input(spark, inputs, SOURCE), bronze, warehouse
    )
    return bronze.read().select(
        *SOURCE.schema.names,
        lit(previous_watermark).alias("previous_mark"),
        lit(get_current_watermark(warehouse.table(WATERMARK))).alias("new_mark"),
    )


def extract_range_split(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Split the source into 64 evenly sized id ranges, so that the initial extract can run in balanced batches.

    Returns one row per range (`after_id`, `up_to_id`], with its sale count and revenue as control totals.
    """
    return compute_id_ranges(read_input(spark, inputs, SOURCE))
