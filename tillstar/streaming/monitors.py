"""Streaming monitors for load volume, completeness and unknown dimension members.

Both monitors merge each batch into a small table and record the batch ID in the same release for exactly-once updates.
There is no watermark, so late rows are never dropped. Spark's state store is avoided because it would commit a file
per shuffle partition in every batch to hold the same few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    explode,
    expr,
    inline,
    lit,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from tillstar.frames import union_by_name
from tillstar.functions.aggregates import money_total, whole_total
from tillstar.functions.rules import NOT_NULL
from tillstar.functions.sales import dimension_member_columns
from tillstar.parallel import run_in_parallel
from tillstar.schema import (
    APPEND_ONLY,
    BIGINT,
    DATE,
    INT,
    MONEY_TOTAL,
    SHARED_DIMENSIONS,
    TEXT,
    Table,
    columns,
)
from tillstar.scratch import checkpoint_rows, resolve_work_folder
from tillstar.sources.inputs import Inputs
from tillstar.sources.warehouse import Release, Warehouse, open_warehouse
from tillstar.streaming.arrivals import Feed
from tillstar.streaming.replay import replay_bronze

WINDOW_DAYS = 7

LANDING_WINDOWS = Table(
    "landing_windows",
    columns(
        window_start=DATE,
        row_count=BIGINT,
        incomplete_rows=BIGINT,
        landed_revenue=MONEY_TOTAL,
    ),
)
UNKNOWN_MEMBERS = Table(
    "unknown_members",
    columns(
        dimension_name=TEXT,
        business_key=TEXT,
        row_count=BIGINT,
        first_load_id=BIGINT,
        last_load_id=BIGINT,
    ),
)
MEMBER_ALERTS = Table("unknown_member_alerts", layout=APPEND_ONLY)

_MEMBER_KEY = ["dimension_name", "business_key"]
_CHECKED_COLUMNS = [
    *(dimension.business_key for dimension in SHARED_DIMENSIONS),
    "load_id",
]


def landing_monitor_writer(feed: Feed, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that merges each batch into the published seven-day window metrics."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = warehouse.draft()
        if feed.claim_batch(draft, batch_id):
            metrics_df = union_by_name(
                [draft.read(LANDING_WINDOWS), compute_window_metrics(batch_df)]
            )
            draft.write(LANDING_WINDOWS, _aggregate_metrics(metrics_df, "window_start"))
            draft.publish()

    return feed.each_batch(feed.landed_rows(warehouse.spark), process_batch)


def compute_window_metrics(batch_df: DataFrame) -> DataFrame:
    """Compute each load date's contribution to the sliding windows that contain it.

    Aggregates by day before exploding into windows; a sliding window on the raw data would copy every row seven times.
    """
    row_metrics_df = batch_df.select(
        col("loaded_at").cast(DATE).alias("day"),
        lit(1).alias("row_count"),
        expr(NOT_NULL.broken).cast(INT).alias("incomplete_rows"),
        col("revenue").alias("landed_revenue"),
    )
    window_starts = array(*(date_sub("day", offset) for offset in range(WINDOW_DAYS)))
    return (
        _aggregate_metrics(row_metrics_df, "day")
        .withColumn("window_start", explode(window_starts))
        .drop("day")
    )


def _aggregate_metrics(metrics_df: DataFrame, group_key: str) -> DataFrame:
    return metrics_df.groupBy(group_key).agg(
        whole_total("row_count").alias("row_count"),
        whole_total("incomplete_rows").alias("incomplete_rows"),
        money_total("landed_revenue").alias("landed_revenue"),
    )


def member_alerts_writer(feed: Feed, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that counts rows per unknown product, store or vendor and alerts when one is first seen."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = warehouse.draft()
        if not feed.claim_batch(draft, batch_id):
            return
        existing_df = draft.read(UNKNOWN_MEMBERS)
        unknown_df = checkpoint_rows(find_unknown_members(batch_df, draft))
        alerts_df = unknown_df.join(existing_df, _MEMBER_KEY, "left_anti").withColumn(
            "batch_id", lit(batch_id).cast(BIGINT)
        )
        run_in_parallel(
            warehouse.spark,
            lambda: draft.append(MEMBER_ALERTS, alerts_df),
            lambda: draft.write(
                UNKNOWN_MEMBERS,
                _aggregate_member_counts(union_by_name([existing_df, unknown_df])),
            ),
        )
        draft.publish()

    return feed.each_batch(
        feed.landed_rows(warehouse.spark).select(*_CHECKED_COLUMNS), process_batch
    )


def find_unknown_members(batch_df: DataFrame, release: Release) -> DataFrame:
    """Return the batch's business keys with no dimension member, aggregating before the join to avoid hot-key skew."""
    occurrences_df = batch_df.select(
        inline(
            array(
                *(
                    struct(*dimension_member_columns(dimension))
                    for dimension in SHARED_DIMENSIONS
                )
            )
        ),
        lit(1).alias("row_count"),
        col("load_id").alias("first_load_id"),
        col("load_id").alias("last_load_id"),
    )
    members_df = union_by_name(
        release.read(dimension.table).select(*dimension_member_columns(dimension))
        for dimension in SHARED_DIMENSIONS
    )
    return _aggregate_member_counts(
        occurrences_df.dropna(subset=["business_key"])
    ).join(members_df, _MEMBER_KEY, "left_anti")


def _aggregate_member_counts(occurrences_df: DataFrame) -> DataFrame:
    return occurrences_df.groupBy(*_MEMBER_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_load_id").alias("first_load_id"),
        F.max("last_load_id").alias("last_load_id"),
    )


def stream_landing_monitor(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Replay bronze as a stream and compute sliding-window metrics that reveal missing, duplicate or corrupt loads.

    Returns one row per seven-day window of load time, with a window starting every midnight: the row count (including
    duplicates), the number of those rows that contain a null, and total revenue.
    """
    return (
        replay_bronze(spark, inputs, work_dir, landing_monitor_writer)
        .release()
        .read(LANDING_WINDOWS)
    )


def stream_unknown_member_alerts(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Replay bronze as a stream and alert once per product, store or vendor missing from the stored dimensions.

    Alerts are appended to `unknown_member_alerts`. Returns each unknown key with its row count (including superseded
    versions) and its first and last load IDs.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    open_warehouse(
        spark,
        work_dir,
        inputs,
        adopting=[dimension.table for dimension in SHARED_DIMENSIONS],
    )
    warehouse = replay_bronze(
        spark, inputs, work_dir, member_alerts_writer, _CHECKED_COLUMNS
    )
    return warehouse.release().read(UNKNOWN_MEMBERS)
