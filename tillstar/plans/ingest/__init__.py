"""Ingest sales into the operational table and extract them from there into bronze."""

from tillstar.plans.ingest.backfills import (
    source_correction_backfill,
    watermark_gap_backfill,
)
from tillstar.plans.ingest.bronze_upkeep import (
    bronze_change_feed,
    bronze_compaction,
    bronze_validate_quarantine,
)
from tillstar.plans.ingest.csv_batches import (
    csv_batch_load,
    csv_quarantine_lines,
    sales_csv_export,
)
from tillstar.plans.ingest.extract import extract_range_split, watermark_extract
from tillstar.plans.ingest.watermark import watermark_setup

__all__ = [
    "bronze_change_feed",
    "bronze_compaction",
    "bronze_validate_quarantine",
    "csv_batch_load",
    "csv_quarantine_lines",
    "extract_range_split",
    "sales_csv_export",
    "source_correction_backfill",
    "watermark_extract",
    "watermark_gap_backfill",
    "watermark_setup",
]
