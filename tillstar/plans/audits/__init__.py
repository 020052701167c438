"""Read-only data quality checks for each layer and reconciliations between layers."""

from tillstar.plans.audits.extracts import (
    source_bronze_reconciliation,
    watermark_advance_log,
    watermark_id_order_audit,
)
from tillstar.plans.audits.landed_data import (
    attribute_conflict_audit,
    bronze_column_profile,
    calendar_consistency_audit,
    duplicate_transaction_report,
    key_spelling_audit,
    late_arrival_profile,
    load_quality_scorecard,
)
from tillstar.plans.audits.stored_star import (
    fact_grain_violations,
    gold_source_reconciliation,
    layer_coverage_audit,
    star_integrity_audit,
)

__all__ = [
    "attribute_conflict_audit",
    "bronze_column_profile",
    "calendar_consistency_audit",
    "duplicate_transaction_report",
    "fact_grain_violations",
    "gold_source_reconciliation",
    "key_spelling_audit",
    "late_arrival_profile",
    "layer_coverage_audit",
    "load_quality_scorecard",
    "source_bronze_reconciliation",
    "star_integrity_audit",
    "watermark_advance_log",
    "watermark_id_order_audit",
]
