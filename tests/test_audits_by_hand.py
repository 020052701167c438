"""Tests for each audit against hand-calculated results, using small inputs with synthetic data quality issues."""

from decimal import Decimal

import pytest

from tests.support import landing, sale, make_txn_id
from tillstar.plans import audits

pytestmark = pytest.mark.usefixtures("planned_once")

TEN = Decimal(10)
STAR_ROWS = {
    "dim_transaction": [(1, make_txn_id(1)), (2, make_txn_id(2)), (30, make_txn_id(3))],
    "dim_product": [(1, "AB-1", "AB")],
    "dim_store": [(1, "S1", "North"), (5, "S1", "North"), (6, "S2", "South")],
    "fact_sales": [
        (1, 1, 6, 1, TEN, 1),
        (2, 1, 1, 1, TEN, 1),
        (2, 1, 1, 1, None, 1),
        (2, 1, 5, 1, TEN, 1),
        (2, None, 9, 1, TEN, None),
    ],
}


def test_conflict_audit_breaks_ties_by_lowest_value_and_ignores_nulls_and_old_versions(
    result_of,
):
    bronze_rows = [
        landing(1),
        landing(2, store_name=""),
        landing(3, store_name=None, category="Old"),
    ]
    bronze_rows.append(landing(3, 2, store_name=None))
    assert result_of(audits.attribute_conflict_audit, bronze_sales=bronze_rows) == [
        ("store_name", "S1", 2, "", 1, 1)
    ]


def test_column_profile_counts_duplicates_code_points_and_empty_strings(result_of):
    bronze_rows = [
        *[landing(1, category="é🙂", revenue=None, units_sold=-2)] * 2,
        landing(2, category="", revenue=None),
    ]
    profile = {
        row[0]: row[1:]
        for row in result_of(audits.bronze_column_profile, bronze_sales=bronze_rows)
    }
    assert len(profile) == 17
    assert profile["category"] == (3, 0, 2, None, None, 0, 2)
    assert profile["revenue"] == (3, 3, 0, None, None, None, None)
    assert profile["units_sold"] == (3, 0, 2, -2, 1, None, None)


def test_calendar_audit_handles_leap_years_and_flags_sales_after_load_date(result_of):
    dates = [
        (2000, 2, 29, 1),
        (1900, 2, 29, 2),
        (2024, 13, 1, 1),
        (2024, 4, 2, 2),
        (2024, 4, 3, 2),
    ]
    dates.append((2024, 13, 1, None))
    columns = ("sale_year", "sale_month", "sale_day", "sale_quarter")
    bronze_rows = [
        landing(number, **dict(zip(columns, values)))
        for number, values in enumerate(dates)
    ]
    assert result_of(audits.calendar_consistency_audit, bronze_sales=bronze_rows) == [
        (make_txn_id(1), 1900, 2, 29, 2, True, True, False),
        (make_txn_id(2), 2024, 13, 1, 1, True, False, False),
        (make_txn_id(4), 2024, 4, 3, 2, False, False, True),
    ]


def test_duplicate_report_distinguishes_exact_duplicates_resends_and_versions(
    result_of,
):
    bronze_rows = [
        landing(1, 1),
        landing(1, 1),
        landing(1, 2),
        landing(1, 5, revenue=None),
        landing(2),
    ]
    assert result_of(audits.duplicate_transaction_report, bronze_sales=bronze_rows) == [
        (make_txn_id(1), 4, 3, 2, 1, 5, 30)
    ]


def test_late_arrival_profile_uses_first_load_and_two_day_threshold(result_of):
    bronze_rows = [
        landing(day, 3, sale_month=4, sale_day=day) for day in (1, 2, 3, 5, 31)
    ]
    bronze_rows.append(landing(3, 9, sale_month=4, sale_day=3))
    assert result_of(audits.late_arrival_profile, bronze_sales=bronze_rows) == [
        ("S1", 4, 2, 1, 3, 3)
    ]


def test_scorecard_counts_rows_once_per_rule_and_nulls_fail_only_not_null_rule(
    result_of,
):
    bronze_rows = [
        landing(1, sale_day=31, discount_applied=1, store_id="x" * 10),
        landing(2, sale_day=None, sales_channel=None),
        *[landing(3, sale_day=32, store_id="x" * 11, vendor_id="x" * 11)] * 2,
    ]
    scorecard = result_of(audits.load_quality_scorecard, bronze_sales=bronze_rows)
    assert len(scorecard) == 8
    failed_rules = [row for row in scorecard if row[3]]
    assert failed_rules == [
        (1, "day_range", 4, 2, 0.5),
        (1, "max_length", 4, 2, 0.5),
        (1, "not_null", 4, 1, 0.25),
    ]


def test_key_spelling_audit_pairs_variants_with_normalized_keys(result_of):
    bronze_rows = [
        landing(1),
        landing(2, store_id="s1"),
        landing(3, vendor_id=" V7 ", revenue=None),
    ]
    actual = result_of(audits.key_spelling_audit, bronze_sales=bronze_rows)
    assert actual == [
        ("store", "s1", 1, 10, "S1", 2),
        ("vendor", " V7 ", 1, 0, "V7", 0),
    ]


def test_unloaded_sale_is_missed_at_watermark_and_pending_above_it(result_of):
    bronze_rows = [
        landing(0),
        landing(1, revenue=5),
        landing(1, 2),
        landing(2, units_sold=None, category="Old"),
    ]
    tables = {
        "source_sales": map(sale, (1, 2, 3, 4)),
        "bronze_sales": bronze_rows,
        "load_watermark": [(None,), (make_txn_id(3),)],
    }
    assert result_of(audits.source_bronze_reconciliation, **tables) == [
        (make_txn_id(0), "not_in_source", None, None, 10),
        (make_txn_id(2), "different", "category,units_sold", 10, 10),
        (make_txn_id(3), "missed", None, 10, None),
        (make_txn_id(4), "pending", None, 10, None),
    ]


def test_watermark_does_not_regress_for_late_arriving_id(result_of):
    bronze_rows = [
        landing(5, 1),
        landing(5, 1),
        landing(5, 4),
        landing(2, 4),
        landing(2, 6),
        landing(7, 6),
    ]
    assert result_of(audits.watermark_advance_log, bronze_sales=bronze_rows) == [
        (1, "TXN00000", make_txn_id(5), 1, 0, 0),
        (4, make_txn_id(5), make_txn_id(5), 0, 1, 1),
        (6, make_txn_id(5), make_txn_id(7), 1, 1, 0),
    ]


def test_id_is_shadowed_only_by_numerically_smaller_id(result_of):
    sales = map(sale, ["TXN7", "TXN07", "TXN8", "TXN10", "TXN", "txn9"])
    assert result_of(audits.watermark_id_order_audit, source_sales=sales) == [
        ("TXN", "irregular", None),
        ("TXN10", "shadowed", "TXN8"),
        ("txn9", "irregular", None),
    ]


def test_grain_audit_counts_rows_with_duplicate_merge_keys(result_of):
    assert result_of(audits.fact_grain_violations, **STAR_ROWS) == [
        (2, make_txn_id(2), 4, 1, 2, 2, 30)
    ]


def test_integrity_audit_includes_empty_dimensions(result_of):
    assert result_of(audits.star_integrity_audit, **STAR_ROWS) == [
        ("product", 1, 1, 0, 0, 1, 0, 4),
        ("store", 3, 6, 1, 0, 0, 1, 4),
        ("transaction", 3, 30, 0, 1, 0, 0, 5),
        ("vendor", 0, 0, 0, 0, 0, 5, 0),
    ]


def test_gold_is_reconciled_up_to_last_loaded_sale(result_of):
    sales = [sale(1, store_id="S2"), sale(2), sale(3)]
    assert result_of(
        audits.gold_source_reconciliation, source_sales=sales, **STAR_ROWS
    ) == [
        (None, 0, 0, 0, 1, 10, 0, 10, False),
        ("S1", 1, 10, 1, 3, 20, 3, 10, False),
        ("S2", 1, 10, 1, 1, 10, 1, 0, True),
    ]


def test_coverage_audit_counts_each_sale_once_per_layer(result_of):
    tables = {
        "source_sales": map(sale, range(1, 6)),
        "bronze_sales": map(landing, (1, 1, 2, 3, 4, 9)),
    }
    assert result_of(audits.layer_coverage_audit, **tables, **STAR_ROWS) == [
        (2024, 3, 5, 4, 3, 2, 30)
    ]
