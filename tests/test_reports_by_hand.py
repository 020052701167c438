"""Test each report against hand-computed results on small inputs, covering nulls, ties and boundary values."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import landing, sale, make_txn_id
from tillstar.plans import reports

pytestmark = pytest.mark.usefixtures("planned_once")


def make_sale_on_date(
    txn_number: int, year: int, month: int, day: int, **overrides
) -> dict:
    return sale(txn_number, sale_year=year, sale_month=month, sale_day=day, **overrides)


def test_units_report_deduplicates_groups_by_store_name_and_orders_nulls_and_ties(
    result_of,
):
    bronze_rows = [
        landing(1, 1, units_sold=50),
        *[landing(1, 2, units_sold=4)] * 2,
        landing(2, store_id="S2", units_sold=-1),
        landing(3, store_name="East", units_sold=3),
        landing(4, store_name=None, units_sold=3),
        landing(5, store_name="Annex", units_sold=None),
        landing(6, store_name="north", units_sold=9),
        landing(7, sale_year=None),
    ]
    assert sorted(
        result_of(reports.units_by_store_year, bronze_sales=bronze_rows),
        key=lambda row: row[-1],
    ) == [
        (None, "North", 1, 1),
        (2024, "north", 9, 2),
        (2024, None, 3, 3),
        (2024, "East", 3, 4),
        (2024, "North", 3, 5),
        (2024, "Annex", None, 6),
    ]


def test_store_ranking_ranks_ties_equally_and_compares_only_consecutive_years(
    result_of,
):
    data = [
        (2021, "A", 5),
        (2023, "A", 4),
        (2023, "B", None),
        (2024, "A", 6),
        (2024, "B", 6),
        (2024, "C", 1),
    ]
    data += [(2024, None, 9), (None, "A", 9)]
    columns = ("sale_year", "store_id", "units_sold")
    bronze_rows = [
        landing(n, **dict(zip(columns, values))) for n, values in enumerate(data)
    ]
    assert result_of(reports.store_year_ranking, bronze_sales=bronze_rows) == [
        (2021, "A", 5, 1, None, None, None),
        (2023, "A", 4, 1, None, None, None),
        (2023, "B", 0, 2, None, None, None),
        (2024, "A", 6, 1, 4, 1, 0.5),
        (2024, "B", 6, 1, 0, 2, None),
        (2024, "C", 1, 3, None, None, None),
    ]


def test_daily_trend_window_boundaries_at_7_28_and_364_days(result_of):
    days = [
        (2023, 1, 30),
        (2024, 1, 1),
        (2024, 1, 2),
        (2024, 1, 22),
        (2024, 1, 23),
        (2024, 1, 29),
        (2024, 2, 30),
    ]
    sales = [make_sale_on_date(n, *day, revenue=2**n) for n, day in enumerate(days)]
    trend = result_of(reports.store_daily_trend, source_sales=sales)
    assert len(trend) == 6
    assert trend[1] == ("S1", date(2024, 1, 1), 2, 2, 2, 2, None)
    assert trend[5] == ("S1", date(2024, 1, 29), 32, 48, 60, 62, 1)


def test_sales_gaps_require_seven_days_and_ignore_invalid_dates(result_of):
    sales = [
        make_sale_on_date(n, 2024, *day)
        for n, day in enumerate([(2, 17), (2, 24), (2, 30), (3, 3)])
    ]
    gaps = result_of(reports.store_silent_periods, source_sales=sales)
    assert gaps == [("S1", date(2024, 2, 25), date(2024, 3, 2), 7)]


def test_assortment_peers_break_ties_by_id_and_exclude_returns(result_of):
    data = [
        ("A", "x", 1),
        ("A", "y", 1),
        ("A", "y", 1),
        ("C", "x", 1),
        ("B", "y", 1),
        ("D", "x", -1),
    ]
    sales = [
        sale(n, store_id=store, product_sku=sku, units_sold=units)
        for n, (store, sku, units) in enumerate(data)
    ]
    assert result_of(reports.store_assortment_peers, source_sales=sales) == [
        ("A", 1, "B", 1, 0.5),
        ("A", 2, "C", 1, 0.5),
        ("B", 1, "A", 1, 0.5),
        ("C", 1, "A", 1, 0.5),
    ]


def test_top_products_are_limited_to_five_despite_ties(result_of):
    revenues = {"z": 9, "": None, "a": 0, "b": -1, "c": -1, "d": -1, None: 99}
    bronze_rows = [
        landing(n, product_sku=sku, revenue=revenue)
        for n, (sku, revenue) in enumerate(revenues.items())
    ]
    top_products = [
        row[2:5]
        for row in result_of(reports.top_products_per_store, bronze_sales=bronze_rows)
    ]
    assert top_products == [
        (1, "z", 9),
        (2, "", 0),
        (3, "a", 0),
        (4, "b", -1),
        (5, "c", -1),
    ]


def test_abc_class_boundaries_at_80_and_95_percent(result_of):
    revenues = {"b": 40, "a": 40, "c": 15, "d": 5, "e": -20}
    sales = [
        sale(n, product_sku=sku, revenue=revenue)
        for n, (sku, revenue) in enumerate(revenues.items())
    ]
    assert result_of(reports.product_abc_classes, source_sales=sales) == [
        ("a", 40, 1, 40, "A"),
        ("b", 40, 2, 80, "A"),
        ("c", 15, 3, 95, "B"),
        ("d", 5, 4, 100, "C"),
        ("e", -20, 5, 80, "C"),
    ]


def test_price_outliers_differ_from_lower_median_by_more_than_3x(result_of):
    revenues = ["5.98", 6, 18, 20, 54, "54.01", 0]
    bronze_rows = [
        landing(n, revenue=revenue, units_sold=2) for n, revenue in enumerate(revenues)
    ]
    bronze_rows += [
        landing(10 + n, product_sku="rare", revenue=revenue)
        for n, revenue in enumerate([1, 1, 1, 500])
    ]
    assert result_of(reports.unit_price_outliers, bronze_sales=bronze_rows) == [
        (make_txn_id(0), "AB-1", Decimal("2.99"), 9, 6, "low"),
        (make_txn_id(5), "AB-1", Decimal("27.01"), 9, 6, "high"),
    ]


def test_bridge_splits_revenue_change_into_price_volume_new_and_lost(result_of):
    data = [("kept", 2023, 2, 20), ("kept", 2024, 3, 36), ("kept", 2024, -1, -12)]
    data += [("new", 2024, 1, 7), ("old", 2023, 1, 5)]
    columns = ("product_sku", "sale_year", "units_sold", "revenue")
    sales = [sale(n, **dict(zip(columns, values))) for n, values in enumerate(data)]
    assert result_of(reports.price_volume_bridge, source_sales=sales) == [
        ("Imaging", 25, 43, 6.0, 10.0, 7, 5)
    ]


def test_discount_band_upper_bound_is_inclusive(result_of):
    sales = [
        sale(1, discount_applied=0),
        sale(2),
        sale(3, discount_applied="0.101", sales_channel="In-Store"),
    ]
    assert result_of(reports.discount_band_channel_table, source_sales=sales) == [
        ("Imaging", 0, 1, 1, 10, 0, 0, 0),
        ("Imaging", 1, 1, 1, 10, 0, 0, 0),
        ("Imaging", 2, 0, 0, 0, 1, 1, 10),
    ]


def test_cube_distinguishes_subtotal_from_null_category(result_of):
    bronze_rows = [
        landing(1),
        landing(2, category=None, revenue=None, discount_applied=None),
    ]
    cube = result_of(reports.category_channel_segment_cube, bronze_sales=bronze_rows)
    assert len(cube) == 12
    assert [row for row in cube if row[0] in (3, 7)] == [
        (3, None, None, None, 1, 0, 1, None),
        (3, "Imaging", None, None, 1, 10, 1, 0.1),
        (7, None, None, None, 2, 10, 2, 0.1),
    ]


def test_rollup_keeps_invalid_dates_and_counts_distinct_stores_per_level(result_of):
    sales = [
        make_sale_on_date(1, 2024, 2, 31),
        make_sale_on_date(2, 2024, 3, 1, product_sku="CD-2", units_sold=-3),
    ]
    assert result_of(reports.sales_calendar_rollup, source_sales=sales) == [
        ("all", None, None, None, None, 2, 20, -2, 1, 2),
        ("day", 2024, 1, 2, 31, 1, 10, 1, 1, 1),
        ("day", 2024, 1, 3, 1, 1, 10, -3, 1, 1),
        ("month", 2024, 1, 2, None, 1, 10, 1, 1, 1),
        ("month", 2024, 1, 3, None, 1, 10, -3, 1, 1),
        ("quarter", 2024, 1, None, None, 2, 20, -2, 1, 2),
        ("year", 2024, None, None, None, 2, 20, -2, 1, 2),
    ]


def test_lookups_use_exact_matches_and_inclusive_date_bounds(result_of):
    sales = [
        make_sale_on_date(1, 2023, 11, 23, store_id="ST10001"),
        make_sale_on_date(2, 2023, 11, 24, store_id="st10001", category="imaging"),
        make_sale_on_date(
            3, 2023, 11, 31, store_id="ST10042", sales_channel="In-Store"
        ),
        *(
            make_sale_on_date(
                day + 1, 2023, 12, day, category="Audio", sales_channel="In-Store"
            )
            for day in (3, 4)
        ),
    ]
    assert [
        row[0] for row in result_of(reports.date_layout_lookup, source_sales=sales)
    ] == [make_txn_id(2), make_txn_id(3), make_txn_id(4)]
    assert [
        row[0] for row in result_of(reports.store_sales_lookup, source_sales=sales)
    ] == [make_txn_id(1), make_txn_id(3)]
    matches = [
        (row[0], int(row[1][3:]))
        for row in result_of(reports.category_channel_lookup, source_sales=sales)
    ]
    assert matches == [
        ("both", 1),
        ("category", 1),
        ("category", 3),
        ("channel", 1),
        ("channel", 2),
    ]


def test_star_reports_merge_duplicate_stores_and_keep_orphaned_fact_rows(result_of):
    star_tables = {
        "dim_store": [(1, "S1", "North"), (2, "S1", "North")],
        "dim_product": [(1, "AB-1", "AB")],
        "dim_vendor": [(1, "V1"), (2, "V2"), (3, "V3")],
        "fact_sales": [
            (1, 1, 1, 1, Decimal(10), 1),
            (1, 1, 2, 1, None, 3),
            (None, 9, 9, None, Decimal(5), 0),
        ],
    }
    by_store = result_of(reports.star_revenue_by_store_and_code, **star_tables)
    assert by_store == [(None, None, 1, 0, 5, 0, None), ("S1", "AB", 2, 1, 10, 4, 2.5)]
    by_vendor = result_of(reports.star_vendor_scorecard, **star_tables)
    assert by_vendor == [
        ("V1", 2, 10, 4, 1, 1, 1),
        ("V2", 0, 0, 0, 0, 0, 2),
        ("V3", 0, 0, 0, 0, 0, 2),
    ]
