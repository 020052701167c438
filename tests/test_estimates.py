"""Tests that compare sketch-based estimates and samples against exact results."""

import math
from collections import Counter, defaultdict

from tests.support import assert_same_rows, run_sql, to_sorted_tuples
from tillstar.plans import reports
from tillstar.plans.reports.estimates import (
    estimate_best_sellers,
    draw_stratified_sample,
)
from tillstar.schema import SOURCE
from tillstar.sources.inputs import read_input


def test_distinct_product_counts_are_within_five_percent(spark, any_dir):
    exact_counts = run_sql(
        any_dir,
        """SELECT store_id, sale_year, count(*), count(DISTINCT product_sku)
           FROM source_sales GROUP BY CUBE (store_id, sale_year) HAVING count(*) > 0""",
    )
    for actual, expected in zip(
        to_sorted_tuples(reports.approx_distinct_assortment(spark, any_dir)),
        to_sorted_tuples(exact_counts),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] >= 1
        assert abs(actual[3] - expected[3]) <= max(2, 0.05 * expected[3])


def test_price_quantiles_are_within_half_a_percentile(spark, any_dir):
    sql = """SELECT category, sale_year, list(revenue::DOUBLE / units_sold ORDER BY revenue / units_sold)
             FROM (FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1)
             WHERE revenue IS NOT NULL AND units_sold > 0 GROUP BY ALL"""
    prices = {
        (category, year): values
        for category, year, values in to_sorted_tuples(run_sql(any_dir, sql))
    }
    actual = to_sorted_tuples(reports.approx_unit_price_quantiles(spark, any_dir))
    assert len(actual) == 6 * len(prices)
    for category, year, percentile, count, price in actual:
        sorted_prices = prices[category, year]
        min_rank = math.floor((percentile - 0.5) * count / 100)
        max_rank = math.ceil((percentile + 0.5) * count / 100)
        assert count == len(sorted_prices)
        assert (
            sorted_prices[max(min_rank, 1) - 1] <= price <= sorted_prices[max_rank - 1]
        )


def test_best_sellers_are_within_sketch_error_bound(spark, any_dir):
    exact_counts = defaultdict(Counter)
    for year, sku in to_sorted_tuples(
        run_sql(any_dir, "SELECT sale_year, product_sku FROM source_sales")
    ):
        exact_counts[year][sku] += 1
    actual = to_sorted_tuples(reports.approx_best_sellers(spark, any_dir))
    assert {row[0] for row in actual} == set(exact_counts)
    for year, counts in exact_counts.items():
        _, ranks, skus, estimates, totals = zip(
            *(row for row in actual if row[0] == year)
        )
        error_bound = counts.total() / 2000
        assert ranks == tuple(range(1, min(20, len(counts)) + 1))
        assert set(totals) == {counts.total()}
        assert list(zip(estimates, skus)) == sorted(
            zip(estimates, skus), key=lambda pair: (-pair[0], pair[1])
        )
        assert all(
            abs(estimate - counts[sku]) <= error_bound
            for sku, estimate in zip(skus, estimates)
        )
        assert all(
            counts[sku] <= min(map(counts.get, skus)) + 2 * error_bound
            for sku in counts.keys() - set(skus)
        )


def test_best_sellers_use_single_scan_and_handle_near_uniform_and_low_cardinality_years(
    spark,
):
    sales_df = spark.range(0, 120_003, 1, 4).selectExpr(
        "if(id < 3, 1900, 2024) AS sale_year",
        "if(id % 1000 = 0, 'top', string(if(id < 3, 1, id))) AS product_sku",
    )
    best_sellers_df = estimate_best_sellers(sales_df)
    assert (
        best_sellers_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("Range (")
        == 1
    )
    low_cardinality_rows, (top_row, *tail_rows) = to_sorted_tuples(
        best_sellers_df.filter("sale_year = 1900")
    ), to_sorted_tuples(best_sellers_df.filter("sale_year = 2024"))
    assert low_cardinality_rows == [(1900, 1, "1", 2, 3), (1900, 2, "top", 1, 3)]
    assert top_row[1:3] == (1, "top") and abs(top_row[3] - 120) <= 60
    assert [row[1] for row in tail_rows] == list(range(2, 21)) and len(
        {row[2] for row in tail_rows}
    ) == 19
    assert all(1 <= row[3] <= 61 for row in tail_rows)


def test_sample_has_exact_size_per_stratum_and_is_unbiased(spark, any_dir):
    sql = """SELECT transaction_id, store_id, sale_year, revenue, count(*) OVER stratum,
                    row_number() OVER (stratum ORDER BY transaction_id)
             FROM source_sales WINDOW stratum AS (PARTITION BY store_id, sale_year)"""
    sales_by_id = {row[0]: row[1:] for row in to_sorted_tuples(run_sql(any_dir, sql))}
    sample_rows = to_sorted_tuples(reports.stratified_audit_sample(spark, any_dir))
    strata = {(store, year, size) for store, year, _, size, _ in sales_by_id.values()}
    assert [row[:3] for row in sample_rows] == sorted(
        (store, year, i + 1)
        for store, year, size in strata
        for i in range(math.ceil(size / 50))
    )
    assert len({row[3] for row in sample_rows}) == len(sample_rows)
    for store, year, _, transaction_id, revenue, size, weight in sample_rows:
        assert (store, year, revenue, size) == sales_by_id[transaction_id][:4]
        assert weight == size / math.ceil(size / 50)
    total_rank_deviation = sum(
        (sales_by_id[row[3]][4] - 0.5) / row[5] - 0.5 for row in sample_rows
    )
    assert abs(total_rank_deviation) <= 1.5 * math.sqrt(len(sample_rows))


def test_sample_depends_on_seed_but_not_on_partitioning(
    spark, like_a_cluster, data_dir
):
    sales_df = read_input(spark, data_dir, SOURCE)
    sample_df = draw_stratified_sample(sales_df)
    assert_same_rows(draw_stratified_sample(sales_df.repartition(7)), sample_df)
    assert to_sorted_tuples(
        draw_stratified_sample(sales_df, seed=43)
    ) != to_sorted_tuples(sample_df)
