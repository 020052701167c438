"""Validate model outputs against brute-force solutions, model invariants or holdout data."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, expr, lit, pmod, row_number, when, xxhash64

from tests.support import assert_same_rows, create_df, run_sql, sale, to_sorted_tuples
from tillstar.operators import period_effects
from tillstar.operators.versions import get_latest_versions
from tillstar.plans import models
from tillstar.plans.models.demand import forecast_units, recommend_products
from tillstar.plans.models.groupings import cluster_stores
from tillstar.plans.models.seasons_and_prices import expected_units, price_index
from tillstar.plans.models.single_sales import score_anomalies, predict_segments
from tillstar.schema import BRONZE, SOURCE
from tillstar.sources.inputs import read_input

MONTH_COLUMNS = ["sale_year", "sale_month"]


def build_two_way_design_matrix(entities: pd.Series, months: pd.Series) -> pd.DataFrame:
    return pd.concat(
        [pd.get_dummies(entities, dtype=float), pd.get_dummies(months, dtype=float)],
        axis=1,
    )


def assert_multiplicative_fit_matches_totals(cells: pd.DataFrame) -> None:
    for group_cols in (["store_id"], MONTH_COLUMNS):
        totals = cells.groupby(group_cols)[["expected_units", "actual_units"]].sum()
        np.testing.assert_allclose(
            totals.expected_units, totals.actual_units, rtol=1e-9
        )
    design = build_two_way_design_matrix(
        cells.store_id, cells.sale_year * 12 + cells.sale_month
    )
    log_units = np.log(cells.expected_units)
    np.testing.assert_allclose(
        design @ np.linalg.lstsq(design, log_units)[0], log_units, atol=1e-8
    )
    np.testing.assert_allclose(
        cells.performance_ratio, cells.actual_units / cells.expected_units
    )


def test_expected_units_match_store_and_month_totals(spark, any_dir):
    actual = models.store_season_adjusted_units(spark, any_dir)
    sql = """SELECT store_id, sale_year, sale_month, sum(units_sold)::BIGINT AS actual_units
             FROM source_sales WHERE units_sold > 0 GROUP BY ALL"""
    assert_same_rows(
        actual.drop("expected_units", "performance_ratio"), run_sql(any_dir, sql)
    )
    assert_multiplicative_fit_matches_totals(actual.toPandas())


def test_expected_units_converge_for_minimally_overlapping_stores(spark):
    rows = []
    for store in range(30):
        for month_offset, units in enumerate((1 + store % 3, 5 + store)):
            year, month = divmod(2020 * 12 + store + month_offset, 12)
            rows.append(
                sale(
                    len(rows),
                    store_id=f"S{store}",
                    sale_year=year,
                    sale_month=month + 1,
                    units_sold=units,
                )
            )
    cells = expected_units(
        create_df(spark, SOURCE, [*rows, sale(99, store_id="alone", sale_year=1990)])
    ).toPandas()
    # The store-month graph is acyclic, so the factors can fit every cell exactly.
    np.testing.assert_allclose(cells.performance_ratio, 1, rtol=1e-8)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_price_index_matches_least_squares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """SELECT product_sku, sale_year * 12 + sale_month AS month, ln(sum(revenue) / sum(units_sold)) AS value
             FROM source_sales WHERE revenue > 0 AND units_sold > 0 GROUP BY ALL"""
    cells = run_sql(data_dir, sql).to_pandas()
    design = build_two_way_design_matrix(cells.product_sku, cells.month)
    effects = pd.Series(np.linalg.lstsq(design, cells.value)[0], design.columns)

    actual = models.like_for_like_price_index(spark, data_dir).toPandas()
    months = actual.sale_year * 12 + actual.sale_month
    assert dict(zip(months, actual.product_count)) == Counter(cells.month)
    expected = 100 * np.exp(effects.loc[months] - effects.loc[2023 * 12 + 1])
    np.testing.assert_allclose(actual.price_index, expected, rtol=1e-8)


@pytest.mark.parametrize("max_links", [0, 20, 1000])
def test_price_index_chains_connected_months_and_leaves_others_null(
    spark, monkeypatch, max_links
):
    monkeypatch.setattr(period_effects, "MAX_FETCHED_LINKS", max_links)
    prices = [
        ("A", 1, 10),
        ("A", 2, 20),
        ("B", 2, 8),
        ("B", 3, 2),
        ("C", 4, 5),
        ("C", 5, 7),
        ("D", 6, 1),
    ]
    rows = [
        sale(number, product_sku=sku, sale_year=2023, sale_month=month, revenue=price)
        for number, (sku, month, price) in enumerate(prices)
    ]
    index = [
        row[3] for row in to_sorted_tuples(price_index(create_df(spark, SOURCE, rows)))
    ]
    assert index == [
        pytest.approx(100),
        pytest.approx(200),
        pytest.approx(50),
        None,
        None,
        None,
    ]


def test_price_index_handles_missing_base_month(spark, empty_dir):
    assert to_sorted_tuples(price_index(create_df(spark, SOURCE, [sale(1)]))) == [
        (2024, 3, 1, None)
    ]
    assert models.like_for_like_price_index(spark, empty_dir).isEmpty()


def test_forecast_reports_actuals_and_baseline(spark, any_dir):
    sql = """
        SELECT store_id, month AS sale_month,
            coalesce(sum(units_sold) FILTER ((sale_year, sale_month) = (2024, month)), 0)::BIGINT AS actual_units,
            coalesce(sum(units_sold) FILTER (sale_year = 2024 AND sale_month IN (7, 8, 9)), 0) / 3 AS baseline_units
        FROM source_sales, (VALUES (10), (11), (12)) AS months (month)
        WHERE units_sold > 0 GROUP BY store_id, month HAVING min((sale_year, sale_month)) < (2024, 10)"""
    forecast = models.store_units_forecast(spark, any_dir)
    assert_same_rows(forecast.drop("forecast_units"), run_sql(any_dir, sql))
    assert all(0 <= row.forecast_units < float("inf") for row in forecast.collect())


@pytest.mark.parametrize(("folder", "at_most"), [("data_dir", 1.0), ("large_dir", 0.7)])
def test_forecast_outperforms_baseline(spark, request, folder, at_most):
    forecast = models.store_units_forecast(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    errors = (
        forecast[["forecast_units", "baseline_units"]]
        .sub(forecast.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units <= at_most * errors.baseline_units


def test_forecast_has_no_lookahead_bias(spark, data_dir):
    sales = read_input(spark, data_dir, SOURCE)
    train_df = sales.where("sale_year * 100 + sale_month < 202410").repartition(3)
    assert to_sorted_tuples(
        forecast_units(train_df).drop("actual_units")
    ) == to_sorted_tuples(forecast_units(sales).drop("actual_units"))


def test_store_clusters_converge(spark, any_dir):
    sales = run_sql(any_dir, "SELECT store_id, category FROM source_sales").to_pandas()
    counts = pd.crosstab(sales.store_id, sales.category)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    clusters = (
        models.store_mix_clusters(spark, any_dir)
        .toPandas()
        .set_index("store_id")
        .sort_index()
    )
    assert dict(clusters.sale_count) == dict(counts.sum(axis=1))
    assert list(clusters.cluster_no.unique()) == list(
        range(1, min(5, len(profiles.drop_duplicates())) + 1)
    )

    centroids = profiles.groupby(clusters.cluster_no).mean()
    for store, profile in profiles.iterrows():
        distances = np.sqrt(((centroids - profile) ** 2).sum(axis=1))
        assert clusters.centre_distance[store] == pytest.approx(
            distances[clusters.cluster_no[store]], abs=1e-12
        )
        assert clusters.centre_distance[store] <= distances.min() + 1e-12
    assert (clusters.centre_distance**2).sum() <= 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_store_clusters_are_independent_of_partitioning(spark, data_dir, configure):
    sales = read_input(spark, data_dir, SOURCE)
    expected = to_sorted_tuples(cluster_stores(sales))
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert to_sorted_tuples(cluster_stores(sales.repartition(5))) == expected


def test_segments_are_predicted_for_all_non_training_sales(spark, any_dir):
    sql = """SELECT transaction_id, customer_segment, coalesce(customer_segment <> '' AND sale_year < 2024, false)
             FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1"""
    sales = to_sorted_tuples(run_sql(any_dir, sql))
    labels = {segment for _, segment, is_training in sales if is_training}
    predictions = to_sorted_tuples(models.customer_segment_classifier(spark, any_dir))
    assert [row[:2] for row in predictions] == [row[:2] for row in sales if not row[2]]
    assert all(
        predicted in labels and 0 < confidence <= 1
        for _, _, predicted, confidence in predictions
    )


def test_segment_predictions_are_accurate_and_calibrated(spark, data_dir):
    predictions = (
        models.customer_segment_classifier(spark, data_dir)
        .where("customer_segment <> ''")
        .toPandas()
    )
    accuracy = (predictions.predicted_segment == predictions.customer_segment).mean()
    assert (
        accuracy
        >= predictions.customer_segment.value_counts(normalize=True).max() + 0.25
    )
    assert predictions.confidence.mean() == pytest.approx(accuracy, abs=0.05)


def test_segment_predictions_have_no_label_leakage(spark, data_dir):
    sales = get_latest_versions(read_input(spark, data_dir, BRONZE))
    masked_sales = sales.withColumn(
        "customer_segment", when(col("sale_year") < 2024, col("customer_segment"))
    )
    expected, actual = (
        predict_segments(df).drop("customer_segment")
        for df in (sales, masked_sales.repartition(3))
    )
    assert to_sorted_tuples(expected) == to_sorted_tuples(actual)


def test_segment_classifier_handles_zero_or_one_training_label(spark):
    holdout_sale = sale(
        2, category=None, units_sold=None, discount_applied=None, sales_channel="unseen"
    )
    assert to_sorted_tuples(predict_segments(create_df(spark, SOURCE, [holdout_sale])))[
        0
    ][2:] == (None, None)
    assert to_sorted_tuples(
        predict_segments(
            create_df(spark, SOURCE, [sale(1, sale_year=2023), holdout_sale])
        )
    )[0][2:] == ("Student", 1.0)


def test_every_sale_has_anomaly_score(spark, any_dir):
    scores = models.sale_anomaly_scores(spark, any_dir)
    bronze_ids = run_sql(any_dir, "SELECT DISTINCT transaction_id FROM bronze_sales")
    assert_same_rows(scores.select("transaction_id"), bronze_ids)
    assert scores.where(
        "anomaly_score IS NULL OR anomaly_score NOT BETWEEN 0 AND 200"
    ).isEmpty()


def test_injected_errors_have_highest_anomaly_scores(spark, large_dir):
    # Inject synthetic errors: a misplaced decimal point in revenue, and a unit count with two extra digits.
    bucket = pmod(xxhash64("transaction_id"), lit(1000))
    sales = read_input(spark, large_dir, SOURCE).where("units_sold > 0 AND revenue > 0")
    corrupted_sales = sales.withColumns(
        {
            "revenue": col("revenue") * when(bucket == 0, 10).otherwise(1),
            "units_sold": col("units_sold") * when(bucket == 1, 100).otherwise(1),
        }
    )
    scores = score_anomalies(corrupted_sales).withColumn("lot", bucket).toPandas()
    top_anomalies = scores.nlargest(len(scores) // 20, "anomaly_score")
    assert (top_anomalies.lot <= 1).sum() >= 0.8 * (scores.lot <= 1).sum()
    assert top_anomalies[top_anomalies.lot == 0].main_reason.mode()[0] == "price"
    assert top_anomalies[top_anomalies.lot == 1].main_reason.mode()[0] == "units"


def test_recommendations_exclude_products_already_sold_by_store(spark, any_dir):
    sold_pairs = set(
        to_sorted_tuples(
            run_sql(any_dir, "SELECT DISTINCT store_id, product_sku FROM source_sales")
        )
    )
    recommended_pairs = [
        (row[0], row[2])
        for row in to_sorted_tuples(
            models.store_product_recommendations(spark, any_dir)
        )
    ]
    assert len(set(recommended_pairs)) == len(recommended_pairs)
    assert not sold_pairs.intersection(recommended_pairs)


def test_top_k_recommendations_match_full_ranking(spark, data_dir):
    sales = read_input(spark, data_dir, SOURCE)
    full_ranking = recommend_products(
        sales, count=sales.select("product_sku").distinct().count()
    )
    assert_same_rows(
        recommend_products(sales, count=3), full_ranking.where("list_position <= 3")
    )


def test_recommendations_outperform_popularity_baseline_on_holdout(spark, large_dir):
    sales = read_input(spark, large_dir, SOURCE)
    is_training = expr("sale_year * 100 + sale_month < 202407")
    train_df = sales.where(is_training)
    holdout_df = sales.where(~is_training & (col("units_sold") > 0))
    join_keys = ["store_id", "product_sku"]
    popularity_rank = row_number().over(
        Window.partitionBy("store_id").orderBy(desc("count"), "product_sku")
    )
    best_sellers = (
        train_df.select("store_id")
        .distinct()
        .join(train_df.groupBy("product_sku").count())
        .join(train_df, join_keys, "left_anti")
        .withColumn("position", popularity_rank)
        .where("position <= 10")
    )
    assert (
        holdout_df.join(recommend_products(train_df), join_keys).count()
        > 2 * holdout_df.join(best_sellers, join_keys).count()
    )
