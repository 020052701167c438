"""Test operators against brute-force results, using data with many partitions and a skewed group."""

import random
import statistics
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, md5, row_number

from tests.support import assert_same_rows, create_df, landing, to_sorted_tuples
from tillstar.operators.clustering import cluster_profiles
from tillstar.operators.components import find_connected_components
from tillstar.operators.joins import lookup_join, prefilter_by_batch_keys
from tillstar.operators.merge import AmbiguousMergeError, find_changes, upsert
from tillstar.operators.ordering import (
    number_rows,
    running_count,
    running_max,
    running_sum,
    with_rank,
    with_running_aggregates,
)
from tillstar.operators.overlap import compute_gram_matrix
from tillstar.operators.versions import to_silver
from tillstar.plans.reports.products import compute_median_prices
from tillstar.schema import BRONZE

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def grouped(spark):
    rng = random.Random(1)
    groups = [
        rng.choice(["hot", "hot", "hot", None, "", f"g{rng.randrange(40)}"])
        for _ in range(2000)
    ]
    values = [rng.randint(-20, 20) for _ in groups]
    return spark.createDataFrame(
        pa.table({"id": range(2000), "group": groups, "value": values})
    ).repartition(5)


@pytest.mark.parametrize("partitions", [1, 3, 50])
def test_row_numbers_do_not_depend_on_partitioning(grouped, configure, partitions):
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    order_by = [desc("value"), "id"]
    expected_df = grouped.withColumn(
        "n", row_number().over(Window.orderBy(*order_by)) + lit(2**40)
    )
    assert_same_rows(number_rows(grouped, order_by, "n", after=2**40), expected_df)


def test_row_numbers_do_not_overflow_at_int32_limit(grouped):
    numbered_df = number_rows(grouped, ["id"], "n", after=2**31 - 1000)
    assert numbered_df.filter(col("n") != col("id") + 2**31 - 999).isEmpty()


@pytest.mark.parametrize("within", [[], ["group"]])
def test_running_aggregates_match_window_functions(grouped, within):
    window = Window.partitionBy(*within).orderBy("id")
    id_hash = md5(col("id").cast("string"))
    expected_df = grouped.withColumns(
        {
            "rows": count("*").over(window),
            "total": F.sum("value").over(window),
            "top": F.max(id_hash).over(window),
        }
    )
    aggregates = {
        "rows": running_count(),
        "total": running_sum("value"),
        "top": running_max(id_hash),
    }
    assert_same_rows(
        with_running_aggregates(grouped, ["id"], within, **aggregates), expected_df
    )


def test_median_prices_across_many_buckets(spark):
    rng = random.Random(4)
    skus = [rng.choice(["hot", f"P{rng.randrange(150)}"]) for _ in range(1500)]
    cents = [
        rng.choice([100_000, rng.randrange(400_000), rng.randrange(10**10)])
        for _ in skus
    ]
    prices = [Decimal(amount) / 100 for amount in cents]
    price_table = pa.table(
        {"product_sku": skus, "unit_price": pa.array(prices, pa.decimal128(10, 2))}
    )
    prices_by_sku = {
        sku: [price for row_sku, price in zip(skus, prices) if row_sku == sku]
        for sku in set(skus)
    }
    expected = sorted(
        (sku, statistics.median_low(values), len(values))
        for sku, values in prices_by_sku.items()
    )
    assert (
        to_sorted_tuples(compute_median_prices(spark.createDataFrame(price_table)))
        == expected
    )


def test_tied_rows_get_same_rank(grouped):
    rank = (
        F.rank().over(Window.partitionBy("group").orderBy(desc("value"))).cast("bigint")
    )
    assert_same_rows(
        with_rank(grouped, "value", "rank", ["group"]), grouped.withColumn("rank", rank)
    )


def test_lookup_join_is_null_safe_left_join(spark):
    df = spark.sql("VALUES ('a'), ('a'), ('b'), (NULL), ('') AS t(key)")
    lookup_df = spark.sql("VALUES ('a', 1), (NULL, 2), ('c', 3) AS t(key, value)")
    assert to_sorted_tuples(lookup_join(df, lookup_df, "key")) == [
        (None, 2),
        ("", None),
        ("a", 1),
        ("a", 1),
        ("b", None),
    ]


@pytest.mark.parametrize(
    ("threshold", "kept"),
    [("-1", [3, 4, 5, 6]), ("10b", [3, 4, 5, 6]), ("1MB", [3, 6])],
)
def test_prefilter_keeps_all_rows_matching_batch_keys(
    spark, configure, threshold, kept
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    target_df = spark.range(10)
    batch_df = spark.sql("VALUES (6), (3), (3), (NULL) AS t(id)")
    assert to_sorted_tuples(
        prefilter_by_batch_keys(target_df, batch_df, "id", expr("id div 10"))
    ) == [(key,) for key in kept]
    assert prefilter_by_batch_keys(
        target_df, batch_df.filter("id IS NULL"), "id", expr("id div 10")
    ).isEmpty()


def test_prefilter_is_exact_for_large_batch_with_few_existing_keys(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    target_df = spark.range(10_005)
    batch_df = spark.range(10_004, 11_000).union(spark.sql("VALUES (7), (7), (-3)"))
    assert to_sorted_tuples(
        prefilter_by_batch_keys(target_df, batch_df, "id", expr("id div 10"))
    ) == [(7,), (10_004,)]


def test_find_changes_returns_only_new_and_modified_rows(spark):
    target_df = spark.sql(
        "VALUES (1, 10), (1, 10), (2, 20), (2, 21), (3, NULL), (4, NULL), (5, 50) AS t(key, value)"
    )
    source_df = spark.sql(
        "VALUES (1, 10), (2, 20), (3, NULL), (4, 40), (5, NULL), (6, 60) AS t(key, value)"
    )
    assert to_sorted_tuples(find_changes(target_df, source_df, ["key"])) == [
        (2, 20, 2),
        (4, 40, 1),
        (5, None, 1),
        (6, 60, 0),
    ]


def test_upsert_updates_inserts_and_preserves_unmatched_rows(spark):
    target_df = spark.sql(
        "VALUES (1, 10, 'x'), (1, 11, 'y'), (2, 20, 'z'), (NULL, 30, 'n') AS t(key, value, extra)"
    )
    source_df = spark.sql(
        "VALUES (1, NULL), (3, 33), (NULL, 44), (NULL, 45) AS t(key, value)"
    )
    assert to_sorted_tuples(upsert(target_df, source_df, ["key"])) == [
        (None, 30, "n"),
        (None, 44, None),
        (None, 45, None),
        (1, None, "x"),
        (1, None, "y"),
        (2, 20, "z"),
        (3, 33, None),
    ]


def test_upsert_rejects_duplicate_source_keys(spark):
    source_df = spark.sql("VALUES (1, 10), (1, 11) AS t(key, value)")
    with pytest.raises(AmbiguousMergeError, match="'key': 1"):
        upsert(source_df.limit(0), source_df, ["key"])


@pytest.mark.parametrize(
    ("sku", "revenue", "units", "code", "per_unit"),
    [
        ("AB-1", "349.99", 2, "AB", "174.995"),
        ("NODASH", "2.00", 3, "NODASH", "0.6666666666667"),
        ("-X", "-2.00", 3, "", "-0.6666666666667"),
        ("A-B-C", "0.01", -4096, "A", "-0.0000024414063"),
        ("", "5.00", 0, "", None),
        (None, None, 1, None, None),
    ],
)
def test_silver_derived_columns(spark, sku, revenue, units, code, per_unit):
    row = to_silver(
        create_df(
            spark,
            BRONZE,
            [landing(1, product_sku=sku, revenue=revenue, units_sold=units)],
        )
    ).first()
    assert (row.product_category_code, row.revenue_per_unit) == (
        code,
        per_unit and Decimal(per_unit),
    )


def test_connected_components_with_chain_hub_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((450, n) for n in range(300, 600)), (999, 999)]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(170)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        to_sorted_tuples(
            find_connected_components(
                spark.createDataFrame(edges, "one int, other int")
            )
        )
        == expected
    )


@pytest.mark.parametrize("tile_width", [4, 512])
def test_gram_matrix_matches_numpy(spark, configure, tile_width):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = np.random.default_rng(3)
    matrix = rng.integers(1, 4, (120, 10)) * (rng.random((120, 10)) < 0.3)
    rows, columns = matrix.nonzero()
    entries_df = spark.createDataFrame(
        pa.table({"row": rows, "column": columns, "value": matrix[rows, columns]})
    )
    expected = [
        (*index, value) for index, value in np.ndenumerate(matrix.T @ matrix) if value
    ]
    assert to_sorted_tuples(compute_gram_matrix(entries_df, 10, tile_width)) == expected


def test_fewer_distinct_profiles_than_clusters(spark):
    profiles = [[1.0, 0.0], [1 / 3, 2 / 3], [0.0, 1.0]] * 3
    points_df = spark.createDataFrame(
        list(enumerate(profiles)), "id int, profile array<double>"
    )
    assignments = cluster_profiles(points_df, "id", 5).collect()
    assert (
        len({row.cluster for row in assignments})
        == len({(row.id % 3, row.cluster) for row in assignments})
        == 3
    )
    assert max(row.distance for row in assignments) < 1e-12


def test_no_cluster_is_empty_when_nearly_all_profiles_are_equal(spark):
    profiles = [[0.5, 0.5]] * 200 + [
        [share, 1 - share] for share in (0.0, 0.4, 0.49, 0.499, 0.4999)
    ]
    points_df = spark.createDataFrame(
        list(enumerate(profiles)), "id int, profile array<double>"
    )
    assert (
        cluster_profiles(points_df, "id", 5).select("cluster").distinct().count() == 5
    )
