"""Tests that loads stay within their shuffle and write budgets, and that the I/O optimizations preserve all rows."""

import json

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_df,
    landing,
    sale,
    to_sorted_tuples,
    make_txn_id,
    write_data_folder,
)
from tillstar.operators import bundles, joins
from tillstar.operators.merge import find_changes, upsert
from tillstar.operators.versions import get_latest_versions
from tillstar.plans import gold, mart
from tillstar.schema import BRONZE

NUM_SALES = 20_000


def make_varied_fields(number: int) -> dict:
    """Return synthetic dimension values, dates and amounts that vary by sale number."""
    product = number * number // 7 % 499
    store = number * number // 11 % 41
    return {
        "product_sku": f"AB-{product}",
        "product_brand": f"Brand {product % 97}",
        "vendor_id": f"V{product % 151}",
        "vendor_name": f"Vendor {product % 151}",
        "store_id": f"S{store}",
        "store_name": f"Store {store}",
        "revenue": f"{number * number % 99_991 / 100:.2f}",
        "sale_day": 1 + number % 28,
        "sale_month": 1 + number * 12 // (NUM_SALES + 1),
    }


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory) -> str:
    """Write bronze sales with every twentieth one corrected, one new source sale, and an empty star schema."""
    bronze_rows = [
        landing(number, **make_varied_fields(number)) for number in range(NUM_SALES)
    ]
    bronze_rows += [
        landing(number, 2, **make_varied_fields(number), units_sold=2)
        for number in range(0, NUM_SALES, 20)
    ]
    tables = {
        "bronze_sales": bronze_rows,
        "source_sales": [sale(NUM_SALES)],
        "load_watermark": [(make_txn_id(NUM_SALES - 1),)],
    }
    return write_data_folder(tmp_path_factory.mktemp("history"), tables)


@pytest.fixture
def bytes_moved(spark, tmp_path):
    """Return a function that runs an action and sums its shuffle, spill and output bytes from the event log."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_dir = jvm.java.net.URI(tmp_path.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_dir, log_conf
    )

    def measure_bytes(action) -> int:
        listener.start()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        with (tmp_path / "events").open() as events:
            task_metrics = [
                json.loads(line)["Task Metrics"]
                for line in events
                if '"Task Metrics"' in line
            ]
        shuffle_bytes = sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in task_metrics
        )
        return shuffle_bytes + sum(
            task["Disk Bytes Spilled"] + task["Output Metrics"]["Bytes Written"]
            for task in task_metrics
        )

    return measure_bytes


def test_wide_star_maintenance_stays_within_io_budget(spark, history_dir, bytes_moved):
    assert (
        0
        < bytes_moved(lambda: mart.wide_star_upkeep(spark, history_dir).toArrow())
        / NUM_SALES
        < 400
    )


def test_gold_rebuild_stays_within_io_budget(spark, history_dir, bytes_moved):
    assert (
        0
        < bytes_moved(
            lambda: gold.gold_rebuild_from_silver(spark, history_dir).toArrow()
        )
        / NUM_SALES
        < 170
    )


def test_rebalance_preserves_rows_and_types(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(bundles, "_HELD_BYTES", 1000)
    # The text is deliberately not valid UTF-8.
    input_df = spark.range(0, 100, 1, 3).selectExpr(
        "nullif(id % 3, 0) AS one",
        "int(id % 2) AS other",
        "nullif(cast(id % 10 / 7 AS decimal(21, 13)), 0) AS amount",
        "if(id % 5 = 0, NULL, cast(X'41FF' AS string)) AS text",
        "timestamp_ntz'0001-01-01 00:00:00.000001' AS moment",
        "timestamp'2024-03-31 01:30:00' AS instant",
    )
    rebalanced_df = bundles.rebalance(input_df, ["one", "other"])
    assert_same_rows(
        *(df.withColumn("text", F.hex("text")) for df in (rebalanced_df, input_df))
    )
    assert bundles.rebalance(input_df.filter("amount > 5"), ["one"]).isEmpty()


@pytest.mark.parametrize("words", [1, 2**20])
def test_saturated_bloom_filter_does_not_change_results(
    spark, like_a_cluster, monkeypatch, words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    rows = [landing(number) for number in [*range(200), 1, 1, None, None]]
    bronze_df = create_df(
        spark,
        BRONZE,
        rows + [landing(number, 2, revenue=5) for number in range(0, 200, 9)],
    )
    assert_same_rows(
        get_latest_versions(bronze_df, by_transaction=False),
        get_latest_versions(bronze_df),
    )

    target_df = spark.range(200).selectExpr("int(nullif(id, 0)) AS key", "0L AS value")
    merged_df = upsert(
        target_df, spark.range(170, 210).selectExpr("id AS key", "1L AS value"), ["key"]
    )
    assert to_sorted_tuples(merged_df) == [
        (key or None, int(key >= 170)) for key in range(210)
    ]


def test_bloom_filter_splits_candidates_from_unmatched_rows(spark):
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        spark.range(1000), spark.range(0, 1000, 100)
    )
    assert (to_sorted_tuples(candidates_df), unmatched_df.count()) == (
        [(key,) for key in range(0, 1000, 100)],
        990,
    )


def test_find_changes_detects_any_differing_duplicate_and_is_null_safe(spark):
    schema = "key int, amount int, channel string"
    incoming_rows = [(1, None, None), (2, 5, "a"), (3, 5, "a"), (4, 5, None)]
    target_rows = [
        *incoming_rows,
        (1, None, None),
        (2, 5, None),
        (3, 5, "b"),
        (4, 5, ""),
    ]
    changes_df = find_changes(
        spark.createDataFrame(target_rows, schema),
        spark.createDataFrame(incoming_rows, schema),
        ["key"],
    )
    assert to_sorted_tuples(changes_df) == [
        (2, 5, "a", 2),
        (3, 5, "a", 2),
        (4, 5, None, 2),
    ]
