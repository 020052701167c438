"""Test the physical plan properties that jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, spark_partition_id

from tillstar.operators.csv_records import parse_lines
from tillstar.operators.joins import broadcast_if_small, lookup_join
from tillstar.operators.merge import upsert
from tillstar.operators.ordering import running_count, with_running_aggregates
from tillstar.operators.star import fact_rows
from tillstar.operators.versions import get_latest_versions
from tillstar.plans import reports
from tillstar.schema import BRONZE, CSV_LINES, PartitionLayout
from tillstar.sources.inputs import read_dimensions, read_input
from tillstar.sources.layout import write_partitioned


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final adaptive (AQE) physical plan, from the root down to the scans."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def hot_rows(spark, like_a_cluster, configure) -> DataFrame:
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 1, nullif(id, 5)) AS key", "xxhash64(id) AS value"
    )


def test_latest_versions_deduplicates_before_shuffle_and_prunes_columns(
    spark, data_dir
):
    plan = get_final_plan(
        get_latest_versions(read_input(spark, data_dir, BRONZE)).select("units_sold")
    )
    assert "row_number(), 1, Partial" in plan.partition("Exchange")[2]
    assert (
        "ReadSchema: struct<transaction_id:string,units_sold:int,load_id:bigint>"
        in plan
    )


def test_lookup_join_uses_skew_join_between_aggregations_on_join_key(hot_rows):
    joined_df = lookup_join(hot_rows, hot_rows.groupBy("key").count(), "key")
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(F.max(col("value") % col("count")))
    )


def test_upsert_uses_skew_join_for_skewed_target_key(spark, hot_rows):
    assert "skew=true" in get_final_plan(
        upsert(
            hot_rows, spark.range(100).selectExpr("id AS key", "id AS value"), ["key"]
        )
    )


def test_running_aggregates_split_skewed_group_across_tasks(hot_rows):
    running_df = with_running_aggregates(
        hot_rows, ["value"], ["key"], rows=running_count()
    )
    partition_sizes_df = (
        running_df.filter("rows > 0").groupBy(spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < 2 * 60_000 / 32


def test_skewed_partition_is_written_by_multiple_tasks(hot_rows, tmp_path):
    write_partitioned(
        hot_rows, PartitionLayout({"is_hot": "int(key = 1)"}), str(tmp_path / "table")
    )
    assert len(list(tmp_path.glob("table/is_hot=1/*.parquet"))) > 4


def test_star_join_shuffles_sales_by_transaction_id_only_once(
    spark, like_a_cluster, data_dir
):
    fact_df = fact_rows(
        get_latest_versions(read_input(spark, data_dir, BRONZE)),
        read_dimensions(spark, data_dir),
    )
    assert (
        get_final_plan(fact_df).count("Exchange hashpartitioning(transaction_id") == 2
    )


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (10_000, False)])
def test_broadcast_hint_is_added_only_below_size_threshold(
    spark, configure, length, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    lookup_df = spark.range(100).withColumn("text", repeat(lit("x"), length))
    plan = broadcast_if_small(lookup_df)._jdf.queryExecution().analyzed().toString()
    assert ("broadcast" in plan) == is_broadcast


def test_csv_parser_codegen_stays_below_jit_method_size_limit(spark, data_dir, capsys):
    parse_lines(read_input(spark, data_dir, CSV_LINES)).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_store_lookup_uses_predicate_pushdown(spark, data_dir):
    assert "PushedFilters: [In(store_id, [ST10001,ST10042])]" in get_final_plan(
        reports.store_sales_lookup(spark, data_dir)
    )


def test_date_lookup_prunes_month_partitions(spark, data_dir):
    result_df = reports.date_layout_lookup(spark, data_dir)
    result_df.collect()
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 2
