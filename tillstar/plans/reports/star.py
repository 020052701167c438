"""Reports that query the gold-layer star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, try_divide, zeroifnull

from tillstar.functions.aggregates import money_total, whole_total
from tillstar.operators.ordering import with_rank
from tillstar.operators.star import Dimensions, with_dimension_columns
from tillstar.schema import FACT, MONEY_TOTAL, PRODUCT, STORE, TRANSACTION, VENDOR
from tillstar.sources.inputs import Inputs, read_dimensions, read_input


def aggregate_by_store_and_category_code(
    fact: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Aggregate revenue and units by store and product category code. Orphaned fact rows are grouped under null."""
    return (
        with_dimension_columns(
            fact, {dimension: dimensions[dimension] for dimension in (STORE, PRODUCT)}
        )
        .groupBy("store_id", "product_category_code")
        .agg(
            count("*").alias("fact_rows"),
            count_distinct(TRANSACTION.key).alias("transaction_count"),
            money_total().alias("total_revenue"),
            whole_total().alias("total_units"),
        )
        .withColumn(
            "revenue_per_unit",
            try_divide(col("total_revenue").cast("double"), "total_units"),
        )
    )


def build_vendor_scorecard(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute each vendor's totals, distinct product and store counts, and revenue rank."""
    totals = fact.groupBy(VENDOR.key).agg(
        count("*").alias("fact_rows"),
        money_total().alias("total_revenue"),
        whole_total().alias("total_units"),
        count_distinct(PRODUCT.key).alias("product_count"),
    )
    store_counts = (
        with_dimension_columns(fact, {STORE: dimensions[STORE]})
        .groupBy(VENDOR.key)
        .agg(count_distinct("store_id").alias("store_count"))
    )
    metric_cols = [
        "fact_rows",
        "total_revenue",
        "total_units",
        "product_count",
        "store_count",
    ]
    vendors = (
        dimensions[VENDOR]
        .join(totals, VENDOR.key, "left")
        .join(store_counts, VENDOR.key, "left")
        .select("vendor_id", *(zeroifnull(name).alias(name) for name in metric_cols))
        .withColumn("total_revenue", col("total_revenue").cast(MONEY_TOTAL))
    )
    return with_rank(vendors, "total_revenue", "revenue_rank")


def star_revenue_by_store_and_code(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Query the star schema for revenue and units per store and product category code.

    Includes duplicates, so totals reconcile with the fact table. Surrogate keys of the same store are grouped together.
    """
    return aggregate_by_store_and_category_code(
        read_input(spark, inputs, FACT), read_dimensions(spark, inputs, STORE, PRODUCT)
    )


def star_vendor_scorecard(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank all vendors in the star schema by revenue, with their distinct product and store counts.

    Returns one row per member of the vendor dimension, with zeros for vendors without sales. Ties share a rank.
    """
    return build_vendor_scorecard(
        read_input(spark, inputs, FACT), read_dimensions(spark, inputs, STORE, VENDOR)
    )
