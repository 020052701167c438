"""Dashboard aggregates: a calendar rollup, a category/channel/segment cube and totals by discount bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count,
    count_if,
    grouping_id,
    lit,
    try_divide,
    when,
)

from tillstar.frames import union_by_name
from tillstar.functions.aggregates import money_total, whole_total
from tillstar.functions.rules import IN_STORE, ONLINE
from tillstar.plans.versioned import read_current_sales
from tillstar.schema import SOURCE
from tillstar.sources.inputs import Inputs, read_input

CALENDAR_COLUMNS = ("sale_year", "sale_quarter", "sale_month", "sale_day")
GRAINS = ["day", "month", "quarter", "year", "all"]
CUBE_COLUMNS = ("category", "sales_channel", "customer_segment")
CHANNEL_PREFIXES = {ONLINE: "online", IN_STORE: "in_store"}


def build_calendar_rollup(sales: DataFrame) -> DataFrame:
    """Roll up sales by day, month, quarter, year and overall, with exact distinct store and product counts.

    A rollup with two distinct counts would expand every sale into 15 rows. Instead, sales are pre-aggregated by
    store-day and product-day, then rolled up per store or product before the stores and products are counted.
    """

    def group_by_grain(daily: DataFrame, key_col: str) -> GroupedData:
        grouping_sets = [
            [key_col, *CALENDAR_COLUMNS[:depth]]
            for depth in range(len(CALENDAR_COLUMNS) + 1)
        ]
        return daily.groupingSets(grouping_sets, key_col, *CALENDAR_COLUMNS)

    time_grain = lit(GRAINS)[bit_count(grouping_id())].alias("time_grain")
    sum_exprs = [F.sum(name).alias(name) for name in ("sales", "revenue", "units_sold")]
    store_days = (
        sales.withColumn("sales", lit(1))
        .groupBy("store_id", *CALENDAR_COLUMNS)
        .agg(*sum_exprs)
    )
    product_days = sales.select("product_sku", *CALENDAR_COLUMNS).distinct()
    store_rollup = group_by_grain(store_days, "store_id").agg(time_grain, *sum_exprs)
    product_rollup = group_by_grain(product_days, "product_sku").agg(time_grain)
    return (
        union_by_name([store_rollup, product_rollup])
        .groupBy("time_grain", *CALENDAR_COLUMNS)
        .agg(
            whole_total("sales").alias("sale_count"),
            money_total().alias("total_revenue"),
            whole_total().alias("total_units"),
            count("store_id").alias("store_count"),
            count("product_sku").alias("product_count"),
        )
    )


def build_sales_cube(sales: DataFrame) -> DataFrame:
    """Cube sales by category, channel and segment, pre-aggregating so that only finest-grain totals are expanded."""
    pre_aggregated = sales.groupBy(*CUBE_COLUMNS).agg(
        count("*").alias("sales"),
        F.sum("revenue").alias("revenue"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("discount_applied").alias("discount_sum"),
        count("discount_applied").alias("discounts"),
    )
    cube = pre_aggregated.cube(*CUBE_COLUMNS).agg(
        grouping_id().cast("int").alias("subtotal_code"),
        whole_total("sales").alias("sale_count"),
        money_total().alias("total_revenue"),
        whole_total().alias("total_units"),
        try_divide(F.sum("discount_sum").cast("double"), F.sum("discounts")).alias(
            "mean_discount"
        ),
    )
    return cube.select(
        "subtotal_code",
        *CUBE_COLUMNS,
        "sale_count",
        "total_revenue",
        "total_units",
        "mean_discount",
    )


def summarize_discount_buckets(sales: DataFrame) -> DataFrame:
    """Aggregate by category and discount bucket (0 for none, 1 for up to 10%, and so on), pivoted by channel."""
    agg_exprs = []
    for channel, prefix in CHANNEL_PREFIXES.items():
        in_channel = col("sales_channel") == channel
        agg_exprs += [
            count_if(in_channel).alias(f"{prefix}_sales"),
            whole_total(when(in_channel, col("units_sold"))).alias(f"{prefix}_units"),
            money_total(when(in_channel, col("revenue"))).alias(f"{prefix}_revenue"),
        ]
    bucket = ceil(col("discount_applied") * 10).cast("int")
    return sales.groupBy("category", bucket.alias("discount_band")).agg(*agg_exprs)


def sales_calendar_rollup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate sales by day, month, quarter, year and overall, with active store and product counts at each grain.

    `time_grain` identifies a row's grain, and finer-grained date columns are null. Date parts are used as stored, so
    invalid calendar dates are included.
    """
    return build_calendar_rollup(read_input(spark, inputs, SOURCE))


def category_channel_segment_cube(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate sales for every combination of category, channel and customer segment, with all subtotals.

    `subtotal_code` is the grouping ID, which distinguishes subtotals from null values in the data. Its bits are 4 for
    all categories, 2 for all channels and 1 for all segments.
    """
    return build_sales_cube(read_current_sales(spark, inputs))


def discount_band_channel_table(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare online and in-store sales by category and discount bucket.

    Returns each channel's sale count, units and revenue per bucket. Bucket 0 is no discount, 1 is up to 10%, and so on.
    """
    return summarize_discount_buckets(read_input(spark, inputs, SOURCE))
