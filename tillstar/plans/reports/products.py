"""Product reports: revenue rankings, ABC classification and price analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    isnotnull,
    try_divide,
    when,
    zeroifnull,
)

from tillstar.functions.aggregates import money_total, whole_total
from tillstar.operators.joins import broadcast_if_small, lookup_join
from tillstar.operators.ordering import (
    top_n_per_group,
    running_count,
    running_sum,
    with_running_aggregates,
)
from tillstar.plans.versioned import read_current_sales
from tillstar.schema import MONEY, MONEY_TOTAL, SOURCE
from tillstar.scratch import checkpoint_rows
from tillstar.sources.inputs import Inputs, read_input

NUM_TOP_PRODUCTS = 5
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95
OUTLIER_FACTOR, OUTLIER_MIN_SALES = 3, 5

_PRICE_BUCKET_WIDTH = 1000


def get_top_products(sales: DataFrame, n: int = NUM_TOP_PRODUCTS) -> DataFrame:
    """Return the top `n` products by revenue for each store and year."""
    group_cols = ["store_id", "sale_year"]
    totals = (
        sales.dropna(subset=[*group_cols, "product_sku"])
        .groupBy(*group_cols, "product_sku")
        .agg(money_total().alias("total_revenue"), whole_total().alias("total_units"))
    )
    top_products = top_n_per_group(
        totals, group_cols, [desc("total_revenue"), "product_sku"], n, "list_position"
    )
    return top_products.select(
        *group_cols, "list_position", "product_sku", "total_revenue", "total_units"
    )


def assign_abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products by descending revenue and assign ABC classes by the cumulative share of higher-ranked products."""
    revenue = col("total_revenue")
    totals = checkpoint_rows(
        sales.groupBy("product_sku").agg(money_total().alias("total_revenue"))
    )
    positive_total = totals.filter(revenue > 0).agg(money_total(revenue)).first()[0]
    ranked = with_running_aggregates(
        totals,
        [revenue.desc(), "product_sku"],
        list_position=running_count(),
        running_revenue=running_sum(revenue),
    )
    scaled_preceding_revenue = (col("running_revenue") - revenue) * 100
    abc_class = (
        when(
            (revenue > 0)
            & (scaled_preceding_revenue < positive_total * CLASS_A_PERCENT),
            "A",
        )
        .when(
            (revenue > 0)
            & (scaled_preceding_revenue < positive_total * CLASS_B_PERCENT),
            "B",
        )
        .otherwise("C")
    )
    return ranked.withColumns(
        {
            "running_revenue": col("running_revenue").cast(MONEY_TOTAL),
            "abc_class": abc_class,
        }
    )


def compute_median_prices(unit_prices: DataFrame) -> DataFrame:
    """Compute the exact median `unit_price` per SKU from a histogram, using the lower median for even counts.

    The first pass finds the price bucket containing the median, and the second finds the price within it. Prices have
    ten digits and each pass resolves five, so neither sorts more than 100,000 rows per SKU, regardless of sales volume.
    """
    bucket = floor(col("unit_price") / _PRICE_BUCKET_WIDTH)
    histogram = (
        unit_prices.groupBy("product_sku", "unit_price")
        .agg(count("*").alias("sales"))
        .withColumn("band", bucket)
    )
    by_sku = Window.partitionBy("product_sku")
    by_bucket = Window.partitionBy("product_sku", "band")
    contains_median = (
        "2 * sales_before < sku_sales AND sku_sales <= 2 * (sales_before + sales)"
    )

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum("sales").over(window) - col("sales")

    median_buckets = (
        histogram.groupBy("product_sku", "band")
        .agg(F.sum("sales").alias("sales"))
        .withColumns(
            {
                "sku_sales": F.sum("sales").over(by_sku),
                "sales_before": count_preceding(by_sku.orderBy("band")),
            }
        )
        .filter(contains_median)
        .drop("sales")
    )
    return (
        histogram.join(median_buckets, ["product_sku", "band"])
        .withColumn(
            "sales_before",
            col("sales_before") + count_preceding(by_bucket.orderBy("unit_price")),
        )
        .filter(contains_median)
        .select("product_sku", col("unit_price").alias("median_price"), "sku_sales")
    )


def find_price_outliers(sales: DataFrame) -> DataFrame:
    """Return sales whose unit price is more than three times the product's median or less than a third of it."""
    price = col("unit_price")
    median = col("median_price")
    unit_price = F.round(try_divide("revenue", "units_sold"), 2).cast(MONEY)
    paid_sales = sales.filter(
        isnotnull("product_sku") & (col("revenue") > 0) & (col("units_sold") > 0)
    )
    unit_prices = checkpoint_rows(
        paid_sales.select(
            "transaction_id", "product_sku", unit_price.alias("unit_price")
        )
    )
    medians = broadcast_if_small(
        checkpoint_rows(
            compute_median_prices(unit_prices).filter(
                col("sku_sales") >= OUTLIER_MIN_SALES
            )
        )
    )
    direction = when(price > median * OUTLIER_FACTOR, "high").when(
        price * OUTLIER_FACTOR < median, "low"
    )
    flagged = lookup_join(unit_prices, medians, "product_sku", "inner").withColumn(
        "direction", direction
    )
    return flagged.dropna(subset=["direction"])


def build_revenue_bridge(
    sales: DataFrame, year_before: int, year_after: int
) -> DataFrame:
    """Decompose each category's revenue change into price, volume, new product and discontinued product effects."""

    def sum_for_year(year: int, col_name: str) -> Column:
        return F.sum(when(col("sale_year") == year, col(col_name)))

    product_totals = (
        sales.filter(
            (col("units_sold") > 0) & col("sale_year").isin(year_before, year_after)
        )
        .groupBy("category", "product_sku")
        .agg(
            sum_for_year(year_before, "revenue").alias("old_revenue"),
            sum_for_year(year_before, "units_sold").alias("old_units"),
            sum_for_year(year_after, "revenue").alias("revenue"),
            sum_for_year(year_after, "units_sold").alias("units"),
        )
    )
    units = col("units")
    old_units = col("old_units")
    price = col("revenue").cast("double") / units
    old_price = col("old_revenue").cast("double") / old_units
    return product_totals.groupBy("category").agg(
        money_total("old_revenue").alias("revenue_before"),
        money_total("revenue").alias("revenue_after"),
        zeroifnull(F.sum((price - old_price) * units)).alias("price_effect"),
        zeroifnull(F.sum((units - old_units) * old_price)).alias("volume_effect"),
        money_total(when(old_units.isNull(), col("revenue"))).alias("new_revenue"),
        money_total(when(units.isNull(), col("old_revenue"))).alias("lost_revenue"),
    )


def top_products_per_store(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the top five products by revenue for each store and year.

    Returns products ranked by descending revenue, with revenue and units net of returns. Ties are broken by SKU, so
    each store and year has at most five rows.
    """
    return get_top_products(read_current_sales(spark, inputs))


def product_abc_classes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Classify products by cumulative revenue share (ABC analysis) to identify the main revenue drivers.

    Returns one row per SKU. A SKU is class A if higher-ranked SKUs account for less than 80% of total positive revenue,
    B if less than 95%, and C otherwise. SKUs without positive revenue are always class C.
    """
    return assign_abc_classes(read_input(spark, inputs, SOURCE))


def unit_price_outliers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flag unit price outliers to catch misplaced decimal points and incorrect unit counts.

    Returns sales priced at more than three times the product's median or less than a third of it. Only products with
    at least five paid sales are checked.
    """
    return find_price_outliers(read_current_sales(spark, inputs))


def price_volume_bridge(
    spark: SparkSession, inputs: Inputs, year_before: int = 2023, year_after: int = 2024
) -> DataFrame:
    """Build a price-volume bridge explaining each category's revenue change between two years.

    Returns one row per category. Price and volume effects cover products sold in both years, and
    `revenue_before + price_effect + volume_effect + new_revenue - lost_revenue = revenue_after`.
    """
    return build_revenue_bridge(
        read_input(spark, inputs, SOURCE), year_before, year_after
    )
