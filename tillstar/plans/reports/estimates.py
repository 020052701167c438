"""Approximate reports that use sketches and sampling to trade a little accuracy for much lower cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    call_function,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstar.operators.joins import broadcast_if_small, lookup_join
from tillstar.operators.ordering import (
    top_n_per_group,
    running_count,
    with_running_aggregates,
)
from tillstar.plans.versioned import read_current_sales
from tillstar.schema import SOURCE, Table
from tillstar.scratch import checkpoint_rows
from tillstar.sources.inputs import Inputs, read_input
from tillstar.sources.warehouse import open_warehouse

ASSORTMENT_SKETCHES = Table("assortment_sketches")

# 2**14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14

PERCENTILES = [5, 25, 50, 75, 95, 99]
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

NUM_BEST_SELLERS = 20
# The count error is at most 7 / MAX_TRACKED_PRODUCTS of the total number of sales.
MAX_TRACKED_PRODUCTS = 20_000

SAMPLE_ONE_IN = 50
SAMPLE_SEED = 42
_HASH_BUCKET_BITS = 8


def build_assortment_sketches(sales: DataFrame) -> DataFrame:
    """Return the sale count and a HyperLogLog sketch of the products sold, per store and month."""
    # Hash the SKUs first, because the sketch ignores empty strings.
    product_sketch = hll_sketch_agg(xxhash64("product_sku"), SKETCH_BITS)
    store_months = sales.groupBy("store_id", "sale_year", "sale_month")
    return store_months.agg(count("*").alias("sales"), product_sketch.alias("products"))


def estimate_assortment_sizes(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct product counts per store and year, per store, per year and overall."""
    return sketches.cube("store_id", "sale_year").agg(
        F.sum("sales").alias("sale_count"),
        hll_sketch_estimate(hll_union_agg("products")).alias("approx_products"),
    )


def estimate_price_quantiles(sales: DataFrame) -> DataFrame:
    """Compute approximate quantiles of revenue per unit, by category and year."""
    unit_price = col("revenue").cast("double") / col("units_sold")
    quantiles = percentile_approx(
        unit_price, [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    price_by_percentile = map_from_arrays(lit(PERCENTILES), "quantiles")
    return (
        sales.filter(isnotnull("revenue") & (col("units_sold") > 0))
        .groupBy("category", "sale_year")
        .agg(count("*").alias("sale_count"), quantiles.alias("quantiles"))
        .select(
            "*", explode(price_by_percentile).alias("percent_point", "approx_price")
        )
        .select("category", "sale_year", "percent_point", "sale_count", "approx_price")
    )


def estimate_best_sellers(
    sales: DataFrame,
    top_n: int = NUM_BEST_SELLERS,
    max_tracked: int = MAX_TRACKED_PRODUCTS,
) -> DataFrame:
    """Estimate each year's `top_n` products by sale count in one pass, using a frequent-items sketch.

    If a year has more than `max_tracked` products, fewer than `top_n` may exceed the sketch's error bound. The other
    counts are then within that bound of 1, so the list is padded with arbitrary products: the lowest SKU per hash bucket.
    """
    frequent_items = call_function(
        "approx_top_k", col("product_sku"), lit(top_n), lit(max_tracked)
    )
    buckets = range(2 * top_n)
    fallback_skus = array_compact(
        array(*(F.min(when(col("bucket") == n, col("product_sku"))) for n in buckets))
    )
    yearly_summaries = (
        sales.withColumn("bucket", pmod(F.hash("product_sku"), lit(len(buckets))))
        .groupBy("sale_year")
        .agg(
            count("*").alias("year_sales"),
            frequent_items.alias("frequent"),
            fallback_skus.alias("spares"),
        )
    )
    fallback_items = transform(
        array_except("spares", "frequent.item"),
        lambda sku: struct(sku.alias("item"), lit(1).alias("count")),
    )
    padded_items = inline(F.slice(concat("frequent", fallback_items), 1, top_n)).alias(
        "product_sku", "approx_sales"
    )
    product_counts = yearly_summaries.select("sale_year", "year_sales", padded_items)
    ranked_products = top_n_per_group(
        product_counts,
        ["sale_year"],
        [desc("approx_sales"), "product_sku"],
        top_n,
        "list_position",
    )
    return ranked_products.select(
        "sale_year", "list_position", "product_sku", "approx_sales", "year_sales"
    )


def draw_stratified_sample(
    sales: DataFrame, one_in_n: int = SAMPLE_ONE_IN, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample exactly ceil(size / `one_in_n`) sales per store and year, selecting those with the lowest seeded hash.

    Rows are first counted per coarse hash bucket, so that only the buckets containing the sample need to be sorted.
    """
    stratum_keys = ["store_id", "sale_year"]
    row_hash = xxhash64(lit(seed), "transaction_id")
    hashed_sales = sales.select(
        *stratum_keys,
        "transaction_id",
        "revenue",
        row_hash.alias("ticket"),
        shiftright(row_hash, 64 - _HASH_BUCKET_BITS).alias("lot"),
    )
    stratum_window = Window.partitionBy(*stratum_keys)
    bucket_cutoffs = checkpoint_rows(
        hashed_sales.groupBy(*stratum_keys, "lot")
        .count()
        .withColumns(
            {
                "stratum_size": F.sum("count").over(stratum_window),
                "so_far": F.sum("count").over(stratum_window.orderBy("lot")),
            }
        )
        .withColumn("draws", expr(f"(stratum_size + {one_in_n - 1}) div {one_in_n}"))
        .filter(col("so_far") >= col("draws"))
        .groupBy(*stratum_keys, "stratum_size", "draws")
        .agg(F.min("lot").alias("last_lot"))
    )
    candidates = checkpoint_rows(
        lookup_join(
            hashed_sales, broadcast_if_small(bucket_cutoffs), stratum_keys, "inner"
        ).filter("lot <= last_lot")
    )
    return (
        with_running_aggregates(
            candidates,
            ["ticket", "transaction_id"],
            stratum_keys,
            draw_no=running_count(),
        )
        .filter(col("draw_no") <= col("draws"))
        .withColumn("sample_weight", col("stratum_size") / col("draws"))
        .select(
            *stratum_keys,
            "draw_no",
            "transaction_id",
            "revenue",
            "stratum_size",
            "sample_weight",
        )
    )


def approx_distinct_assortment(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Save a HyperLogLog sketch per store and month, and use the sketches to estimate distinct products sold.

    Returns one row per store and year, per store (null year), per year (null store) and overall, with the exact number
    of sales. The estimates have a standard error of 0.8%.
    """
    sketches = build_assortment_sketches(read_input(spark, inputs, SOURCE))
    return estimate_assortment_sizes(
        open_warehouse(spark, work_dir).save(ASSORTMENT_SKETCHES, sketches)
    )


def approx_unit_price_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the distribution of revenue per unit for each category and year.

    Returns six percentiles per group, from the 5th to the 99th, over sales with non-null revenue and positive units.
    """
    return estimate_price_quantiles(read_current_sales(spark, inputs))


def approx_best_sellers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find each year's top twenty products by sale count, using sketches that do not grow with the catalogue.

    Returns each product with its estimated sale count. The error is less than 1/2,500 of the year's total sale count.
    """
    return estimate_best_sellers(read_input(spark, inputs, SOURCE))


def stratified_audit_sample(
    spark: SparkSession, inputs: Inputs, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Draw a deterministic 2% sample of sales, stratified by store and year, for manual audit.

    Returns one row per sampled sale. `sample_weight` is the number of sales it represents. The same data and `seed`
    give the same sample regardless of input partitioning.
    """
    return draw_stratified_sample(read_input(spark, inputs, SOURCE), seed=seed)
