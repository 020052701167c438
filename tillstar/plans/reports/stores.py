"""Store performance reports: yearly rankings, daily trends and peer comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    lead,
    lit,
    unix_date,
    when,
)

from tillstar.functions.aggregates import money_total, whole_total
from tillstar.functions.dates import sale_date
from tillstar.operators.joins import broadcast_if_small, lookup_join
from tillstar.operators.ordering import top_n_per_group, number_rows, with_rank
from tillstar.operators.overlap import compute_gram_matrix
from tillstar.plans.versioned import read_current_sales
from tillstar.schema import BIGINT, MONEY_TOTAL, SOURCE
from tillstar.scratch import checkpoint_rows
from tillstar.sources.inputs import Inputs, read_input

MIN_GAP_DAYS = 7
NUM_PEERS = 5


def build_units_report(sales: DataFrame) -> DataFrame:
    """Sum units per year and store name, numbering rows by year and then by descending units."""
    totals = sales.groupBy("sale_year", "store_name").agg(
        F.sum("units_sold").alias("total_units_sold")
    )
    return number_rows(
        totals, ["sale_year", desc("total_units_sold"), "store_name"], "report_position"
    )


def rank_stores_by_year(sales: DataFrame) -> DataFrame:
    """Rank stores by units within each year, adding prior-year units, prior-year rank and year-over-year growth."""
    group_cols = ["sale_year", "store_id"]
    totals = (
        sales.dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(whole_total().alias("total_units"))
    )
    year = col("sale_year").cast(BIGINT)
    prior_year_window = (
        Window.partitionBy("store_id").orderBy(year).rangeBetween(-1, -1)
    )
    prior_units = col("prior_units")
    return (
        with_rank(totals, "total_units", "units_rank", within=["sale_year"])
        .withColumn("prior_units", F.max("total_units").over(prior_year_window))
        .withColumn("prior_rank", F.max("units_rank").over(prior_year_window))
        .withColumn(
            "units_growth",
            when(prior_units > 0, (col("total_units") - prior_units) / prior_units),
        )
    )


def compute_daily_trend(sales: DataFrame) -> DataFrame:
    """Compute daily revenue and rolling totals per store. Windows run over daily aggregates, not individual sales."""
    by_day = Window.partitionBy("store_id").orderBy(unix_date("sale_date"))
    windows = {
        "revenue_7d": by_day.rangeBetween(-6, 0),
        "revenue_28d": by_day.rangeBetween(-27, 0),
        "revenue_ytd": Window.partitionBy("store_id", F.year("sale_date")).orderBy(
            "sale_date"
        ),
        "revenue_year_ago": by_day.rangeBetween(-364, -364),
    }
    daily = _aggregate_by_store_day(sales, money_total().alias("day_revenue"))
    return daily.withColumns(
        {
            name: F.sum("day_revenue").over(w).cast(MONEY_TOTAL)
            for name, w in windows.items()
        }
    )


def find_sales_gaps(sales: DataFrame, min_days: int = MIN_GAP_DAYS) -> DataFrame:
    """Find gaps of at least `min_days` days between a store's consecutive sale dates."""
    next_sale_date = lead("sale_date").over(
        Window.partitionBy("store_id").orderBy("sale_date")
    )
    return (
        _aggregate_by_store_day(sales, count("*").alias("sales"))
        .withColumn("next_sale", next_sale_date)
        .select(
            "store_id",
            date_add("sale_date", 1).alias("silent_from"),
            date_sub("next_sale", 1).alias("silent_to"),
            (datediff("next_sale", "sale_date") - 1).alias("silent_days"),
        )
        .filter(col("silent_days") >= min_days)
    )


def find_similar_stores(sales: DataFrame, n: int = NUM_PEERS) -> DataFrame:
    """Find each store's `n` nearest peers by the exact Jaccard similarity of the products they sold."""
    store_skus = sales.filter(col("units_sold") > 0).select("store_id", "product_sku")
    store_index = broadcast_if_small(
        number_rows(
            store_skus.select("store_id").distinct(), ["store_id"], "column", after=-1
        )
    )
    entries = (
        lookup_join(store_skus, store_index, "store_id")
        .select(col("product_sku").alias("row"), "column")
        .distinct()
    )
    overlaps = checkpoint_rows(
        compute_gram_matrix(entries.withColumn("value", lit(1.0)), store_index.count())
    )

    # The diagonal of the Gram matrix holds each store's distinct product count.
    diagonal = overlaps.filter(col("column") == col("other")).join(
        store_index, "column"
    )
    store_sizes = diagonal.select(
        "column", "store_id", col("overlap").alias("own_products")
    )
    peer_sizes = store_sizes.toDF("other", "peer_store_id", "peer_products")
    pairs = lookup_join(
        lookup_join(
            overlaps.filter(col("column") != col("other")), store_sizes, "column"
        ),
        peer_sizes,
        "other",
    )
    overlap = col("overlap")
    scored = pairs.withColumn(
        "similarity", overlap / (col("own_products") + col("peer_products") - overlap)
    )
    top_peers = top_n_per_group(
        scored, ["store_id"], [desc("similarity"), "peer_store_id"], n, "list_position"
    )
    return top_peers.select(
        "store_id",
        "list_position",
        "peer_store_id",
        overlap.cast(BIGINT).alias("shared_products"),
        "similarity",
    )


def _aggregate_by_store_day(sales: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate by store and day, dropping invalid dates. Dates are built after grouping to avoid doing so per sale."""
    date_cols = ["sale_year", "sale_month", "sale_day"]
    daily = sales.groupBy("store_id", *date_cols).agg(agg_expr)
    return daily.select(
        "store_id", sale_date().alias("sale_date"), daily.columns[-1]
    ).dropna(subset=["sale_date"])


def units_by_store_year(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report units sold per store and year, highest first, to compare store performance.

    Returns one row per year and store name, numbered in `report_position`. Stores that share a name are aggregated
    together, and a renamed store appears under each of its names.
    """
    return build_units_report(read_current_sales(spark, inputs))


def store_year_ranking(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank stores by units within each year to show which are improving or declining.

    Returns one row per year and store ID, with the prior year's units and rank and the year-over-year growth. Ties
    share a rank.
    """
    return rank_stores_by_year(read_current_sales(spark, inputs))


def store_daily_trend(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report each store's daily revenue with rolling 7-day, rolling 28-day, year-to-date and prior-year revenue.

    Returns one row per store and valid date with sales. `revenue_year_ago` is the revenue on the same weekday 364 days
    earlier, or null if the store had no sales that day.
    """
    return compute_daily_trend(read_input(spark, inputs, SOURCE))


def store_silent_periods(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find gaps of a week or more without sales, which suggest a store closure or a broken feed.

    Returns each gap's start and end dates. Periods before a store's first sale or after its last are excluded.
    """
    return find_sales_gaps(read_input(spark, inputs, SOURCE))


def store_assortment_peers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find each store's five most similar stores by product assortment, as a peer group for benchmarking.

    Returns only peers with at least one product in common. `similarity` is the Jaccard index: the number of products
    sold by both stores divided by the number sold by either.
    """
    return find_similar_stores(read_input(spark, inputs, SOURCE))
