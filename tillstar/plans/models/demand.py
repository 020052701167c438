"""Demand models: discount response, unit forecasts and product recommendations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    desc,
    explode,
    inline,
    lit,
    max_by,
    percentile,
    regr_r2,
    regr_slope,
    sequence,
    struct,
    try_divide,
    when,
)

from tillstar.frames import union_by_name
from tillstar.functions.aggregates import whole_total
from tillstar.functions.dates import month_number, sale_month_number
from tillstar.operators.joins import broadcast_if_small, lookup_join
from tillstar.operators.ordering import (
    top_n_per_group,
    running_count,
    with_running_aggregates,
)
from tillstar.schema import SOURCE
from tillstar.scratch import checkpoint_rows
from tillstar.sources.inputs import Inputs, read_input

FORECAST_START_MONTH = (2024, 10)
FORECAST_MONTHS = 3
BASELINE_MONTHS = 3
NUM_RECOMMENDATIONS = 10

# Exponential decay factor: the weight of a month's sales relative to the following month.
MONTHLY_DECAY = 0.8
# Use integer weights so that sums, and therefore ties, do not depend on row order.
_FULL_WEIGHT = 10_000


def fit_discount_response(sales: DataFrame) -> DataFrame:
    """Fit an OLS regression of units on discount per category and channel. The fit is null if discount is constant."""
    units = col("units_sold").cast("double")
    discount = col("discount_applied").cast("double")
    discounts_vary = F.min(discount) < F.max(discount)
    units_vary = F.min(units) < F.max(units)
    slope = when(
        discounts_vary, when(units_vary, regr_slope(units, discount)).otherwise(0.0)
    )
    return (
        sales.filter(col("units_sold") > 0)
        .groupBy("category", "sales_channel")
        .agg(
            F.count("*").alias("sale_count"),
            (avg(units) - slope * avg(discount)).alias("base_units"),
            slope.alias("discount_slope"),
            when(discounts_vary & units_vary, regr_r2(units, discount)).alias(
                "r_squared"
            ),
        )
    )


def forecast_units(
    sales: DataFrame, first_month: tuple[int, int] = FORECAST_START_MONTH
) -> DataFrame:
    """Forecast three months of units per store from prior sales, alongside a baseline and the actuals.

    A single store has too few sales to estimate seasonality, so the forecast is top-down: the chain total is forecast
    and then allocated by each store's recent share.
    """
    monthly_units = checkpoint_rows(
        sales.filter(col("units_sold") > 0)
        .groupBy(
            "store_id",
            (sale_month_number() - month_number(*first_month)).alias("ahead"),
        )
        .agg(F.sum("units_sold").alias("units"))
    )
    month_offset = col("ahead")
    units = col("units")
    chain_units = dict(
        monthly_units.filter(month_offset < 0).groupBy("ahead").sum("units").collect()
    )
    latest_month = max(chain_units, default=0)
    chain_level = sum(
        total * MONTHLY_DECAY ** (latest_month - month)
        for month, total in sorted(chain_units.items())
    )
    store_level = F.sum(
        when(
            month_offset < 0, units * F.pow(MONTHLY_DECAY, latest_month - month_offset)
        ).cast("decimal(28,9)")
    )
    store_share = try_divide(store_level.cast("double"), lit(chain_level))
    baseline = (
        whole_total(when(month_offset.between(-BASELINE_MONTHS, -1), units))
        / BASELINE_MONTHS
    )

    def build_month_forecast(step: int) -> Column:
        return struct(
            lit((first_month[1] - 1 + step) % 12 + 1).alias("sale_month"),
            whole_total(when(month_offset == step, units)).alias("actual_units"),
            baseline.alias("baseline_units"),
            (store_share * _forecast_chain_units(chain_units, step)).alias(
                "forecast_units"
            ),
        )

    return (
        monthly_units.groupBy("store_id")
        .agg(
            F.min(month_offset).alias("opened"),
            array(*map(build_month_forecast, range(FORECAST_MONTHS))).alias(
                "forecasts"
            ),
        )
        .filter(col("opened") < 0)
        .select("store_id", inline("forecasts"))
    )


def _forecast_chain_units(chain_units: Mapping[int, int], step: int) -> float:
    """Forecast chain units for month `step` as the baseline months' total times a seasonal ratio.

    The ratio is estimated from prior years that have data for the target month and every baseline month.
    """
    baseline_months = range(-BASELINE_MONTHS, 0)
    seasonal_lags = range(12, -min(chain_units, default=0), 12)
    complete_lags = [
        lag
        for lag in seasonal_lags
        if all(month - lag in chain_units for month in (*baseline_months, step))
    ]
    seasonal_ratio = 1 / BASELINE_MONTHS
    if complete_lags:
        prior_baseline_units = sum(
            chain_units[month - lag]
            for lag in complete_lags
            for month in baseline_months
        )
        seasonal_ratio = (
            sum(chain_units[step - lag] for lag in complete_lags) / prior_baseline_units
        )
    return seasonal_ratio * sum(chain_units.get(month, 0) for month in baseline_months)


def recommend_products(sales: DataFrame, count: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return the top `count` products that each store has never sold, ranked by expected monthly sales.

    Expected sales are the product's recent chain-wide sales times the store's share of the product's category. All
    stores therefore rank products identically within a category, and a store's best candidates are the first gaps in
    the ranks it has sold. This gives the exact top N without a cross join of stores and products.
    """
    weighted_sales = checkpoint_rows(_weight_sales_by_recency(sales))
    product_demand = (
        weighted_sales.groupBy("product_sku", "category")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("product_sku")
        .agg(
            max_by("category", struct("weight", "category")).alias("category"),
            F.sum("weight").alias("demand"),
        )
        .filter(col("demand") > 0)
    )
    demand_order = [desc("demand"), "product_sku"]
    ranked_products = broadcast_if_small(
        checkpoint_rows(
            with_running_aggregates(
                product_demand, demand_order, ["category"], rank=running_count()
            )
        )
    )

    group_keys = ["store_id", "category"]
    store_demand = checkpoint_rows(
        weighted_sales.groupBy(*group_keys)
        .agg(F.sum("weight").alias("own"))
        .filter(col("own") > 0)
    )
    category_shares = lookup_join(
        store_demand,
        store_demand.groupBy("category").agg(F.sum("own").alias("chain")),
        "category",
    )
    sold_ranks = checkpoint_rows(
        lookup_join(
            weighted_sales.drop("category"), ranked_products, "product_sku", "inner"
        ).select(*group_keys, "rank")
    )
    candidates = _find_available_ranks(
        store_demand.select(*group_keys), sold_ranks, count
    )

    monthly_demand = col("demand") * (1 - MONTHLY_DECAY) / _FULL_WEIGHT
    scored = lookup_join(
        candidates.join(category_shares, group_keys),
        ranked_products,
        ["category", "rank"],
        "inner",
    ).withColumn("expected_monthly_sales", col("own") / col("chain") * monthly_demand)
    score_order = [desc("expected_monthly_sales"), "product_sku"]
    recommendations = top_n_per_group(
        scored, ["store_id"], score_order, count, "list_position"
    )
    return recommendations.select(
        "store_id", "list_position", "product_sku", "category", "expected_monthly_sales"
    )


def _weight_sales_by_recency(sales: DataFrame) -> DataFrame:
    """Compute recency-weighted sale counts per store, product and category. Product returns get zero weight."""
    # Use the 99th percentile as the reference month, because a few mistyped years lie far in the future.
    reference_month = sales.agg(ceil(percentile(sale_month_number(), 0.99))).first()[0]
    weight = ceil(
        _FULL_WEIGHT
        * F.pow(MONTHLY_DECAY, F.abs(sale_month_number() - lit(reference_month)))
    )
    return sales.groupBy("store_id", "product_sku", "category").agg(
        whole_total(when(col("units_sold") > 0, weight)).alias("weight")
    )


def _find_available_ranks(
    groups: DataFrame, used_ranks: DataFrame, count: int
) -> DataFrame:
    """Return each group's lowest `count` 1-based ranks that are not in `used_ranks`. May include higher unused ranks."""
    join_keys = [*groups.columns, "rank"]
    candidate_starts = union_by_name(
        [
            groups.withColumn("rank", lit(1)),
            used_ranks.withColumn("rank", col("rank") + 1),
        ]
    )
    gap_starts = top_n_per_group(
        candidate_starts.join(used_ranks, join_keys, "left_anti").distinct(),
        groups.columns,
        ["rank"],
        count,
        "gap",
    )
    candidate_rank = explode(sequence("rank", col("rank") + count - col("gap")))
    return (
        gap_starts.select(*groups.columns, candidate_rank.alias("rank"))
        .distinct()
        .join(used_ranks, join_keys, "left_anti")
    )


def discount_response_model(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit a linear model of units per sale against discount for each category and channel.

    Returns the intercept (`base_units`), slope (`discount_slope`) and share of variance explained (`r_squared`).
    Sales without positive units are excluded.
    """
    return fit_discount_response(read_input(spark, inputs, SOURCE))


def store_units_forecast(
    spark: SparkSession,
    inputs: Inputs,
    first_month: tuple[int, int] = FORECAST_START_MONTH,
) -> DataFrame:
    """Forecast each store's monthly units for a quarter from prior sales, and compare with the actuals.

    Returns three rows per store that opened before `first_month`. The baseline is the store's mean over the preceding
    three months.
    """
    return forecast_units(read_input(spark, inputs, SOURCE), first_month)


def store_product_recommendations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Recommend ten products that each store has never sold but is likely to sell well.

    Returns each recommendation with its rank, category and expected monthly sales.
    """
    return recommend_products(read_input(spark, inputs, SOURCE))
