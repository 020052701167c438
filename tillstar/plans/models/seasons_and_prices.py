"""Two-way fixed effects models that separate month effects from store or product effects in sparse panel data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log

from tillstar.operators.joins import lookup_join
from tillstar.operators.period_effects import (
    ConvergenceError,
    MonthLinks,
    create_monthly_df,
)
from tillstar.schema import SOURCE
from tillstar.scratch import checkpoint_rows
from tillstar.sources.inputs import Inputs, read_input

MONTH_COLUMNS = ["sale_year", "sale_month"]
BASE_MONTH = (2023, 1)

_MAX_NEWTON_STEPS = 500
# Newton's method converges quadratically, so the remaining error is about the square of the last step size.
_CONVERGENCE_TOLERANCE = 1e-5


def expected_units(sales: DataFrame) -> DataFrame:
    """Compare each store's monthly units with store factor times month factor, fitted to match both marginal totals.

    The result is the same as iterative proportional fitting (IPF). Newton's method on the month factors converges in a
    few passes, even when few stores connect the months and IPF would need thousands.
    """
    positive_sales = sales.filter(col("units_sold") > 0)
    store_months = checkpoint_rows(
        positive_sales.groupBy(col("store_id").alias("row"), *MONTH_COLUMNS).agg(
            F.sum("units_sold").alias("actual_units")
        )
    )
    months = _collect_months(store_months, F.sum("actual_units").alias("units"))
    indexed = lookup_join(
        store_months,
        sales.sparkSession.createDataFrame(months.drop_columns("units")),
        MONTH_COLUMNS,
    )
    store_window = Window.partitionBy("row")

    def allocate_units(log_factors: np.ndarray) -> DataFrame:
        """Allocate each store's total units across its months in proportion to the month factors."""
        share = col("factor") / F.sum("factor").over(store_window)
        factors = create_monthly_df(sales.sparkSession, "factor", np.exp(log_factors))
        return lookup_join(indexed, factors, "column").withColumn(
            "weight", F.sum("actual_units").over(store_window) * share
        )

    monthly_units = months["units"].to_numpy().astype(float)
    log_factors = np.log(monthly_units)
    for _ in range(_MAX_NEWTON_STEPS):
        month_links = MonthLinks(allocate_units(log_factors), len(monthly_units))
        step = month_links.solve(monthly_units - month_links.month_weights)
        step_size = step.max(initial=0) - step.min(initial=0)
        # This damped step always improves the fit, so no line search is needed.
        log_factors = log_factors + step * (
            np.log1p(step_size) / step_size if step_size else 0
        )
        if step_size < _CONVERGENCE_TOLERANCE:
            break
    else:
        raise ConvergenceError("the seasonal factors did not settle")

    return allocate_units(log_factors).select(
        col("row").alias("store_id"),
        *MONTH_COLUMNS,
        "actual_units",
        col("weight").alias("expected_units"),
        (col("actual_units") / col("weight")).alias("performance_ratio"),
    )


def price_index(
    sales: DataFrame, base_month: tuple[int, int] = BASE_MONTH
) -> DataFrame:
    """Compute a time-product dummy index from a least-squares fit of log prices on product and month effects.

    The index is 100 in `base_month`, and null for months not transitively connected to it by shared products.
    """
    log_price = log(F.sum("revenue").cast("double") / F.sum("units_sold"))
    residual = col("log_price") - avg("log_price").over(Window.partitionBy("row"))
    product_months = checkpoint_rows(
        sales.filter((col("revenue") > 0) & (col("units_sold") > 0))
        .groupBy(col("product_sku").alias("row"), *MONTH_COLUMNS)
        .agg(log_price.alias("log_price"))
        .select("row", *MONTH_COLUMNS, residual.alias("residual"))
    )
    months = _collect_months(
        product_months,
        count("*").alias("product_count"),
        F.sum("residual").alias("residual"),
    )
    month_keys = list(zip(*(months[name].to_pylist() for name in MONTH_COLUMNS)))

    index_values = pa.nulls(len(months), pa.float64())
    if tuple(base_month) in month_keys:
        base_position = month_keys.index(tuple(base_month))
        indexed = lookup_join(
            product_months,
            sales.sparkSession.createDataFrame(
                months.select([*MONTH_COLUMNS, "column"])
            ),
            MONTH_COLUMNS,
        )
        month_links = MonthLinks(indexed.withColumn("weight", lit(1.0)), len(months))
        month_effects = month_links.solve(months["residual"].to_numpy())
        index_values = pa.array(
            100 * np.exp(month_effects - month_effects[base_position]),
            mask=~month_links.linked_to(base_position),
        )
    index_table = months.select([*MONTH_COLUMNS, "product_count"]).append_column(
        "price_index", index_values
    )
    return sales.sparkSession.createDataFrame(index_table)


def _collect_months(df: DataFrame, *measures: Column) -> pa.Table:
    """Collect monthly aggregates to the driver in calendar order, with each month's position in `column`.

    The record validation rules bound the number of months.
    """
    months = (
        df.groupBy(*MONTH_COLUMNS)
        .agg(*measures)
        .toArrow()
        .sort_by([(name, "ascending") for name in MONTH_COLUMNS])
    )
    return months.append_column("column", pa.array(np.arange(len(months))))


def store_season_adjusted_units(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each store's units in its active months with those expected from its size and chain-wide seasonality.

    Returns one row per store and month with units sold. A `performance_ratio` above 1 means the store sold more than
    expected. Months without sales are treated as missing, not as zero.
    """
    return expected_units(read_input(spark, inputs, SOURCE))


def like_for_like_price_index(
    spark: SparkSession, inputs: Inputs, base_month: tuple[int, int] = BASE_MONTH
) -> DataFrame:
    """Compute a monthly price index that controls for changes in product mix.

    Returns one row per month, with its product count and an index that is 100 in `base_month`.
    """
    return price_index(read_input(spark, inputs, SOURCE), base_month)
