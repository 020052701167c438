"""Sales lookups by date, store, category or channel, using partition pruning and data skipping instead of indexes."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, struct, when

from tillstar.functions.rules import ONLINE
from tillstar.schema import SALE_COLUMNS, SOURCE
from tillstar.scratch import new_run_folder
from tillstar.sources.inputs import Inputs, read_input

Day = tuple[int, int, int]


def write_clustered(sales: DataFrame, path: str) -> DataFrame:
    """Write sales to a new path, partitioned by year and month and sorted by store and category, and read them back.

    The sort key ends with the transaction ID, so that a skewed month or store is split into evenly sized files.
    """
    sort_keys = [
        "sale_year",
        "sale_month",
        "store_id",
        "category",
        "sale_day",
        "transaction_id",
    ]
    sales.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    ).write.partitionBy(*sort_keys[:2]).parquet(path)
    return (
        sales.sparkSession.read.schema(sales.schema)
        .parquet(path)
        .select(*sales.columns)
    )


def filter_by_date_range(sales: DataFrame, first: Day, last: Day) -> DataFrame:
    """Return sales from `first` to `last` inclusive, comparing (year, month, day) as integer tuples."""

    def in_range(*columns: str) -> Column:
        def to_struct(day: Day) -> Column:
            return struct(
                *(lit(value).alias(name) for name, value in zip(columns, day))
            )

        return struct(*columns).between(to_struct(first), to_struct(last))

    # The first predicate is implied by the second, but is required for partition pruning.
    return sales.filter(
        in_range("sale_year", "sale_month")
        & in_range("sale_year", "sale_month", "sale_day")
    )


def filter_by_stores(sales: DataFrame, store_ids: Collection[str] | str) -> DataFrame:
    """Return sales for the given stores. On `write_clustered` output, Parquet statistics enable data skipping."""
    return sales.filter(
        col("store_id").isin(
            [store_ids] if isinstance(store_ids, str) else list(store_ids)
        )
    )


def lookup_by_category_and_channel(
    sales: DataFrame, category: str, channel: str
) -> DataFrame:
    """Return sales matching the category, the channel, and both in a single scan, labelled by `lookup_name`."""
    in_category = col("category") == category
    in_channel = col("sales_channel") == channel
    lookup_names = (
        when(in_category & in_channel, lit(["category", "channel", "both"]))
        .when(in_category, lit(["category"]))
        .otherwise(lit(["channel"]))
    )
    return sales.filter(in_category | in_channel).select(
        explode(lookup_names).alias("lookup_name"), *SALE_COLUMNS
    )


def date_layout_lookup(
    spark: SparkSession,
    inputs: Inputs,
    work_dir: str | None = None,
    first: Day = (2023, 11, 24),
    last: Day = (2023, 12, 3),
) -> DataFrame:
    """Write sales partitioned by month and clustered by store and category, then query a date range with pruning.

    Returns sales from `first` to `last` inclusive. Dates are compared as integer tuples, so invalid stored dates such
    as 31 November still match.
    """
    path = new_run_folder(spark, work_dir, "sales_by_month")
    return filter_by_date_range(
        write_clustered(read_input(spark, inputs, SOURCE), path), first, last
    )


def store_sales_lookup(
    spark: SparkSession,
    inputs: Inputs,
    store_ids: Collection[str] | str = ("ST10001", "ST10042"),
) -> DataFrame:
    """Return all sales for the given stores."""
    return filter_by_stores(read_input(spark, inputs, SOURCE), store_ids)


def category_channel_lookup(
    spark: SparkSession,
    inputs: Inputs,
    category: str = "Imaging",
    channel: str = ONLINE,
) -> DataFrame:
    """Return sales matching the category, the channel, and both."""
    return lookup_by_category_and_channel(
        read_input(spark, inputs, SOURCE), category, channel
    )
