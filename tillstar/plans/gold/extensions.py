"""Star schema extensions: a date dimension, additional fact and dimension columns, and store name history."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, equal_null, isnull, lag, lead, max_by

from tillstar.frames import union_by_name
from tillstar.functions.dates import date_key, sale_date
from tillstar.operators.dimensions import extract_members
from tillstar.operators.joins import lookup_join
from tillstar.parallel import run_in_parallel
from tillstar.plans.gold.calendar import DIM_DATE, build_date_dimension, stage_dates
from tillstar.plans.versioned import read_current_sales
from tillstar.schema import (
    DATE_KEY,
    FACT,
    FACT_DETAILS,
    PRODUCT,
    SOURCE,
    TRANSACTION,
    VENDOR,
    Dimension,
    Table,
)
from tillstar.scratch import checkpoint_rows
from tillstar.sources.inputs import Inputs, read_input
from tillstar.sources.warehouse import Warehouse, open_warehouse

STORE_HISTORY = Table("dim_store_history")

OPTIONAL_DIMENSION_ATTRIBUTES = {
    dimension: dimension.optional for dimension in (PRODUCT, VENDOR)
}


def build_store_name_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of store names, with contiguous validity periods and the units sold in each.

    Each day uses the name on its last sale. Windows run over daily aggregates per store, never over individual sales.
    """
    daily_sales = (
        sales.groupBy("store_id", sale_date().alias("day"))
        .agg(
            max_by("store_name", "transaction_id").alias("store_name"),
            F.sum("units_sold").alias("units"),
        )
        .dropna(subset=["day"])
    )
    store_window = Window.partitionBy("store_id").orderBy("day")
    valid_to = lead("valid_from").over(
        Window.partitionBy("store_id").orderBy("version_no")
    )
    return (
        daily_sales.withColumn(
            "renamed",
            ~equal_null(col("store_name"), lag("store_name").over(store_window)),
        )
        .withColumn("version_no", count_if("renamed").over(store_window).cast("int"))
        .groupBy("store_id", "version_no", "store_name")
        .agg(F.min("day").alias("valid_from"), F.sum("units").alias("total_units"))
        .withColumn("valid_to", valid_to)
        .withColumn("is_current", isnull("valid_to"))
        .select(
            "store_id",
            "version_no",
            "store_name",
            "valid_from",
            "valid_to",
            "is_current",
            "total_units",
        )
    )


def enrich_fact(warehouse: Warehouse, sales: DataFrame) -> None:
    """Backfill each fact row with its sale's date key, discount, segment and channel. Later loads keep them populated."""
    draft = warehouse.draft()
    details = (
        sales.withColumn(DATE_KEY, date_key(sale_date()))
        .join(draft.read(TRANSACTION.table), "transaction_id")
        .select(TRANSACTION.key, *FACT_DETAILS)
    )
    draft.write(
        FACT,
        lookup_join(draft.read(FACT).drop(*FACT_DETAILS), details, TRANSACTION.key),
    )
    stage_dates(draft)
    draft.publish()


def enrich_dimensions(warehouse: Warehouse, sales: DataFrame) -> None:
    """Backfill optional product and vendor attributes with the latest non-null values from each member's sales."""
    draft = warehouse.draft()
    required_columns = (
        name
        for dimension, attributes in OPTIONAL_DIMENSION_ATTRIBUTES.items()
        for name in (dimension.business_key, *attributes)
    )
    sales = checkpoint_rows(
        sales.select(
            *required_columns, "sale_year", "sale_month", "sale_day", "transaction_id"
        )
    )

    def add_attributes(dimension: Dimension, attributes: tuple[str, ...]) -> None:
        existing = draft.read(dimension.table).drop(*attributes)
        attribute_values = extract_members(
            sales, replace(dimension, derived=(), described=attributes)
        )
        enriched = existing.join(attribute_values, dimension.business_key, "left")
        draft.write(dimension.table, enriched.select(*existing.columns, *attributes))

    run_in_parallel(
        warehouse.spark,
        *(
            partial(add_attributes, *item)
            for item in OPTIONAL_DIMENSION_ATTRIBUTES.items()
        ),
    )
    draft.publish()


def dim_date_build(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Build the date dimension from the sales' separate day, month and year columns.

    Returns the written table: one row per day of every year that has a sale with a valid date, keyed as yyyymmdd, with
    calendar attributes (Monday is day 1) and a flag for whether the day had any sales.
    """
    dates = build_date_dimension(read_input(spark, inputs, SOURCE), sale_date())
    return open_warehouse(spark, work_dir).save(DIM_DATE, dates)


def store_name_history(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Reconstruct the store names overwritten in the dimension as an SCD Type 2 table.

    Returns the written table. A version is valid until the next version's `valid_from` (exclusive). Reverting to an
    earlier name starts a new version.
    """
    return open_warehouse(spark, work_dir).save(
        STORE_HISTORY, build_store_name_history(read_input(spark, inputs, SOURCE))
    )


def fact_column_backfill(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Widen the stored fact table so that it can answer questions by time and by buyer.

    Returns the table with the same rows as before, plus date key, discount, segment and channel. They are null for a
    row whose sale bronze does not have.
    """
    warehouse = open_warehouse(
        spark, work_dir, inputs, adopting=[TRANSACTION.table, FACT]
    )
    enrich_fact(warehouse, read_current_sales(spark, inputs))
    return warehouse.table(FACT)


def dimension_attribute_backfill(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Backfill category and brand for existing products and name for existing vendors, preserving surrogate keys.

    Returns one row per member and added attribute. The value is null if no sale provides one.
    """
    warehouse = open_warehouse(
        spark, work_dir, inputs, adopting=[PRODUCT.table, VENDOR.table]
    )
    enrich_dimensions(warehouse, read_current_sales(spark, inputs))
    return union_by_name(
        warehouse.table(dimension.table)
        .withColumnsRenamed(
            {dimension.key: "member_key", dimension.business_key: "business_key"}
        )
        .unpivot(
            ["member_key", "business_key"],
            list(attributes),
            "attribute_name",
            "attribute_value",
        )
        .select("attribute_name", "member_key", "business_key", "attribute_value")
        for dimension, attributes in OPTIONAL_DIMENSION_ATTRIBUTES.items()
    )
