"""Build the date dimension and keep it in sync with a fact table that has date keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    date_add,
    dayofmonth,
    explode,
    lit,
    month,
    quarter,
    sequence,
    trunc,
    weekday,
    year,
)

from tillstar.frames import union_by_name
from tillstar.functions.dates import date_key, date_from_key
from tillstar.schema import DATE_KEY, FACT, Table
from tillstar.sources.warehouse import Draft

DIM_DATE = Table("dim_date")


def build_date_dimension(sales_df: DataFrame, sale_date: Column) -> DataFrame:
    """Return one row per calendar day for every year that has a sale with a valid date."""
    sale_dates_df = sales_df.select(sale_date.alias("day")).distinct().dropna()
    # A year has at most 366 distinct dates, so the collected list stays small regardless of the number of sales.
    years_df = sale_dates_df.groupBy(trunc("day", "year").alias("new_year")).agg(
        collect_list("day").alias("sale_days")
    )
    calendar_date = col("calendar_date")
    return (
        years_df.withColumn("days_in", explode(sequence(lit(0), lit(365))))
        .withColumn("calendar_date", date_add("new_year", col("days_in")))
        .filter(year(calendar_date) == year("new_year"))
        .select(
            date_key(calendar_date).alias(DATE_KEY),
            calendar_date,
            year(calendar_date).alias("calendar_year"),
            quarter(calendar_date).alias("calendar_quarter"),
            month(calendar_date).alias("calendar_month"),
            dayofmonth(calendar_date).alias("day_of_month"),
            (weekday(calendar_date) + 1).alias("day_of_week"),
            array_contains("sale_days", calendar_date).alias("has_sales"),
        )
    )


def stage_dates(draft: Draft) -> None:
    """Add the dates of the newly written fact rows to the date dimension, if the fact table has date keys."""
    if DATE_KEY not in draft.columns(FACT):
        return
    if draft.has(DIM_DATE):
        date_keys_df = union_by_name(
            [draft.read_last_write(FACT), draft.read(DIM_DATE).filter("has_sales")]
        )
    else:
        date_keys_df = draft.read(FACT)
    draft.write(
        DIM_DATE, build_date_dimension(date_keys_df, date_from_key(col(DATE_KEY)))
    )
