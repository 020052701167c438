"""Date expressions built on a sale's four integer date-part columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    lit,
    make_date,
    struct,
    try_make_timestamp_ntz,
    when,
)


def sale_date() -> Column:
    """Return the sale date, or null if year (1 to 9999), month and day do not form a valid date."""
    midnight = [lit(0)] * 3
    timestamp = try_make_timestamp_ntz("sale_year", "sale_month", "sale_day", *midnight)
    return when(col("sale_year").between(1, 9999), timestamp.cast("date"))


def date_key(date_col: Column) -> Column:
    """Convert a date to its date dimension key, the integer yyyymmdd."""
    return (
        F.year(date_col) * 10000 + F.month(date_col) * 100 + dayofmonth(date_col)
    ).cast("bigint")


def date_from_key(key: Column) -> Column:
    """Convert a `date_key` back to a date."""
    return make_date(
        *(part.cast("int") for part in (key / 10000, key / 100 % 100, key % 100))
    )


def month_number(year: Column | int, month: Column | int) -> Column | int:
    """Return the number of months since the start of year 0, so that consecutive months differ by one."""
    return year * 12 + month - 1


def sale_month_number() -> Column:
    """Return the `month_number` of a sale."""
    return month_number(col("sale_year"), col("sale_month"))


def sale_order() -> Column:
    """Return a chronological sort key for sales: the raw integer date parts (nulls first), then the transaction ID."""
    return struct("sale_year", "sale_month", "sale_day", "transaction_id")
