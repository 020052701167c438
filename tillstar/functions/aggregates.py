"""Aggregate expressions for reports. Totals treat nulls and empty groups as zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillstar.schema import BIGINT, MONEY_TOTAL


def money_total(amount: Column | str = "revenue") -> Column:
    """Return the exact sum of a monetary column."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def whole_total(number: Column | str = "units_sold") -> Column:
    """Return the sum of an integer column, such as units or row counts."""
    return coalesce(F.sum(number), lit(0)).cast(BIGINT)


def nearest_rank_percentile(
    value_col: str, cumulative_count_col: str, total_count_col: str, percent: int
) -> Column:
    """Return the exact nearest-rank percentile of a histogram with cumulative and total row counts."""
    return F.min(
        when(
            col(cumulative_count_col) * 100 >= col(total_count_col) * percent,
            col(value_col),
        )
    )
