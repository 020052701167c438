"""Read the operational sales table directly from a database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.inputs import conform_to_sales_schema


def read_sales_table(
    spark: SparkSession,
    url: str,
    table: str,
    split_points: Sequence[str],
    column_names: Mapping[str, str] | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the table as sales records, with one task per ID range. An extract's filter on the ID is pushed down.

    Spark can only partition JDBC reads automatically on numeric and date columns, so the ranges are defined by
    `split_points`, such as the `up_to_id` values from `compute_id_ranges`. With no split points, one task reads the
    whole table. `column_names` maps sales columns to their database names where they differ.
    """
    source_names = column_names or {}
    predicates = build_range_predicates(
        source_names.get("transaction_id", "transaction_id"), split_points
    )
    df = spark.read.jdbc(
        url, table, predicates=predicates, properties=dict(properties or {})
    )
    return conform_to_sales_schema(df, source_names)


def build_range_predicates(column: str, split_points: Sequence[str]) -> list[str]:
    """Build SQL predicates that partition a string column at `split_points`, so each value matches exactly one."""
    bounds = [
        "'" + point.replace("'", "''") + "'" for point in sorted(set(split_points))
    ]
    if not bounds:
        return ["1 = 1"]
    inner_predicates = [
        f"{column} > {lower} AND {column} <= {upper}"
        for lower, upper in pairwise(bounds)
    ]
    return [f"{column} <= {bounds[0]}", *inner_predicates, f"{column} > {bounds[-1]}"]
