"""Helpers for creating, combining and collecting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def collect_distinct_values(df: DataFrame, column: str, max_distinct: int) -> list:
    """Collect the sorted distinct values of a model's categorical column. Raise if there are over `max_distinct`."""
    values = [
        row[0]
        for row in df.select(column)
        .distinct()
        .orderBy(column)
        .limit(max_distinct + 1)
        .collect()
    ]
    if len(values) > max_distinct:
        raise ValueError(
            f"{column} has more than {max_distinct} different values; clean it up before fitting a model on it"
        )
    return values


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small, possibly empty DataFrame from local rows, with its exact size known to the optimizer."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
