"""Read a job's input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillstar.frames import create_literal_df
from tillstar.schema import DIMENSIONS, SALE, Dimension, Table
from tillstar.sources.files import Folder

# A folder that stores each table as `<name>.parquet`, or DataFrames keyed by table name, such as those of a live mart.
Inputs = str | Mapping[str, DataFrame]


class LiveTables(dict[str, DataFrame]):
    """DataFrames by table name. `folders` maps some tables to the folder with all their files, for streaming reads."""

    def __init__(self, tables: Mapping[str, DataFrame], folders: Mapping[str, Folder]):
        super().__init__(tables)
        self.folders = folders


class MissingInputError(LookupError):
    """A required input table was not provided."""


def input_path(folder: str, table: Table) -> str:
    """Return the path of a table in an input folder. It may be a single Parquet file or a folder of them."""
    return f"{str(folder).rstrip('/')}/{table.name}.parquet"


def get_input_folder(
    spark: SparkSession, inputs: Inputs, table: Table
) -> Folder | None:
    """Return the folder of an input table, or None for a single file or a DataFrame with no known folder."""
    if isinstance(inputs, Mapping):
        return (
            inputs.folders.get(table.name) if isinstance(inputs, LiveTables) else None
        )
    folder = Folder(spark, input_path(inputs, table))
    return None if folder.is_file() else folder


def has_input(spark: SparkSession, inputs: Inputs, table: Table) -> bool:
    """Return whether `inputs` includes the table."""
    return (
        table.name in inputs
        if isinstance(inputs, Mapping)
        else Folder(spark, input_path(inputs, table)).exists()
    )


def read_input(spark: SparkSession, inputs: Inputs, table: Table) -> DataFrame:
    """Read an input table with exactly its declared columns. Missing columns are filled with nulls."""
    if not isinstance(inputs, Mapping):
        return spark.read.schema(table.schema).parquet(input_path(inputs, table))
    if table.name not in inputs:
        raise MissingInputError(
            f"the job needs the table {table.name}, but was given only {sorted(inputs)}"
        )
    return inputs[table.name].to(table.schema)


def read_dimensions(
    spark: SparkSession, inputs: Inputs, *dimensions: Dimension
) -> dict[Dimension, DataFrame]:
    """Read the given dimension tables, or all four by default."""
    return {
        dimension: read_input(spark, inputs, dimension.table)
        for dimension in dimensions or DIMENSIONS
    }


def conform_to_sales_schema(
    df: DataFrame, column_names: Mapping[str, str]
) -> DataFrame:
    """Select the 17 sales columns with their declared names and types. Raises if one is missing.

    `column_names` maps declared names to their names in `df`, for columns that differ by more than case.
    """
    return df.select(
        *(
            col(column_names.get(field.name, field.name))
            .cast(field.dataType)
            .alias(field.name)
            for field in SALE
        )
    )


def read_folders(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if `paths` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_literal_df(spark, [], schema)
    )
