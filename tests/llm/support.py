"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillstar.frames import create_literal_df
from tillstar.jobs import read_reference_sql

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "bucket cell content count depth digest first held_out ids kept key row score size slice verdict word".split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns that expose column name collisions."""
    df = create_literal_df(spark, rows, StructType.fromDDL(schema)).coalesce(3)
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def words(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(words(seed, num_words, alphabet))


def run_reference_sql(query: Callable, data_dir: str, table_name: str) -> pa.Table:
    """Run the query's reference SQL against `table_name` in DuckDB."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(read_reference_sql(query)).to_arrow_table()
