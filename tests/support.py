"""Helpers for building small test tables and comparing results against reference SQL."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.functions.csv_format import FIELD_ORDER
from tillstar.schema import BRONZE, CSV_LINES, SOURCE, STAR_TABLES, WATERMARK, Table

INPUT_TABLES = (SOURCE, BRONZE, CSV_LINES, WATERMARK, *STAR_TABLES)

# Disable automatic broadcast joins and shuffle partition coalescing so small inputs are planned like large ones.
CLUSTER_PLANNING_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_txn_id(number: int) -> str:
    return f"TXN{number:09d}"


def sale(number: int | str, **changes) -> dict:
    """Build a sale record from valid synthetic defaults, overriding any fields given in `changes`."""
    record = {
        "transaction_id": make_txn_id(number) if isinstance(number, int) else number,
        "store_id": "S1",
        "vendor_id": "V1",
        "product_sku": "AB-1",
        "revenue": "10.00",
        "units_sold": 1,
        "sale_day": 15,
        "sale_month": 3,
        "sale_year": 2024,
        "sale_quarter": 1,
        "store_name": "North",
        "vendor_name": "Acme",
        "category": "Imaging",
        "product_brand": "Brandy",
        "discount_applied": "0.100",
        "customer_segment": "Student",
        "sales_channel": "Online",
        **changes,
    }
    for column in ("revenue", "discount_applied"):
        record[column] = (
            None if record[column] is None else Decimal(str(record[column]))
        )
    return record


def landing(number: int | str, load_id: int = 1, **changes) -> dict:
    """Build a bronze sale record with load metadata."""
    return sale(
        number,
        load_id=load_id,
        **{"loaded_at": datetime(2024, 4, 1) + timedelta(days=load_id), **changes},
    )


def make_csv_line(number: int | str, **changes) -> str:
    """Build a sale record and format it as a CSV line."""
    record = sale(number, **changes)
    return ",".join(str(record[column]) for column in FIELD_ORDER)


def create_arrow_table(table: Table, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(table.schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def create_df(
    spark: SparkSession, table: Table, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def write_data_folder(
    data_dir: Path, rows_by_table: Mapping[str, Iterable[dict | tuple]]
) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table, rows_by_table.get(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run an in-process DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first. Floating-point columns come last in the sort key."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_indices
        ],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, including duplicates. Ignore row order and floating-point rounding."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    if len(actual_rows) == len(expected_rows) and all(
        map(_rows_match, actual_rows, expected_rows)
    ):
        return
    unexpected = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    raise AssertionError(
        f"surplus rows: {list(unexpected)[:5]}\nmissing rows: {list(missing)[:5]}"
    )


def _rows_match(one: tuple, other: tuple) -> bool:
    return all(
        a == b
        or (
            isinstance(a, float)
            and isinstance(b, float)
            and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        )
        for a, b in zip(one, other)
    )
