"""Explicit schemas for the sales record and every table in the mart. Schemas are never inferred from data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)


def columns(*base_fields: StructField, **types: DataType) -> StructType:
    """Build a schema from `base_fields` followed by one field per keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in types.items()),
        ]
    )


SALE = columns(
    transaction_id=TEXT,
    store_id=TEXT,
    vendor_id=TEXT,
    product_sku=TEXT,
    revenue=MONEY,
    units_sold=INT,
    sale_day=INT,
    sale_month=INT,
    sale_year=INT,
    sale_quarter=INT,
    store_name=TEXT,
    vendor_name=TEXT,
    category=TEXT,
    product_brand=TEXT,
    discount_applied=DecimalType(4, 3),
    customer_segment=TEXT,
    sales_channel=TEXT,
)
SALE_COLUMNS = tuple(SALE.names)
TEXT_COLUMNS = tuple(column.name for column in SALE if column.dataType == TEXT)
NUMBER_COLUMNS = tuple(name for name in SALE_COLUMNS if name not in TEXT_COLUMNS)
MEASURES = ("revenue", "units_sold")

# Transaction IDs are usually this prefix plus a number. `ID_NUMBER` is SQL that extracts the number (null if absent).
ID_PREFIX = "TXN"
ID_NUMBER = f"try_cast(substring(transaction_id, {len(ID_PREFIX) + 1}) AS BIGINT)"


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning scheme for a growing table, so that a load only adds or replaces the affected partitions.

    `partition_by` maps each partition column to the integer SQL expression that computes it.
    With `in_blocks`, the single expression is divided by a block width stored with the table (see `block_width`).
    The width is computed from the `measured_on` table if it exists, otherwise from the rows being written.
    `sort_by` sorts rows within each file, so that Parquet statistics enable data skipping.
    """

    partition_by: Mapping[str, str] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()
    in_blocks: bool = False
    measured_on: str | None = None


# Unpartitioned: each load appends one folder.
APPEND_ONLY = PartitionLayout()

BY_MONTH = PartitionLayout(
    {"year": "sale_year", "month": "sale_month"}, sort_by=("transaction_id",)
)

# IDs increase over time, so ID ranges behave much like monthly partitions. However, corrections never move a sale to
# another partition, and mistyped dates never create one. IDs without a numeric part go to the null partition.
BY_ID_BLOCK = PartitionLayout(
    {"id_block": ID_NUMBER}, sort_by=("transaction_id",), in_blocks=True
)

# Transactions assigned surrogate keys in the same load share a key range, so a load rewrites few partitions.
BY_KEY_BLOCK = PartitionLayout(
    {"key_block": "dim_transaction_key"}, in_blocks=True, measured_on="dim_transaction"
)


@dataclass(frozen=True)
class Table:
    """A table's name, schema and partition layout.

    Without a `layout`, every change rewrites the whole table. `schema` can be omitted if the table is never read before
    its first write, in which case the schema of the written DataFrame is used.
    """

    name: str
    schema: StructType = field(default_factory=StructType)
    layout: PartitionLayout | None = None

    @property
    def levels(self) -> list[str]:
        """The table's folder levels: the release that wrote the folder, then the partition columns."""
        return ["release", *self.layout.partition_by] if self.layout else []


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 1 dimension: one member per business key, with a stable surrogate key and no history.

    `derived` attributes are computed from the business key. `described` attributes come from the member's latest sale.
    A `large` dimension grows with the fact table. It has no attributes, so it is append-only.
    `optional` attributes behave like `described` ones, but exist only after the table's schema has been widened.
    With `may_repeat`, a business key can have multiple surrogate keys left over from earlier loads.
    """

    name: str
    business_key: str
    derived: tuple[str, ...] = ()
    described: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    large: bool = False
    may_repeat: bool = False

    @property
    def key(self) -> str:
        return f"dim_{self.name}_key"

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.derived + self.described

    @property
    def table(self) -> Table:
        schema = columns(
            **{self.key: BIGINT},
            **dict.fromkeys((self.business_key, *self.attributes), TEXT),
        )
        return Table(f"dim_{self.name}", schema, APPEND_ONLY if self.large else None)


TRANSACTION = Dimension("transaction", "transaction_id", large=True)
PRODUCT = Dimension(
    "product",
    "product_sku",
    derived=("product_category_code",),
    optional=("category", "product_brand"),
)
STORE = Dimension("store", "store_id", described=("store_name",), may_repeat=True)
VENDOR = Dimension("vendor", "vendor_id", optional=("vendor_name",))

# Many sales reference the same member of these dimensions, so any of their keys can be skewed.
SHARED_DIMENSIONS = (PRODUCT, STORE, VENDOR)
DIMENSIONS = (TRANSACTION, *SHARED_DIMENSIONS)
FACT_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
BUSINESS_KEYS = tuple(dimension.business_key for dimension in DIMENSIONS)

SOURCE = Table("source_sales", SALE)
CSV_LINES = Table(
    "csv_batch_lines", columns(file_name=TEXT, line_no=BIGINT, line_text=TEXT)
)
BRONZE = Table(
    "bronze_sales", columns(*SALE, load_id=BIGINT, loaded_at=TimestampNTZType())
)
WATERMARK = Table("load_watermark", columns(last_load=TEXT))
SILVER_SALE = columns(
    *SALE, product_category_code=TEXT, revenue_per_unit=DecimalType(21, 13)
)
SILVER = Table("silver_sales", columns(*SILVER_SALE, load_id=BIGINT), BY_ID_BLOCK)
FACT = Table(
    "fact_sales",
    columns(**dict.fromkeys(FACT_KEYS, BIGINT), revenue=MONEY, units_sold=INT),
    BY_KEY_BLOCK,
)
# Additional columns in a widened fact table.
DATE_KEY = "dim_date_key"
FACT_DETAILS = (DATE_KEY, "discount_applied", "customer_segment", "sales_channel")

DIMENSION_TABLES = tuple(dimension.table for dimension in DIMENSIONS)
STAR_TABLES = (*DIMENSION_TABLES, FACT)
