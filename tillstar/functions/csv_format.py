"""The CSV input format: one record per line, 17 fields, quotes escaped by doubling in quoted fields, no trimming.

Spark's CSV reader accepts values that the sales table must reject (stray quotes, `1e3`, `+1`, `1,000`) and cannot
report which field is invalid, so incoming lines are split and cast by the SQL expressions here.
"""

from __future__ import annotations

from tillstar.schema import INT, SALE, TEXT, TEXT_COLUMNS

# Field order in an input file.
FIELD_ORDER = (
    "store_id",
    "vendor_id",
    "product_sku",
    "revenue",
    "units_sold",
    "transaction_id",
    "sale_day",
    "sale_month",
    "sale_year",
    "sale_quarter",
    "store_name",
    "vendor_name",
    "category",
    "product_brand",
    "discount_applied",
    "customer_segment",
    "sales_channel",
)

# Possessive quantifiers never backtrack, so a field of any length is matched in linear time and constant stack space.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_NEXT_FIELD_PATTERN = rf"\G({_FIELD_PATTERN}),"
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_NEEDS_QUOTES_PATTERN = r'\A\z|[,"\r\n]'


def split_fields_sql(line: str) -> str:
    """Return SQL that splits a line into unquoted field values, yielding null if the quoting is malformed."""
    return f"""
        CASE
            WHEN NOT contains({line}, '"') THEN split({line}, ',')
            WHEN {line} RLIKE r'{_VALID_LINE_PATTERN}' THEN transform(
                regexp_extract_all({line} || ',', r'{_NEXT_FIELD_PATTERN}', 1),
                field -> if(startswith(field, '"'), replace(substring(field, 2, length(field) - 2), '""', '"'), field)
            )
        END"""


def cast_field_sql(field_sql: str, column: str) -> str:
    """Return SQL that casts a field to its sales column's type; a malformed or overflowing number yields null."""
    data_type = SALE[column].dataType
    if data_type == TEXT:
        return field_sql
    pattern = _INTEGER_PATTERN if data_type == INT else _DECIMAL_PATTERN
    return f"CASE WHEN {field_sql} RLIKE r'{pattern}' THEN try_cast({field_sql} AS {data_type.simpleString()}) END"


def format_record_sql() -> str:
    """Return SQL that formats a sale as a CSV line, without the line terminator."""
    fields = (f"coalesce({_format_field_sql(column)}, '')" for column in FIELD_ORDER)
    return f"concat_ws(',', {', '.join(fields)})"


def _format_field_sql(column: str) -> str:
    if column not in TEXT_COLUMNS:
        return f"string({column})"
    return f"""if({column} RLIKE r'{_NEEDS_QUOTES_PATTERN}', '"' || replace({column}, '"', '""') || '"', {column})"""
