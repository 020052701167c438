"""Parse numbered CSV lines into typed sales records, tagging invalid records with a reject reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, when

from tillstar.functions.csv_format import FIELD_ORDER, split_fields_sql, cast_field_sql
from tillstar.functions.rules import RECORD_RULES
from tillstar.operators.joins import broadcast_if_small, lookup_join
from tillstar.schema import CSV_LINES, NUMBER_COLUMNS, SALE_COLUMNS
from tillstar.scratch import checkpoint_rows

LINE_COLUMNS = tuple(CSV_LINES.schema.names)
REJECT_COLUMNS = (*LINE_COLUMNS, "reject_reason", "bad_column")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line_text`, adding its 17 typed columns and its first validation error.

    `reject_reason` is null for a valid record. Checkpoint the result before filtering on it, or the optimizer will
    inline the parsing into the filter once for every rule.
    """
    text_exprs = (
        f"nullif(get(fields, {index}), '') AS {name}_text"
        for index, name in enumerate(FIELD_ORDER)
    )
    cast_exprs = (
        f"{cast_field_sql(f'{name}_text', name)} AS {name}" for name in SALE_COLUMNS
    )
    return (
        lines.selectExpr("*", f"{split_fields_sql('line_text')} AS fields")
        .selectExpr(*lines.columns, "array_size(fields) AS field_count", *text_exprs)
        .selectExpr("*", *cast_exprs)
        .selectExpr("*", f"{_first_error_sql()} AS fault")
        .select(*lines.columns, *SALE_COLUMNS, "fault.*")
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines and empty lines."""
    return lines.filter("line_no <> 1 AND line_text <> ''")


def reject_duplicates(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Enforce the primary key on checkpointed records, accepting only the first valid record for each new id.

    Only conflicting ids are joined back. They are usually few enough to broadcast, so the wide records are not shuffled.
    """
    position = struct("file_name", "line_no")
    conflicts = (
        records.filter(isnull("reject_reason"))
        .groupBy("transaction_id")
        .agg(count("*").alias("claims"), F.min(position).alias("first_claim"))
        .join(
            existing.selectExpr("transaction_id", "true AS is_taken"),
            "transaction_id",
            "left",
        )
        .filter("is_taken OR claims > 1")
    )
    is_duplicate = isnull("reject_reason") & (
        col("is_taken") | (position != col("first_claim"))
    )
    errors = {
        "reject_reason": when(is_duplicate, "duplicate_key").otherwise(
            col("reject_reason")
        ),
        "bad_column": when(is_duplicate, "transaction_id").otherwise(col("bad_column")),
    }
    flagged = lookup_join(
        records, broadcast_if_small(checkpoint_rows(conflicts)), "transaction_id"
    ).withColumns(errors)
    return flagged.drop("claims", "first_claim", "is_taken")


def get_accepted_records(records: DataFrame) -> DataFrame:
    """Return the valid, typed records with their source file and line number."""
    return records.filter(isnull("reject_reason")).select(
        *SALE_COLUMNS, "file_name", "line_no"
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected lines with their original text, reject reason and offending column."""
    return records.filter(isnotnull("reject_reason")).select(*REJECT_COLUMNS)


def _first_error_sql() -> str:
    """Build SQL for a record's highest-priority reject reason and the first column, in field order, to trigger it."""
    conditions = {
        "bad_number": {
            name: f"{name}_text IS NOT NULL AND {name} IS NULL"
            for name in NUMBER_COLUMNS
        }
    }
    for rule in RECORD_RULES:
        conditions.setdefault(rule.reason, {}).update(rule.faults)

    cases = [
        f"WHEN field_count IS DISTINCT FROM {len(FIELD_ORDER)} THEN struct('malformed', NULL)"
    ]
    for reason, column_conditions in conditions.items():
        for name in sorted(column_conditions, key=FIELD_ORDER.index):
            cases.append(
                f"WHEN {column_conditions[name]} THEN struct('{reason}', '{name}')"
            )
    return f"CAST(CASE {' '.join(cases)} END AS STRUCT<reject_reason: STRING, bad_column: STRING>)"
