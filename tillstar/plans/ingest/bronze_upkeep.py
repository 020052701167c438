"""Bronze maintenance: quarantine invalid rows, remove duplicates and build a change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    trunc,
    when,
    zeroifnull,
)

from tillstar.frames import union_by_name
from tillstar.functions.aggregates import money_total
from tillstar.functions.rules import list_violations
from tillstar.functions.sales import list_differing_columns
from tillstar.parallel import run_in_parallel
from tillstar.schema import BRONZE, SALE_COLUMNS
from tillstar.scratch import new_run_folder
from tillstar.sources.inputs import Inputs, read_input


def split_by_validity(
    bronze_df: DataFrame, valid_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid rows and quarantined rows (with their violations) to separate new folders, and return both."""
    validated = bronze_df.withColumn("violations", list_violations())
    is_valid = col("violations") == ""
    valid, quarantined = run_in_parallel(
        bronze_df.sparkSession,
        lambda: _write_and_read_back(
            validated.filter(is_valid).drop("violations"), valid_path
        ),
        lambda: _write_and_read_back(validated.filter(~is_valid), quarantine_path),
    )
    return valid, quarantined


def compact_bronze(bronze_df: DataFrame, path: str) -> DataFrame:
    """Write the deduplicated rows to a new folder, partitioned by landing month, and return the written data."""
    deduplicated = _with_landing_month(bronze_df.distinct())
    clustered = deduplicated.hint("rebalance", "landing_month").sortWithinPartitions(
        "landing_month", "load_id"
    )
    return _write_and_read_back(clustered, path, "landing_month")


def build_change_feed(bronze_df: DataFrame) -> DataFrame:
    """Return an insert for each transaction's first version and an update for each version that differs from the previous.

    Duplicates are dropped first, so a transaction has at most one row per load when its versions are ordered.
    """
    previous = lag("sale").over(Window.partitionBy("transaction_id").orderBy("load_id"))
    versions = (
        bronze_df.select(*SALE_COLUMNS, "load_id")
        .distinct()
        .select("transaction_id", "load_id", struct(*SALE_COLUMNS).alias("sale"))
        .withColumn("previous", previous)
        .withColumn(
            "changed_columns",
            when(isnotnull("previous"), list_differing_columns("sale", "previous")),
        )
    )

    def compute_delta(column_name: str, data_type: str) -> Column:
        new_value, old_value = (
            zeroifnull(f"{version}.{column_name}").cast(data_type)
            for version in ("sale", "previous")
        )
        return (new_value - old_value).cast(data_type)

    return versions.filter(isnull("previous") | (col("changed_columns") != "")).select(
        "transaction_id",
        "load_id",
        when(isnull("previous"), "insert").otherwise("update").alias("change_kind"),
        "changed_columns",
        compute_delta("revenue", "decimal(11,2)").alias("revenue_change"),
        compute_delta("units_sold", "bigint").alias("units_change"),
    )


def _with_landing_month(bronze_df: DataFrame) -> DataFrame:
    return bronze_df.withColumn(
        "landing_month", trunc(col("loaded_at").cast("date"), "month")
    )


def _write_and_read_back(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bronze_validate_quarantine(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Validate bronze against the operational table's constraints, and split it into valid and quarantined rows.

    Returns one row per sale and load, with its number of copies and the names of the rules it violates. Duplicates and
    impossible dates such as 31 April do not count as violations.
    """
    run_dir = new_run_folder(spark, work_dir, "bronze_validated")
    valid, quarantined = split_by_validity(
        read_input(spark, inputs, BRONZE), f"{run_dir}/valid", f"{run_dir}/quarantine"
    )
    return (
        union_by_name([valid.withColumn("violations", lit("")), quarantined])
        .groupBy("transaction_id", "load_id", "violations")
        .agg(count("*").alias("row_copies"))
        .select(
            "transaction_id",
            "load_id",
            "row_copies",
            (col("violations") == "").alias("is_valid"),
            "violations",
        )
    )


def bronze_compaction(
    spark: SparkSession, inputs: Inputs, work_dir: str | None = None
) -> DataFrame:
    """Rewrite bronze partitioned by landing month, dropping the exact duplicates left by retried copies.

    Each run writes a new archive folder under `bronze_compacted`; a mart continues to read its own bronze. Returns each
    month's row count before compaction, and its rows, loads, transactions and revenue as computed from the new folder.
    """
    bronze_df = read_input(spark, inputs, BRONZE)
    compacted = compact_bronze(
        bronze_df, new_run_folder(spark, work_dir, "bronze_compacted")
    )
    counts_before = (
        _with_landing_month(bronze_df)
        .groupBy("landing_month")
        .agg(count("*").alias("rows_before"))
    )
    load_totals = (
        compacted.groupBy("landing_month", "load_id")
        .agg(count("*").alias("rows"), F.sum("revenue").alias("revenue"))
        .groupBy("landing_month")
        .agg(
            F.sum("rows").alias("rows_after"),
            count("*").alias("load_count"),
            money_total().alias("revenue_after"),
        )
    )
    transaction_counts = compacted.groupBy("landing_month").agg(
        count_distinct("transaction_id").alias("transaction_count")
    )
    return (
        counts_before.join(load_totals, "landing_month", "left")
        .join(transaction_counts, "landing_month", "left")
        .select(
            "landing_month",
            "rows_before",
            "rows_after",
            "load_count",
            "transaction_count",
            "revenue_after",
        )
    )


def bronze_change_feed(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Derive inserts and updates from bronze versions, so that downstream layers process only changed records.

    Returns one row per insert or update, with the changed columns and the revenue and unit deltas. A transaction's deltas
    sum to its latest amounts.
    """
    return build_change_feed(read_input(spark, inputs, BRONZE))
