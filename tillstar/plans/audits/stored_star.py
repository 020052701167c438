"""Audits of the stored star schema: referential integrity, fact grain and reconciliation with the source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    zeroifnull,
)

from tillstar.frames import union_by_name
from tillstar.functions.aggregates import money_total, whole_total
from tillstar.operators.star import Dimensions
from tillstar.schema import (
    BRONZE,
    FACT,
    FACT_KEYS,
    MONEY_TOTAL,
    SHARED_DIMENSIONS,
    SOURCE,
    STORE,
    TRANSACTION,
    Dimension,
)
from tillstar.sources.inputs import Inputs, read_dimensions, read_input


def check_referential_integrity(
    fact_df: DataFrame, dim_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return a one-row summary of a dimension's members and the valid, null and orphaned fact references to it.

    The fact table is pre-aggregated to a count per key, so both sides of the join have one row per key.
    """
    ref_counts_df = fact_df.groupBy(col(dimension.key).alias("used_key")).agg(
        count("*").alias("uses")
    )
    key_usage_df = dim_df.select(dimension.key).join(
        ref_counts_df, col(dimension.key) == col("used_key"), "full"
    )
    duplicates_df = (
        dim_df.groupBy(dimension.business_key)
        .count()
        .filter(col("count") > 1)
        .select("count")
    )
    is_member = isnotnull(dimension.key)
    is_null = isnull("used_key")
    return union_by_name([key_usage_df, duplicates_df]).agg(
        lit(dimension.name).alias("dimension_name"),
        count(dimension.key).alias("member_count"),
        zeroifnull(F.max(dimension.key)).alias("max_key"),
        count("count").alias("doubled_business_keys"),
        count_if(is_member & isnull("uses")).alias("unused_members"),
        whole_total(when(is_null, col("uses"))).alias("null_references"),
        whole_total(when(~is_null & ~is_member, col("uses"))).alias(
            "orphan_references"
        ),
        whole_total(when(is_member, col("uses"))).alias("good_references"),
    )


def find_grain_violations(
    fact_df: DataFrame, dim_transaction_df: DataFrame
) -> DataFrame:
    """Return transactions with multiple fact rows, counting the rows that are duplicates on the four merge keys."""
    row_count = col("rows")
    has_null_key = greatest(*(isnull(dimension.key) for dimension in SHARED_DIMENSIONS))
    violations_df = (
        fact_df.filter(isnotnull(TRANSACTION.key))
        .groupBy(*FACT_KEYS)
        .agg(count("*").alias("rows"), F.sum("revenue").alias("revenue"))
        .groupBy(TRANSACTION.key)
        .agg(
            F.sum(row_count).alias("fact_rows"),
            whole_total(when(has_null_key, row_count)).alias("null_key_rows"),
            count_if(~has_null_key).alias("key_combinations"),
            whole_total(when(~has_null_key & (row_count > 1), row_count)).alias(
                "ambiguous_rows"
            ),
            money_total().alias("total_revenue"),
        )
        .filter(col("fact_rows") > 1)
    )
    joined_df = violations_df.join(dim_transaction_df, TRANSACTION.key, "left")
    return joined_df.select(
        TRANSACTION.key, "transaction_id", *violations_df.columns[1:]
    )


def reconcile_store_totals(
    fact_df: DataFrame, dimensions: Dimensions, source_df: DataFrame
) -> DataFrame:
    """Compare per-store row counts, revenue and units between fact and source, up to the highest loaded transaction ID."""
    loaded_df = dimensions[TRANSACTION].join(
        fact_df.select(TRANSACTION.key).distinct(), TRANSACTION.key
    )
    max_loaded_id = loaded_df.agg(F.max("transaction_id")).first()[0]

    def aggregate_totals(df: DataFrame, group_col: str, prefix: str) -> DataFrame:
        return df.groupBy(group_col).agg(
            count("*").alias(f"{prefix}_rows"),
            money_total().alias(f"{prefix}_revenue"),
            whole_total().alias(f"{prefix}_units"),
        )

    source_totals_df = aggregate_totals(
        source_df.filter(col("transaction_id") <= lit(max_loaded_id)),
        "store_id",
        "source",
    )
    gold_totals_df = aggregate_totals(fact_df, STORE.key, "gold").join(
        dimensions[STORE], STORE.key, "left"
    )
    agg_by_metric = {"rows": whole_total, "revenue": money_total, "units": whole_total}
    agg_by_column = {
        f"{prefix}_{name}": agg_fn
        for prefix in ("source", "gold")
        for name, agg_fn in agg_by_metric.items()
    }
    return (
        union_by_name([source_totals_df, gold_totals_df])
        .groupBy("store_id")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in agg_by_column.items()))
        .withColumn(
            "revenue_gap",
            (col("gold_revenue") - col("source_revenue")).cast(MONEY_TOTAL),
        )
        .withColumn(
            "is_balanced",
            least(
                *(
                    col(f"gold_{name}") == col(f"source_{name}")
                    for name in agg_by_metric
                )
            ),
        )
    )


def compute_monthly_coverage(
    source_df: DataFrame,
    bronze_df: DataFrame,
    dim_transaction_df: DataFrame,
    fact_df: DataFrame,
) -> DataFrame:
    """Count each month's source sales present in each downstream layer. Keys are deduplicated before joining."""

    def flag_distinct_keys(df: DataFrame, key_col: str, flag_col: str) -> DataFrame:
        return df.select(key_col).distinct().withColumn(flag_col, lit(True))

    flagged_dim_df = dim_transaction_df.join(
        flag_distinct_keys(fact_df, TRANSACTION.key, "in_fact"), TRANSACTION.key, "left"
    )
    return (
        source_df.join(
            flag_distinct_keys(bronze_df, "transaction_id", "in_bronze"),
            "transaction_id",
            "left",
        )
        .join(flagged_dim_df, "transaction_id", "left")
        .groupBy("sale_year", "sale_month")
        .agg(
            count("*").alias("source_sales"),
            count("in_bronze").alias("landed_sales"),
            count(TRANSACTION.key).alias("keyed_sales"),
            count("in_fact").alias("loaded_sales"),
            money_total(when(isnull("in_fact"), col("revenue"))).alias(
                "unloaded_revenue"
            ),
        )
    )


def star_integrity_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Audit each stored dimension for duplicate and unused members, and the fact table for orphaned foreign keys.

    Returns one row per dimension. Its null, orphaned and valid reference counts sum to the number of fact rows.
    """
    fact_df = read_input(spark, inputs, FACT)
    dimensions = read_dimensions(spark, inputs)
    return union_by_name(
        check_referential_integrity(fact_df, dim_df, dimension)
        for dimension, dim_df in dimensions.items()
    )


def fact_grain_violations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the transactions that have more than one fact row.

    Returns one row per such transaction. `ambiguous_rows` counts rows that share all four keys with another row, making
    a merge ambiguous; `null_key_rows` counts rows with a null key, which a merge can never match.
    """
    return find_grain_violations(
        read_input(spark, inputs, FACT), read_input(spark, inputs, TRANSACTION.table)
    )


def gold_source_reconciliation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile the fact table with the source table by store, over the ID range loaded into gold.

    Returns one row per store with the row count, revenue and units of both sides, and whether all three match. Fact rows
    without a known store are grouped under a null store_id.
    """
    fact_df = read_input(spark, inputs, FACT)
    source_df = read_input(spark, inputs, SOURCE)
    return reconcile_store_totals(
        fact_df, read_dimensions(spark, inputs, STORE, TRANSACTION), source_df
    )


def layer_coverage_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report monthly completeness by layer, to distinguish months ready for reporting from those still loading.

    Returns one row per month in the source table: its sale count, how many of those sales are in bronze, the transaction
    dimension and the fact table, and the revenue of the sales missing from the fact table.
    """
    tables = (
        read_input(spark, inputs, table)
        for table in (SOURCE, BRONZE, TRANSACTION.table, FACT)
    )
    return compute_monthly_coverage(*tables)
