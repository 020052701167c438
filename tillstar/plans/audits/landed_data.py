"""Bronze layer audits: rule violations, duplicates, invalid dates, attribute conflicts and late-arriving data."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    inline,
    isnull,
    length,
    lit,
    max_by,
    min_by,
    struct,
    translate,
    trim,
    when,
    zeroifnull,
)

from tillstar.frames import create_literal_df, union_by_name
from tillstar.functions.aggregates import (
    money_total,
    nearest_rank_percentile,
    whole_total,
)
from tillstar.functions.dates import sale_date
from tillstar.functions.rules import RECORD_RULES
from tillstar.functions.sales import dimension_member_columns
from tillstar.operators.joins import broadcast_if_small, lookup_join
from tillstar.operators.versions import get_earliest_versions, get_latest_versions
from tillstar.schema import (
    BRONZE,
    BUSINESS_KEYS,
    DIMENSIONS,
    MONEY_TOTAL,
    NUMBER_COLUMNS,
    SALE_COLUMNS,
    TEXT,
    TEXT_COLUMNS,
    columns,
)
from tillstar.scratch import checkpoint_rows
from tillstar.sources.inputs import Inputs, read_input

# Maps each descriptive attribute to the business key that should determine it.
FUNCTIONAL_DEPENDENCIES = {
    "store_name": "store_id",
    "vendor_name": "vendor_id",
    "category": "product_sku",
    "product_brand": "product_sku",
}
ON_TIME_DAYS = 1


def count_rule_failures(bronze_df: DataFrame) -> DataFrame:
    """Count failing rows per load and validation rule, evaluating all rules in a single pass."""
    failure_counts = (
        count_if(expr(rule.broken)).alias(rule.name) for rule in RECORD_RULES
    )
    return (
        bronze_df.groupBy("load_id")
        .agg(count("*").alias("rows_checked"), *failure_counts)
        .unpivot(
            ["load_id", "rows_checked"],
            [rule.name for rule in RECORD_RULES],
            "rule_name",
            "rows_failed",
        )
        .withColumn("failure_rate", col("rows_failed") / col("rows_checked"))
        .select("load_id", "rule_name", "rows_checked", "rows_failed", "failure_rate")
    )


def find_duplicate_transactions(bronze_df: DataFrame) -> DataFrame:
    """Return duplicated transactions with their load count, version count and overcounted revenue."""
    surplus_revenue = money_total() - zeroifnull(max_by("revenue_once", "load_id"))
    duplicates_df = (
        bronze_df.groupBy("transaction_id", "load_id")
        .agg(
            count("*").alias("copies"),
            F.sum("revenue").alias("revenue"),
            F.max("revenue").alias("revenue_once"),
        )
        .groupBy("transaction_id")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("load_count"),
            F.min("load_id").alias("first_load_id"),
            F.max("load_id").alias("last_load_id"),
            surplus_revenue.cast(MONEY_TOTAL).alias("surplus_revenue"),
        )
        .filter(col("row_count") > 1)
    )
    conflicts_df = (
        bronze_df.select(*SALE_COLUMNS)
        .distinct()
        .groupBy("transaction_id")
        .count()
        .filter(col("count") > 1)
    )
    return duplicates_df.join(conflicts_df, "transaction_id", "left").select(
        "transaction_id",
        "row_count",
        "load_count",
        coalesce("count", lit(1)).alias("version_count"),
        "first_load_id",
        "last_load_id",
        "surplus_revenue",
    )


def find_invalid_dates(sales_df: DataFrame) -> DataFrame:
    """Return sales whose date is invalid, outside the stated quarter or after ingestion. Skips rows with null date parts."""
    date_columns = ["sale_year", "sale_month", "sale_day", "sale_quarter"]
    month = col("sale_month")
    parsed_date = col("day")
    flags = {
        "no_real_date": parsed_date.isNull(),
        "wrong_quarter": month.between(1, 12)
        & (col("sale_quarter") != ceil(month / 3)),
        "after_landing": parsed_date.isNotNull()
        & (parsed_date > col("loaded_at").cast("date")),
    }
    return (
        sales_df.dropna(subset=date_columns)
        .withColumn("day", sale_date())
        .withColumns(flags)
        .filter(greatest(*flags))
        .select("transaction_id", *date_columns, *flags)
    )


def find_attribute_conflicts(sales_df: DataFrame) -> DataFrame:
    """Return the business keys that have multiple values for an attribute, along with the most frequent value."""
    attribute_structs = (
        struct(
            lit(name).alias("attribute_name"),
            col(key).alias("business_key"),
            col(name).alias("value"),
        )
        for name, key in FUNCTIONAL_DEPENDENCIES.items()
    )
    return (
        sales_df.select(inline(array(*attribute_structs)))
        .dropna()
        .groupBy("attribute_name", "business_key", "value")
        .count()
        .groupBy("attribute_name", "business_key")
        .agg(
            count("*").alias("value_count"),
            min_by("value", struct(-col("count"), "value")).alias("usual_value"),
            F.max("count").alias("usual_sales"),
            (F.sum("count") - F.max("count")).alias("other_sales"),
        )
        .filter(col("value_count") > 1)
    )


def find_unnormalized_keys(sales_df: DataFrame) -> DataFrame:
    """Return business keys containing lowercase ASCII letters or leading/trailing spaces, with their normalized form."""
    key_cols = ["dimension_name", "business_key"]
    exploded_members = inline(
        array(
            *(struct(*dimension_member_columns(dimension)) for dimension in DIMENSIONS)
        )
    )
    sale_keys_df = checkpoint_rows(sales_df.select(*BUSINESS_KEYS, "revenue")).select(
        exploded_members, "revenue"
    )
    unnormalized_df = checkpoint_rows(
        sale_keys_df.filter(col("business_key").rlike(r"[a-z]|\A | \z"))
        .groupBy(*key_cols)
        .agg(count("*").alias("sale_count"), money_total().alias("total_revenue"))
        .withColumn(
            "plain_key",
            translate(trim("business_key"), ascii_lowercase, ascii_uppercase),
        )
    )
    join_keys = ["dimension_name", "plain_key"]
    normalized_keys_df = broadcast_if_small(unnormalized_df.select(*join_keys))
    normalized_counts_df = (
        lookup_join(
            sale_keys_df.withColumnRenamed("business_key", "plain_key"),
            normalized_keys_df,
            join_keys,
            "left_semi",
        )
        .groupBy(*join_keys)
        .agg(count("*").alias("plain_key_sales"))
    )
    return lookup_join(unnormalized_df, normalized_counts_df, join_keys).fillna(
        0, ["plain_key_sales"]
    )


def profile_columns(bronze_df: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and min/max value or string length of each sales column.

    The columns are unpivoted and counted by value, so two pre-aggregated shuffles cover all 17 columns.
    """
    text_values_df = bronze_df.unpivot([], list(TEXT_COLUMNS), "column_name", "text")
    decimals_df = bronze_df.select(
        *(col(name).cast("decimal(18,3)") for name in NUMBER_COLUMNS)
    )
    numeric_values_df = decimals_df.unpivot(
        [], list(NUMBER_COLUMNS), "column_name", "number"
    )
    value_counts_df = union_by_name(
        df.groupBy(*df.columns).count() for df in (text_values_df, numeric_values_df)
    )
    column_names_df = create_literal_df(
        bronze_df.sparkSession,
        [(name,) for name in SALE_COLUMNS],
        columns(column_name=TEXT),
    )
    is_null = isnull("text") & isnull("number")
    return (
        union_by_name([value_counts_df, column_names_df])
        .groupBy("column_name")
        .agg(
            whole_total("count").alias("row_count"),
            whole_total(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.min(length("text")).alias("min_length"),
            F.max(length("text")).alias("max_length"),
        )
    )


def compute_ingestion_lag(bronze_df: DataFrame) -> DataFrame:
    """Compute per-store lag in days from sale to first ingestion. Percentiles are exact, derived from a histogram."""
    lag_days = datediff(col("loaded_at").cast("date"), sale_date())
    store_window = Window.partitionBy("store_id")
    return (
        get_earliest_versions(bronze_df)
        .groupBy("store_id", lag_days.alias("lag"))
        .count()
        .dropna(subset=["lag"])
        .withColumns(
            {
                "so_far": F.sum("count").over(store_window.orderBy("lag")),
                "in_all": F.sum("count").over(store_window),
            }
        )
        .groupBy("store_id")
        .agg(
            F.sum("count").alias("sale_count"),
            whole_total(when(col("lag") > ON_TIME_DAYS, col("count"))).alias(
                "late_sales"
            ),
            nearest_rank_percentile("lag", "so_far", "in_all", 50).alias(
                "median_lag_days"
            ),
            nearest_rank_percentile("lag", "so_far", "in_all", 95).alias(
                "p95_lag_days"
            ),
            F.max("lag").alias("max_lag_days"),
        )
    )


def load_quality_scorecard(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score each load against each validation rule to catch bad loads before they reach gold.

    Returns eight rows per load, one per rule, with the count and fraction of the load's rows that fail it.
    Duplicates are included in the counts.
    """
    return count_rule_failures(read_input(spark, inputs, BRONZE))


def duplicate_transaction_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report primary key violations in bronze, distinguishing exact duplicates from conflicting versions.

    Returns one row per transaction ingested more than once. `surplus_revenue` is the revenue that appending without
    deduplication would add on top of the latest version.
    """
    return find_duplicate_transactions(read_input(spark, inputs, BRONZE))


def calendar_consistency_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find sales whose date columns form an invalid date or are inconsistent with each other or the ingestion time.

    Returns one row per such sale, with the flags `no_real_date`, `wrong_quarter` and `after_landing`. Sales with a null
    in any of the four date columns are left to the validation rules.
    """
    return find_invalid_dates(get_latest_versions(read_input(spark, inputs, BRONZE)))


def attribute_conflict_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find stores, vendors and products with conflicting attribute values, since a dimension holds one row for each.

    Returns one row per attribute and business key with multiple values: the most frequent value (the lowest on a
    tie), and the number of sales with that value and with any other.
    """
    return find_attribute_conflicts(
        get_latest_versions(read_input(spark, inputs, BRONZE))
    )


def key_spelling_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find lowercase or space-padded business keys, each of which would become a separate dimension member.

    A database that ignores case and trailing spaces hides these, but the mart compares strings exactly. Returns one row
    per such key, with its sale count and revenue, its normalized form and the number of sales that use that form.
    """
    return find_unnormalized_keys(
        get_latest_versions(read_input(spark, inputs, BRONZE))
    )


def bronze_column_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Profile every sales column in bronze to compare the ingested data with the declared types and limits.

    Returns one row per column, computed over all rows including duplicates: null count, exact distinct count, and
    min/max numeric value or string length.
    """
    return profile_columns(read_input(spark, inputs, BRONZE))


def late_arrival_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure each store's ingestion lag into bronze to determine when a reporting period can be closed.

    Returns one row per store, based on the first ingestion of each sale with a valid date: the number of sales that took
    more than a day, and the median, 95th percentile and maximum lag in days.
    """
    return compute_ingestion_lag(read_input(spark, inputs, BRONZE))
