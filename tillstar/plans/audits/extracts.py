"""Incremental extract audits: records that a high watermark on transaction IDs has missed or would miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillstar.frames import union_by_name
from tillstar.functions.sales import list_differing_columns
from tillstar.operators.joins import broadcast_if_small, lookup_join
from tillstar.operators.ordering import (
    running_count,
    running_max,
    with_running_aggregates,
)
from tillstar.operators.versions import get_latest_versions
from tillstar.plans.ingest.watermark import INITIAL_WATERMARK, get_current_watermark
from tillstar.schema import (
    BRONZE,
    ID_NUMBER,
    ID_PREFIX,
    SALE_COLUMNS,
    SOURCE,
    WATERMARK,
)
from tillstar.scratch import checkpoint_rows
from tillstar.sources.inputs import Inputs, read_input

VALID_ID_PATTERN = rf"\A{ID_PREFIX}[0-9]{{1,18}}\z"


def build_watermark_history(bronze_df: DataFrame) -> DataFrame:
    """Return the watermark before and after each load, with counts of its fresh, resent and late-arriving IDs."""
    ids_df = bronze_df.select("transaction_id", "load_id")
    max_id = greatest(F.max("transaction_id"), lit(INITIAL_WATERMARK))
    loads_df = (
        ids_df.distinct()
        .groupBy("load_id")
        .agg(max_id.alias("top_id"), count("*").alias("ids"))
    )
    ordered_df = with_running_aggregates(
        loads_df,
        ["load_id"],
        position=running_count(),
        mark_after=running_max("top_id"),
    )
    previous_df = ordered_df.select(
        (col("position") + 1).alias("position"), col("mark_after").alias("mark_before")
    )
    watermarks_df = checkpoint_rows(
        ordered_df.join(previous_df, "position", "left").fillna(
            {"mark_before": INITIAL_WATERMARK}
        )
    )

    first_loads_df = ids_df.groupBy("transaction_id").agg(
        F.min("load_id").alias("load_id")
    )
    is_above_watermark = col("transaction_id") > col("mark_before")
    new_id_counts_df = (
        lookup_join(
            first_loads_df,
            broadcast_if_small(watermarks_df.select("load_id", "mark_before")),
            "load_id",
        )
        .groupBy("load_id")
        .agg(
            count_if(is_above_watermark).alias("fresh_ids"),
            count_if(~is_above_watermark).alias("late_ids"),
        )
    )
    return (
        watermarks_df.join(new_id_counts_df, "load_id", "left")
        .fillna(0, ["fresh_ids", "late_ids"])
        .withColumn("resent_ids", col("ids") - col("fresh_ids") - col("late_ids"))
        .select(
            "load_id",
            "mark_before",
            "mark_after",
            "fresh_ids",
            "resent_ids",
            "late_ids",
        )
    )


def find_misordered_ids(sales_df: DataFrame) -> DataFrame:
    """Return malformed IDs and IDs that sort lexicographically before a numerically smaller ID."""
    ids_df = sales_df.select("transaction_id")
    is_valid_id = col("transaction_id").rlike(VALID_ID_PATTERN)
    parsed_ids_df = ids_df.filter(is_valid_id).withColumn("number", expr(ID_NUMBER))
    candidates_df = parsed_ids_df.filter(_overlaps_other_id_length(parsed_ids_df))
    # Numeric ties are sorted lexicographically, so only a numerically smaller ID can raise the running max above an ID.
    ordered_df = with_running_aggregates(
        checkpoint_rows(candidates_df),
        ["number", "transaction_id"],
        blocking_id=running_max("transaction_id"),
    )
    misordered_df = ordered_df.filter(col("blocking_id") > col("transaction_id"))
    return union_by_name(
        [
            misordered_df.select(
                "transaction_id", lit("shadowed").alias("problem"), "blocking_id"
            ),
            ids_df.filter(~is_valid_id).withColumn("problem", lit("irregular")),
        ]
    )


def _overlaps_other_id_length(parsed_ids_df: DataFrame) -> Column:
    """Return a predicate matching every ID that could be part of a misordered pair, so the rest can skip the sort.

    For IDs of equal length, lexicographic and numeric order agree. The min and max ID of each length (at most 18
    lengths) therefore determine which IDs of other lengths can be out of order relative to them.
    """
    id_string = col("transaction_id")
    id_number = col("number")
    bounds_by_length = (
        parsed_ids_df.groupBy(F.length(id_string))
        .agg(F.min(id_number), F.max(id_number))
        .collect()
    )
    is_candidate = lit(False)
    for length, min_number, max_number in bounds_by_length:
        min_id, max_id = (
            ID_PREFIX + str(bound).zfill(length - len(ID_PREFIX))
            for bound in (min_number, max_number)
        )
        is_out_of_order = ((id_number > min_number) & (id_string < max_id)) | (
            (id_number < max_number) & (id_string > min_id)
        )
        is_candidate |= (F.length(id_string) != length) & is_out_of_order
    return is_candidate


def find_source_mismatches(
    source_df: DataFrame, sales_df: DataFrame, watermark: str
) -> DataFrame:
    """Return the transactions that differ between source and bronze. Both inputs must be unique on transaction ID."""

    def pack_sale_columns(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select("transaction_id", struct(*SALE_COLUMNS).alias(struct_name))

    finding = (
        when(isnull("source"), "not_in_source")
        .when(isnotnull("bronze"), "different")
        .when(col("transaction_id") > watermark, "pending")
        .otherwise("missed")
    )
    return (
        pack_sale_columns(source_df, "source")
        .join(pack_sale_columns(sales_df, "bronze"), "transaction_id", "full")
        .filter(~equal_null("source", "bronze"))
        .select(
            "transaction_id",
            finding.alias("finding"),
            when(
                finding == "different", list_differing_columns("source", "bronze")
            ).alias("differing_columns"),
            col("source.revenue").alias("source_revenue"),
            col("bronze.revenue").alias("bronze_revenue"),
        )
    )


def watermark_advance_log(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconstruct the watermark history by load and count late-arriving sales.

    Returns one row per load. Each of its IDs is counted as fresh (above the previous watermark), resent (present in an
    earlier load) or late (new, but at or below the watermark).
    """
    return build_watermark_history(read_input(spark, inputs, BRONZE))


def watermark_id_order_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the IDs that a lexicographic watermark comparison would skip, such as 'TXN1000000' after 'TXN999999'.

    Returns the 'irregular' IDs, which do not match TXN followed by up to 18 digits, and the 'shadowed' IDs, each with
    the greatest ID that is numerically smaller but sorts after it.
    """
    return find_misordered_ids(read_input(spark, inputs, SOURCE))


def source_bronze_reconciliation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile the source table with bronze row by row to detect changes that an ID-based incremental extract misses.

    Returns one row per mismatch: 'pending' (above the watermark), 'missed' (at or below it), 'not_in_source', or
    'different' with the columns that differ.
    """
    watermark = get_current_watermark(read_input(spark, inputs, WATERMARK))
    sales_df = get_latest_versions(read_input(spark, inputs, BRONZE))
    return find_source_mismatches(
        read_input(spark, inputs, SOURCE), sales_df, watermark
    )
