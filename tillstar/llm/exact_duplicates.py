"""Sort-based exact deduplication using only DataFrame operations.

Sampled splitters range-partition the normalised bytes into slices, Spark's external sort makes duplicates adjacent, and
each row is compared in full with the previous one. Equality never relies on a hash. The texts are shuffled once.

To handle skew, a text whose key equals a splitter is salted across all adjacent slices, so a text with a third of the
rows gets a third of the tasks. Its per-slice runs are then merged by comparing their first rows, again in full.
"""

from __future__ import annotations

import string
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc_nulls_last,
    equal_null,
    lag,
    length,
    lower,
    octet_length,
    pmod,
    row_number,
    rpad,
    sha2,
    substring,
    translate,
    when,
)

from tillstar.llm.rows import get_shuffle_partitions, select_texts
from tillstar.llm.splitters import Splitters
from tillstar.scratch import checkpoint_as_parquet

_PREFIX_BYTES = 16
_KEEP_STRATEGIES = {
    "smallest": (F.min, asc_nulls_last),
    "largest": (F.max, desc_nulls_last),
}


def mark_exact_duplicates(
    documents_df: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    slices: int | None = None,
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 (of the normalised text) for each input row.

    Texts of any length are duplicates if they match after lower-casing A-Z; null text is treated as empty. Each group
    keeps exactly one row, with the smallest or largest id, even if that row is repeated. A null id is kept only if the
    group has no other id. Empty input produces empty output. `slices` defaults to the session's shuffle partitions.
    """
    id_agg, id_order = _KEEP_STRATEGIES[keep]
    sort_window = Window.partitionBy("slice").orderBy("content", id_order("doc_id"))
    starts_run = ~equal_null("content", lag("content").over(sort_window))
    flagged_df = _partition_by_slice(documents_df, slices).withColumns(
        {"starts_run": starts_run, "place": row_number().over(sort_window)}
    )
    # From here on, content is only needed for the first row of each salted run.
    flagged_df = flagged_df.withColumn(
        "content", when(col("starts_run") & col("is_spread"), col("content"))
    )

    cumulative_window = Window.partitionBy("slice").orderBy("place")
    run_window = Window.partitionBy("slice", "run")
    runs_df = flagged_df.withColumn(
        "run", count_if("starts_run").over(cumulative_window)
    ).withColumns(
        {
            "run_id": id_agg("doc_id").over(run_window),
            "run_size": count("*").over(run_window),
        }
    )
    runs_df = checkpoint_as_parquet(runs_df.drop("place", "is_spread"))

    content_window = Window.partitionBy("content")
    merged_runs_df = runs_df.filter(col("content").isNotNull()).select(
        "slice",
        "run",
        id_agg("run_id").over(content_window).alias("united_id"),
        F.sum("run_size").over(content_window).alias("united_size"),
    )
    keep_id = coalesce("united_id", "run_id")
    # A slice is bounded by two splitters, so at most two runs per slice are broadcast.
    return runs_df.join(broadcast(merged_runs_df), ["slice", "run"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("united_size", "run_size").alias("group_size"),
        (col("starts_run") & equal_null("doc_id", keep_id)).alias("kept"),
        "text_sha256",
    )


def _partition_by_slice(documents_df: DataFrame, slices: int | None) -> DataFrame:
    """Normalise each text to bytes, assign it a slice, and repartition to one slice per partition."""
    content_df = select_texts(documents_df).select(
        "doc_id", _lower_ascii(col("text")).cast("binary").alias("content")
    )
    content_df = content_df.withColumn("text_sha256", sha2("content", 256))
    # Splitters must stay short even for long texts, so the partition key is a fixed-length prefix plus the digest.
    prefix = rpad(F.hex(substring("content", 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0")
    keyed_df = content_df.withColumn("key", concat(prefix, "text_sha256"))

    slices = slices or get_shuffle_partitions(documents_df.sparkSession)
    splitters = Splitters.sample(keyed_df, "key", documents_df.count(), slices)
    bounds_df = keyed_df.withColumns(
        {"first": splitters.first_slice("key"), "last": splitters.last_slice("key")}
    )
    num_salt_buckets = col("last") - col("first") + 1
    assigned_df = bounds_df.select(
        *content_df.columns,
        (col("first") + pmod(F.hash("doc_id"), num_salt_buckets)).alias("slice"),
        (num_salt_buckets > 1).alias("is_spread"),
    )
    return assigned_df.repartitionById(splitters.slices, "slice")


def _lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text uses `lower`, which is equivalent and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)
