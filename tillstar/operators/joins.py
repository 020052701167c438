"""Skew-tolerant joins that broadcast only data whose size is measured or bounded."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    equal_null,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from tillstar.scratch import checkpoint_rows

# Up to this ratio of existing rows to batch rows, shuffling them costs little more than shuffling the batch.
_LONG_HISTORY_FACTOR = 4

# Maximum Bloom filter size in 64-bit words. Ten million keys set a seventh of the bits.
_SIEVE_WORDS = 2**20

_BYTES_PER_FIELD = 8
_SIZE_UNITS = ("", "k", "m", "g", "t", "p")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a `lookup` table with one row per key, using null-safe equality.

    Spark broadcasts `lookup` if it estimates it to be small. Otherwise AQE splits skewed partitions, which it can do
    only if the join has its own shuffles. A plain equality would reuse the shuffle of an adjacent aggregation on the
    same key and leave the hot key in one task; null-safe equality is partitioned differently.
    """
    keys = [on] if isinstance(on, str) else on
    aliases = {key: f"_entry_{key}" for key in keys}
    join_conditions = [equal_null(key, alias) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame if its measured size is within the session's threshold.

    Spark assumes that anything derived from a large table is large, and learns the actual size only after shuffling
    both sides of the join. A DataFrame over the threshold is returned unchanged and falls back to a shuffle join.
    """
    return broadcast(df) if is_broadcastable(df) else df


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a checkpointed DataFrame's measured size is within the session's broadcast threshold."""
    return _fits_broadcast(df.sparkSession, df.agg(_total_bytes(df)).first()[0])


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches for `keys` and definite non-matches.

    Each key sets one bit in a bounded-size Bloom filter, which is broadcast. The false positive rate grows with the
    number of keys, so possible matches still need an exact check. Each output scans `rows` separately.
    """
    key_hash = xxhash64(*(col(key.name).cast(key.dataType) for key in keys.schema))
    word_index = pmod(shiftright(key_hash, 6), _SIEVE_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, 64).cast("int")
    )
    bloom_filter = checkpoint_rows(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = zeroifnull(col("_bits").bitwiseAND(bit_mask)) != 0
    return joined.filter(may_match).select(*rows.columns), joined.filter(
        ~may_match
    ).select(*rows.columns)


def prefilter_by_batch_keys(
    existing: DataFrame, batch: DataFrame, key: str, bucket: Column
) -> DataFrame:
    """Filter `existing`, without shuffling it, to a superset of the rows whose `key` appears in `batch`.

    Transaction ids and keys increase over time, so the batch's key range lets Parquet statistics skip older files.
    If the batch's keys fit within the broadcast threshold, a semi join also filters the remaining rows during the scan.

    A single correction to an old row can make a large batch span the entire history, even though most of its keys are
    new. In that case, the keys are first reduced to those whose `bucket` (a coarser key) contains existing rows.
    """
    spark = existing.sparkSession
    keys = batch.select(key).dropna()
    min_key, max_key, count, size = keys.agg(
        F.min(key), F.max(key), F.count("*"), _total_bytes(keys)
    ).first()
    candidates = existing.filter(col(key).between(lit(min_key), lit(max_key)))

    if (
        not _fits_broadcast(spark, size)
        and candidates.count() > _LONG_HISTORY_FACTOR * count
    ):
        buckets = candidates.select(bucket.alias("_stretch")).distinct()
        keys = checkpoint_rows(
            lookup_join(
                keys.withColumn("_stretch", bucket), buckets, "_stretch", "left_semi"
            ).select(key)
        )
        size = keys.agg(_total_bytes(keys)).first()[0]

    if not _fits_broadcast(spark, size):
        return candidates
    return candidates.join(broadcast(keys), key, "left_semi").select(*existing.columns)


def _total_bytes(rows: DataFrame) -> Column:
    """Build an aggregate that estimates in-memory size: 8 bytes per row and per field, plus variable-length values."""
    size_exprs = [str(_BYTES_PER_FIELD * (len(rows.columns) + 1))]
    for name, data_type in rows.dtypes:
        if data_type.startswith(("string", "binary", "struct", "array", "map")):
            size_exprs.append(f"coalesce(octet_length(string(`{name}`)), 0)")
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def _fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether `size` bytes fit the session's broadcast threshold. Zero fits even if broadcasting is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return size <= max(int(number), 0) * 1024 ** _SIZE_UNITS.index(unit)
