"""Unigram text scoring, used as the baseline for language model evaluation.

Word counts are computed over all training documents and kept in a DataFrame. A bounded number of the most frequent
words are broadcast for map-side lookup. Only the remaining rare words are joined, so that join has no hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    zeroifnull,
)

from tillstar.llm import ragged
from tillstar.llm.tasks import iter_chunks, ship_package
from tillstar.llm.words import WordIndex, Words, split_words
from tillstar.operators.joins import lookup_join
from tillstar.scratch import checkpoint_as_parquet

BROADCAST_WORDS = 2**20
WORD_STATS_SCHEMA = (
    "n_words long, n_common long, common_logs double, rare_words array<string>"
)

_MAX_BROADCAST_WORD_LENGTH = 32
_COUNT_CHUNK_BYTES = 8 * 2**20
_SMOOTHING = 0.5


def split_lowercase_words(texts: pa.StringArray) -> Words:
    return split_words(pc.ascii_lower(texts))


@dataclass(frozen=True)
class CommonWords:
    """The broadcast vocabulary and the log10 of each word's smoothed count."""

    words: WordIndex
    logs: np.ndarray

    def tally(self, words: Words) -> dict:
        """Compute the `WORD_STATS_SCHEMA` columns per text: word count, common-word totals and the rare words."""
        vocab_indices = self.words.places_of(words.distinct, words.hashes)
        log_counts = np.zeros(len(vocab_indices))
        log_counts[vocab_indices >= 0] = self.logs[vocab_indices[vocab_indices >= 0]]
        log_sums = np.add.reduceat(
            np.append(log_counts.take(words.index), 0), words.offsets[:-1]
        )
        rare_positions = np.flatnonzero((vocab_indices < 0).take(words.index))
        rare_offsets = np.searchsorted(rare_positions, words.offsets)
        return {
            "n_words": np.diff(words.offsets),
            "n_common": np.diff(words.offsets - rare_offsets),
            "common_logs": np.where(np.diff(words.offsets) > 0, log_sums, 0),
            "rare_words": ragged.to_lists(
                words.distinct.take(words.index[rare_positions]), rare_offsets
            ),
        }


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model whose tokens are ASCII-lowercased words plus one end-of-text token per text."""

    common: CommonWords
    rare: DataFrame
    different_words: int
    all_words: int
    ends: int

    @classmethod
    def count(cls, train_df: DataFrame) -> UnigramModel:
        ship_package(train_df.sparkSession)
        counts = train_df.select("text").mapInArrow(
            _count_words, "word string, count long"
        )
        counts = checkpoint_as_parquet(
            counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        vocab_size, total_words, min_count = _summarise_counts(counts, BROADCAST_WORDS)

        is_common = (col("count") >= min_count) & (
            octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
        )
        common_counts = counts.filter(is_common).toArrow()
        log_counts = np.log10(common_counts["count"].to_numpy() + _SMOOTHING)
        common = CommonWords(
            WordIndex(common_counts["word"].combine_chunks()), log_counts
        )
        return cls(
            common, counts.filter(~is_common), vocab_size, total_words, train_df.count()
        )

    def scores(self, word_stats: DataFrame) -> DataFrame:
        """Score each document, returning doc_id, n_tokens, n_known, train_tokens and base_score.

        `word_stats` must have a unique doc_id and the `WORD_STATS_SCHEMA` columns. The score is the sum of log10
        probabilities, with additive smoothing of 0.5 and one vocabulary slot reserved for unknown tokens.
        """
        rare = lookup_join(
            word_stats.select("doc_id", explode("rare_words").alias("word")),
            self.rare,
            "word",
        )
        rare = rare.groupBy("doc_id").agg(
            F.count("count").alias("n_rare"),
            F.sum(log10(zeroifnull("count") + _SMOOTHING)).alias("rare_logs"),
        )
        num_tokens = col("n_words") + 1
        has_end_token = int(self.ends > 0)
        log_sum = (
            col("common_logs")
            + zeroifnull("rare_logs")
            + math.log10(self.ends + _SMOOTHING)
        )
        smoothed_total = (
            self.all_words
            + self.ends
            + _SMOOTHING * (self.different_words + has_end_token + 1)
        )
        return word_stats.join(rare, "doc_id", "left").select(
            "doc_id",
            num_tokens.alias("n_tokens"),
            (col("n_common") + zeroifnull("n_rare") + has_end_token).alias("n_known"),
            lit(self.all_words + self.ends).cast("long").alias("train_tokens"),
            (log_sum - num_tokens * math.log10(smoothed_total)).alias("base_score"),
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words per chunk. This needs little memory, so larger chunks are used to leave fewer rows to aggregate."""
    for chunk in iter_chunks(batches, size=_COUNT_CHUNK_BYTES):
        words = split_lowercase_words(chunk["text"])
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.index)}
        )


def _summarise_counts(counts: DataFrame, max_words: int) -> tuple[int, int, int]:
    """Return the vocabulary size, the total word count, and a count threshold that at most `max_words` words meet."""
    histogram = counts.groupBy(floor(4 * log2("count"))).agg(
        F.max("count"), F.count("*"), F.sum("count")
    )
    vocab_size, total_words, min_count = 0, 0, 1
    for _, bucket_max, bucket_size, bucket_total in sorted(
        histogram.collect(), reverse=True
    ):
        vocab_size = vocab_size + bucket_size
        total_words = total_words + bucket_total
        if vocab_size > max_words:
            min_count = max(min_count, bucket_max + 1)
    return vocab_size, total_words, min_count
