"""Corpus preprocessing pipeline: language ID, toxicity filtering, exact and near deduplication, sequence packing.

Each stage takes `(spark, docs, sf_dir)` and processes the output of the previous stage. Models are trained on the
`documents` and `labels` tables in `sf_dir`. The first four stages only filter rows and preserve all input columns,
regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.llm.exact_duplicates import mark_exact_duplicates
from tillstar.llm.language import LanguageIdentifier
from tillstar.llm.near_duplicates import mark_near_duplicates
from tillstar.llm.packing import pack_documents
from tillstar.llm.queries import WORD_TOKENIZER, read_table, resolve_tokenizer_path
from tillstar.llm.rows import deduplicate_by_key, exclude_by_ids
from tillstar.llm.toxicity import TOXICITY_THRESHOLD, ToxicityScorer
from tillstar.scratch import checkpoint_as_parquet


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no confident language prediction."""
    identifier = LanguageIdentifier.fit(read_table(spark, sf_dir, "documents"))
    return docs.filter(~identifier.verdict("text")["rejected"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. Null text is scored as an empty string."""
    scorer = ToxicityScorer.fit(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return docs.filter(scorer.score("text") < TOXICITY_THRESHOLD)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop null IDs and keep one row per ID, then deduplicate by text, keeping the smallest ID."""
    docs = deduplicate_by_key(docs)
    return exclude_by_ids(docs, mark_exact_duplicates(docs).filter(~col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop null IDs and keep one row per ID, then keep the smallest ID in each near-duplicate group."""
    docs = deduplicate_by_key(docs)
    return exclude_by_ids(docs, mark_near_duplicates(docs).filter(~col("kept")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, one row per piece with its token IDs. Null text is treated as empty."""
    return pack_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("language_id", keep_identified_languages),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_as_parquet(stage(spark, docs, sf_dir))
    return docs
