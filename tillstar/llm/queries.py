"""Queries that run each operator with its production parameters on full tables in a Parquet directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    equal_null,
    lit,
    octet_length,
    sha2,
    size,
)

from tillstar.llm import warc
from tillstar.llm.archive import archive_pages, read_archive
from tillstar.llm.byte_bpe import ByteBpe, encode_texts
from tillstar.llm.exact_duplicates import mark_exact_duplicates
from tillstar.llm.language import LanguageIdentifier
from tillstar.llm.language_model import score_documents
from tillstar.llm.near_duplicates import SimilarityConfig, mark_near_duplicates
from tillstar.llm.neighbours import find_nearest_neighbours
from tillstar.llm.packing import pack_documents
from tillstar.llm.toxicity import TOXICITY_THRESHOLD, ToxicityScorer
from tillstar.scratch import resolve_work_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_multi_50k.tiktoken"

_NUM_FOLDS = 5
_QUERY_ID_MODULUS = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int) -> Column:
    """Return a predicate selecting one of five folds by `doc_id` hash, used to hold out documents for evaluation."""
    return equal_null(crc32(col("doc_id").cast("string")) % _NUM_FOLDS, lit(fold))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % _QUERY_ID_MODULUS == 0)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return one row per piece, with a checksum of its token ids."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 80% of the documents and predict the language of every document."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(0)
    prediction = LanguageIdentifier.fit(documents.filter(~held_out)).verdict("text")
    classified = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    )
    return classified.select("doc_id", "held_out", "verdict.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity scorer on the labels of 80% of the documents and score every document."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(0)
    scorer = ToxicityScorer.fit(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), scorer.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents that share at least 80% of their four-word shingles."""
    return mark_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def archived_pages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC records, then read them back and return each record's metadata."""
    path = resolve_work_folder(spark, work_dir)
    archive_pages(read_table(spark, data_dir, "pages"), path)
    return read_archive(spark, path).select(
        warc.extract_page_id("WARC-Record-ID").alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        warc.field("WARC-Type").alias("record_type"),
        warc.extract_page_id("WARC-Refers-To").alias("refers_to"),
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip documents through byte-level BPE, returning token counts and digests of the ids and decoded text."""
    tokenizer = ByteBpe.from_file(resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return encode_texts(
        read_table(spark, data_dir, "documents"), tokenizer, decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Train a language model on 80% of the documents, then score every document with it and by word frequency."""
    tokenizer = ByteBpe.from_file(resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return score_documents(
        read_table(spark, data_dir, "documents"), in_fold(1), tokenizer
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, treating the document with the largest id in each group as canonical."""
    return mark_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )
