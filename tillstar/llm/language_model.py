"""Train a causal self-attention language model on a corpus and use it to score each document.

Texts are encoded to subword ids once. Training covers all training documents in a few passes over disjoint subsets:
each task trains a copy of the current model on its own partition, and Spark averages the parameters, weighted by token
count. A failed task is simply retried from the initial weights of its pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, make_valid_utf8

from tillstar.llm import ragged
from tillstar.llm.adam import Adam
from tillstar.llm.attention import AttentionModel, ModelShape, ContextWindows
from tillstar.llm.byte_bpe import ByteBpe
from tillstar.llm.pretokenizer import split_pieces
from tillstar.llm.rows import hash_to_uniform, deduplicate_by_key
from tillstar.llm.tasks import iter_chunks, map_chunks, broadcast_model
from tillstar.llm.unigram import (
    WORD_STATS_SCHEMA,
    CommonWords,
    UnigramModel,
    split_lowercase_words,
)
from tillstar.llm.words import CachedEncoder, Words
from tillstar.scratch import checkpoint_as_parquet

_WINDOWS_PER_STEP, _WINDOWS_AT_ONCE = 1024, 4096
_TOKENS_PER_TASK = 6_000_000
_NUM_WEIGHT_COLUMNS = 16


@dataclass(frozen=True)
class TrainingSchedule:
    """Training schedule in which each pass doubles the number of documents and halves the learning rate.

    A corpus with fewer than `min_tokens` tokens is repeated, up to `max_repeats` times.
    """

    passes: int = 4
    rate: float = 0.03
    min_tokens: int = 8_000_000
    max_repeats: int = 8


def score_documents(
    documents: DataFrame,
    held_out: Column,
    vocabulary: ByteBpe,
    shape: ModelShape = ModelShape(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> DataFrame:
    """Return one row per document with doc_id, held_out, the columns of `UnigramModel.scores`, and `score`.

    `score` is the model's log10 probability of the text's words (with A-Z lowercased) and the end-of-text symbol. The
    model is trained on every document for which `held_out` is not true, and stays untrained if there are none.

    Null texts are treated as empty. Each text is scored without truncation and independently of adjacent rows. Rows
    with a null id are dropped, and duplicate ids keep the text that sorts last. Empty input returns no rows.
    """
    texts = documents.select(
        col("doc_id").cast("long"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
        coalesce(held_out, lit(False)).alias("held_out"),
    )
    texts = deduplicate_by_key(texts)
    unigram_model = UnigramModel.count(texts.filter(~col("held_out")))
    encoder = _SubwordEncoder(vocabulary)
    # Skip compression: packed ids barely compress and are re-read on every pass.
    encoded = checkpoint_as_parquet(
        _encode(texts, unigram_model.common, encoder), compression="none"
    )
    broadcast_scorer = broadcast_model(
        texts.sparkSession,
        _train(encoded.filter(~col("held_out")), encoder, shape, schedule),
    )

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        return {
            "doc_id": chunk["doc_id"],
            "held_out": chunk["held_out"],
            "score": broadcast_scorer.value.score(chunk["ids"]),
        }

    schema = "doc_id long, held_out boolean, score double"
    scores = map_chunks(
        encoded.select("doc_id", "held_out", "ids"), score_chunk, schema, sized_by="ids"
    )
    baseline_scores = unigram_model.scores(encoded)
    return baseline_scores.join(scores, "doc_id").select(
        "doc_id", "held_out", *baseline_scores.columns[1:], "score"
    )


def _encode(
    texts: DataFrame, common_words: CommonWords, encoder: _SubwordEncoder
) -> DataFrame:
    """Compute the unigram baseline's word statistics and the model's subword `ids`, splitting each text only once."""
    broadcast_state = broadcast_model(texts.sparkSession, (common_words, encoder))

    def encode_chunk(chunk: pa.RecordBatch) -> dict:
        (common_words, encoder), words = broadcast_state.value, split_lowercase_words(
            chunk["text"]
        )
        passthrough_columns = {"doc_id": chunk["doc_id"], "held_out": chunk["held_out"]}
        return (
            passthrough_columns
            | {"ids": encoder.ids(words)}
            | common_words.tally(words)
        )

    return map_chunks(
        texts,
        encode_chunk,
        f"doc_id long, held_out boolean, ids binary, {WORD_STATS_SCHEMA}",
    )


class _SubwordEncoder:
    """Encodes each word with a single leading space, so the original whitespace does not affect the score."""

    def __init__(self, vocabulary: ByteBpe):
        self._vocabulary = vocabulary
        self.size = vocabulary.size
        self.id_type = np.min_scalar_type(vocabulary.size)

    def ids(self, words: Words) -> pa.BinaryArray:
        ids, offsets = self._cache.per_text(words)
        return ragged.to_bytes(ids.astype(self.id_type), offsets)

    @cached_property
    def _cache(self) -> CachedEncoder:
        return CachedEncoder(self._encode_words)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        pieces = split_pieces(pc.binary_join_element_wise("", words, " "))
        ids, piece_offsets = ragged.from_lists(
            self._vocabulary.merge(pieces.distinct).take(pieces.index)
        )
        return ragged.to_lists(ids, piece_offsets[pieces.offsets])


@dataclass(frozen=True)
class _Scorer:
    """A model and its symbol table: one symbol per subword seen in training, plus end-of-text and out-of-vocabulary."""

    model: AttentionModel
    id_type: np.dtype
    symbol_of_id: np.ndarray
    end: int
    unseen: int

    @classmethod
    def initial(
        cls,
        id_counts: np.ndarray,
        num_documents: int,
        id_type: np.dtype,
        shape: ModelShape,
    ) -> _Scorer:
        seen_ids = np.flatnonzero(id_counts)
        counts = np.r_[id_counts[seen_ids], num_documents, 0]
        order = np.argsort(-counts, kind="stable")
        *symbols, end_symbol, oov_symbol = np.argsort(order)
        symbol_of_id = np.full(
            len(id_counts), oov_symbol, np.min_scalar_type(len(counts))
        )
        symbol_of_id[seen_ids] = symbols
        return cls(
            AttentionModel.initial(counts[order], shape),
            id_type,
            symbol_of_id,
            end_symbol,
            oov_symbol,
        )

    def windows(self, ids: pa.BinaryArray) -> ContextWindows:
        values, offsets = ragged.from_bytes(ids, self.id_type)
        return ContextWindows.cut(
            self.symbol_of_id.take(values), offsets, self.end, self.model.shape
        )

    def score(self, ids: pa.BinaryArray) -> np.ndarray:
        windows = self.windows(ids)
        log_probs = np.concatenate(
            [
                self.model.log_probabilities(batch)
                for batch in windows.batches(_WINDOWS_AT_ONCE)
            ]
        )
        oov_counts = np.count_nonzero(
            windows.symbols[:, -self.model.shape.stride :] == self.unseen, axis=1
        )
        log_probs -= oov_counts * math.log(
            max(np.count_nonzero(self.symbol_of_id == self.unseen), 1)
        )
        return np.bincount(windows.texts, log_probs) / math.log(10)


def _train(
    train_df: DataFrame,
    encoder: _SubwordEncoder,
    shape: ModelShape,
    schedule: TrainingSchedule,
) -> _Scorer:
    id_counts = _count_ids(train_df, encoder.id_type, encoder.size)
    num_documents = train_df.count()
    scorer = _Scorer.initial(id_counts, num_documents, encoder.id_type, shape)
    num_tokens = int(id_counts.sum()) + num_documents
    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    repeats = min(schedule.min_tokens // (num_tokens + 1) + 1, schedule.max_repeats)
    total_buckets = 2**schedule.passes - 1
    hash_position = 1 + hash_to_uniform("doc_id") * total_buckets
    for pass_buckets in (2**pass_index for pass_index in range(schedule.passes)):
        # Longer tasks lose less to parameter averaging, but more work must be redone if an executor fails.
        num_tasks = num_cores * (
            num_tokens * pass_buckets // (total_buckets * num_cores * _TOKENS_PER_TASK)
            + 1
        )
        pass_df = (
            train_df.filter(
                (hash_position >= pass_buckets) & (hash_position < 2 * pass_buckets)
            )
            .select("ids")
            .coalesce(num_tasks)
        )
        scorer = _train_pass(pass_df, scorer, schedule.rate / pass_buckets, repeats)
    return scorer


def _count_ids(encoded: DataFrame, id_type: np.dtype, vocab_size: int) -> np.ndarray:
    def count_chunk_ids(chunk: pa.RecordBatch) -> dict:
        counts = np.bincount(ragged.from_bytes(chunk["ids"], id_type)[0])
        return {"id": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_chunks(
        encoded.select("ids"), count_chunk_ids, "id long, count long", sized_by="ids"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _train_pass(
    pass_df: DataFrame, scorer: _Scorer, learning_rate: float, repeats: int
) -> _Scorer:
    """Train a copy of the model on each partition and average the weights by token count.

    The weights are split across several `lane_*` columns, which Spark sums much faster than the equivalent extra rows.
    """
    broadcast_scorer = broadcast_model(pass_df.sparkSession, scorer)
    weight_columns = [f"lane_{i}" for i in range(_NUM_WEIGHT_COLUMNS)]
    column_length = math.ceil(len(scorer.model.flat()) / _NUM_WEIGHT_COLUMNS)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast_scorer.value.model.with_flat(
            broadcast_scorer.value.model.flat()
        )
        optimiser = Adam(model.weights)
        rng = np.random.default_rng(0)
        num_tokens = 0
        for chunk in iter_chunks(batches, "ids"):
            windows = broadcast_scorer.value.windows(chunk["ids"])
            num_tokens += windows.lengths.sum()
            for _ in range(repeats):
                for batch in windows.batches(_WINDOWS_PER_STEP, rng):
                    optimiser.step(model.gradients(batch), learning_rate)
                    model.clip_outputs()
        if num_tokens:
            scaled_weights = np.resize(
                model.flat() * np.float64(num_tokens),
                (len(weight_columns), column_length),
            )
            metadata_columns = {
                "place": np.arange(column_length),
                "tokens": np.full(column_length, num_tokens),
            }
            yield pa.record_batch(
                metadata_columns | dict(zip(weight_columns, scaled_weights))
            )

    partition_weights = pass_df.mapInArrow(
        train_partition,
        ", ".join(
            [
                "place long",
                "tokens long",
                *(f"{column} double" for column in weight_columns),
            ]
        ),
    )
    weighted_means = (
        expr(f"sum({column}) / sum(tokens) AS {column}") for column in weight_columns
    )
    averaged = (
        partition_weights.groupBy("place")
        .agg(*weighted_means)
        .toArrow()
        .sort_by("place")
    )
    flat_weights = np.concatenate(
        [averaged[column].to_numpy() for column in weight_columns]
    ).astype(np.float32)
    return (
        replace(scorer, model=scorer.model.with_flat(flat_weights))
        if len(averaged)
        else scorer
    )
