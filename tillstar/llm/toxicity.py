"""Toxicity scoring with a factorization machine over hashed terms.

A term is a lowercased run of letters or its stem, a short prefix shared by inflected forms. Features are binary (term
presence), so an insult is not diluted in a long text. Spark hashes and counts the terms in a bounded sample of labelled
documents, and the model is trained on all of them. Each individually informative term gets a dedicated feature, so it
does not share a bucket with harmless terms. All other terms are hashed into a fixed number of shared buckets.
Scoring requires no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    log,
    make_valid_utf8,
    when,
)

from tillstar.llm import ragged
from tillstar.llm.factorization import (
    FactorizationMachine,
    SparseBinaryMatrix,
    TrainingConfig,
)
from tillstar.llm.rows import hash_to_uniform, select_texts
from tillstar.llm.tasks import map_chunks, broadcast_model, make_text_udf
from tillstar.llm.words import CachedEncoder, hash_strings, split_words
from tillstar.scratch import checkpoint_as_parquet

TOXICITY_THRESHOLD = 0.5

# Weight scale for terms that are uninformative on their own. They may still matter in pairwise interactions.
_MIN_SCALE = 0.05
_STEM_LENGTH = 5
_NUM_HASHED_FEATURES = 2**18


@dataclass
class ToxicityScorer:
    """Toxicity classifier backed by a factorization machine.

    `terms` holds the sorted hashes of the informative terms. The features of `machine` are the shared hash buckets,
    followed by one feature per informative term.
    """

    terms: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityScorer:
        """Train on the full text of up to `max_examples` documents labelled 0 or 1 in `labels` (doc_id, toxic).

        Collects four bytes per distinct feature per example to the driver. Null ids and labels are ignored, and a
        document with conflicting labels counts as toxic. With no training examples, nothing is predicted to be toxic.
        """
        examples = checkpoint_as_parquet(
            _build_training_examples(documents, labels, max_examples)
        )
        terms, scales = _select_informative_terms(examples)
        scales = np.r_[np.full(_NUM_HASHED_FEATURES, _MIN_SCALE), scales]

        def pack_features(chunk: pa.RecordBatch) -> dict:
            features = ragged.distinct(*_map_hashes_to_features(chunk["terms"], terms))
            return {"toxic": chunk["toxic"], "features": ragged.to_bytes(*features)}

        packed = map_chunks(
            examples, pack_features, "toxic int, features binary", sized_by="terms"
        )
        sample = packed.toArrow().sort_by(
            [("features", "ascending"), ("toxic", "ascending")]
        )
        feature_matrix = SparseBinaryMatrix(
            *ragged.from_bytes(sample["features"].combine_chunks(), np.int32),
            len(scales),
        )
        return cls(
            terms,
            FactorizationMachine.fit(
                feature_matrix, sample["toxic"].to_numpy(), scales, config
            ),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic. Text is never truncated, and null is treated as empty."""
        return make_text_udf(self, "double")(text)

    def __call__(self, texts: pa.StringArray) -> pa.DoubleArray:
        features = ragged.distinct(
            *self._features_of_words.per_text(split_words(texts))
        )
        return pa.array(
            self.machine.probabilities(
                SparseBinaryMatrix(*features, len(self.machine.scales))
            )
        )

    @cached_property
    def _features_of_words(self) -> CachedEncoder:
        return CachedEncoder(
            lambda words: ragged.to_lists(
                *_map_hashes_to_features(hash_terms(words), self.terms)
            )
        )


def hash_terms(words: pa.StringArray) -> pa.ListArray:
    """Return the 32-bit term hashes for each word: one for every run of letters and one for its stem."""
    parts = pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM]+")
    is_nonempty = pc.binary_length(parts.flatten()).to_numpy() > 0
    tokens = parts.flatten().filter(is_nonempty)
    hashes = np.c_[
        hash_strings(tokens),
        hash_strings(pc.utf8_slice_codeunits(tokens, 0, _STEM_LENGTH)),
    ]
    return ragged.to_lists(
        hashes.astype(np.int32).ravel(),
        2 * ragged.lengths_to_offsets(is_nonempty)[parts.offsets.to_numpy()],
    )


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the label and distinct term hashes of each sampled document."""
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .filter(col("toxic").isin(0, 1))
        .dropna()
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = valid_labels.orderBy(hash_to_uniform("doc_id")).limit(max_examples)
    encoder = broadcast_model(documents.sparkSession, CachedEncoder(hash_terms))

    def extract_distinct_terms(chunk: pa.RecordBatch) -> dict:
        terms = ragged.distinct(*encoder.value.per_text(split_words(chunk["text"])))
        return {"toxic": chunk["toxic"], "terms": ragged.to_lists(*terms)}

    texts = (
        select_texts(documents)
        .join(broadcast(sample), "doc_id")
        .withColumn("text", make_valid_utf8("text"))
    )
    return map_chunks(texts, extract_distinct_terms, "toxic int, terms array<int>")


def _select_informative_terms(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of all terms whose scale exceeds `_MIN_SCALE`, along with their scales.

    The scale is 1 when a term's association with the label is stronger than any term would reach by chance.
    """
    total_count, toxic_count = examples.agg(
        count("*"), count_if(col("toxic") == 1)
    ).first()
    counts = examples.select("toxic", explode("terms").alias("term")).groupBy("term")
    counts = counts.agg(
        count("*").alias("having"), F.sum("toxic").alias("toxic_having")
    )
    counts = checkpoint_as_parquet(
        counts.filter(col("having") > 1).withColumn(
            "evidence", _g_statistic(total_count, toxic_count)
        )
    )

    significance_threshold = 2 * math.log(counts.count() + 2)
    scaled = counts.select(
        "term",
        least((col("evidence") / significance_threshold) ** 3, lit(1.0)).alias("scale"),
    )
    informative_terms = (
        scaled.filter(col("scale") > _MIN_SCALE).toArrow().sort_by("term")
    )
    return informative_terms["term"].to_numpy(), informative_terms["scale"].to_numpy()


def _g_statistic(total_count: int, toxic_count: int) -> Column:
    """Return the G-test (likelihood-ratio) statistic for independence between term presence and the toxic label."""
    doc_freq = col("having")
    toxic_doc_freq = col("toxic_having")
    cells = [
        (toxic_doc_freq, doc_freq, toxic_count),
        (doc_freq - toxic_doc_freq, doc_freq, total_count - toxic_count),
        (toxic_count - toxic_doc_freq, total_count - doc_freq, toxic_count),
        (
            total_count - toxic_count - doc_freq + toxic_doc_freq,
            total_count - doc_freq,
            total_count - toxic_count,
        ),
    ]
    return 2 * sum(
        when(
            observed > 0,
            observed * log(observed * total_count / (row_total * col_total)),
        ).otherwise(0)
        for observed, row_total, col_total in cells
    )


def _map_hashes_to_features(
    hashes: pa.ListArray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each hash to a feature index: a dedicated feature if it is in `terms`, otherwise a shared hash bucket."""
    values, offsets = ragged.from_lists(hashes)
    features = values % _NUM_HASHED_FEATURES
    is_informative = np.isin(values, terms)
    features[is_informative] = _NUM_HASHED_FEATURES + np.searchsorted(
        terms, values[is_informative]
    )
    return features, offsets
