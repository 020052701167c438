"""Cluster near-duplicate documents with SuperMinHash signatures, LSH banding, exact verification and union-find.

Only the connected components are needed, not every edge, so a bucket is never expanded into all of its pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared with the bucket's first member. This resolves a cluster of close copies of any size.
3. A bucket is unresolved if its members still span several components, typically because they share boilerplate. Those
   documents go through an exact similarity join, where prefix filtering prunes any with enough unique text.

Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
)

from tillstar.llm import ragged
from tillstar.llm.rows import (
    hash_to_uniform,
    deduplicate_by_key,
    select_texts,
    filter_by_ids,
)
from tillstar.llm.superminhash import (
    hash_bands,
    compute_shingle_sets,
    compute_signatures,
)
from tillstar.llm.tasks import map_chunks
from tillstar.operators.components import find_connected_components
from tillstar.operators.joins import lookup_join
from tillstar.scratch import checkpoint_as_parquet

_FIRST_PIVOTS, _PIVOT_GROWTH = 64, 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. Documents match if their shingle sets' Jaccard similarity is at least `percent`.

    With the default bands, the probability that a pair shares no bucket is five in a million at exactly 80 percent
    similarity, and less than one in a hundred million at 85 percent.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    slots_per_band: int = 6


def mark_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with doc_id, n_shingles, component_id (the smallest id in its component) and kept.

    Texts are shingled without truncation. A text that is null or has no words matches nothing. Rows with a null id are
    dropped, and duplicate ids keep the text that sorts last. Empty input returns no rows.
    """
    texts = deduplicate_by_key(select_texts(documents))
    sketch_schema = (
        "doc_id long, n_shingles long, set_digest binary, buckets array<long>"
    )
    sketches = checkpoint_as_parquet(
        map_chunks(texts, partial(_sketch_chunk, similarity), sketch_schema)
    )
    by_digest = sketches.filter(col("n_shingles") > 0).groupBy("set_digest")

    representatives = by_digest.agg(
        F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")
    )
    members = checkpoint_as_parquet(_in_shared_buckets(representatives))
    candidates = filter_by_ids(texts, members.select("doc_id").distinct())
    sets = checkpoint_as_parquet(
        map_chunks(
            candidates,
            partial(_shingle_chunk, similarity),
            "doc_id long, shingles array<long>",
        )
    )

    candidate_pairs = members.filter(col("first") != col("doc_id")).select(
        "first", "doc_id"
    )
    components = find_connected_components(_verified(candidate_pairs, sets, similarity))
    unresolved = (
        _filter_multi_component_buckets(members.filter(col("size") > 2), components)
        .select("doc_id", "component")
        .distinct()
    )
    postings = _build_prefix_postings(sets.join(unresolved, "doc_id"), similarity)
    components = _merge_components_by_prefix(postings, components, sets, similarity)

    with_representative = lookup_join(
        sketches, by_digest.agg(F.min("doc_id").alias("node")), "set_digest"
    )
    with_component = lookup_join(
        with_representative.withColumn("node", coalesce("node", "doc_id")),
        components,
        "node",
    )
    component_id = coalesce("root", "node")
    return with_component.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def _sketch_chunk(similarity: SimilarityConfig, chunk: pa.RecordBatch) -> dict:
    shingles, offsets = compute_shingle_sets(chunk["text"], similarity.shingle_words)
    bucket_keys = hash_bands(
        compute_signatures(
            shingles, offsets, similarity.bands * similarity.slots_per_band
        ),
        similarity.bands,
    )
    return {
        "doc_id": chunk["doc_id"],
        "n_shingles": np.diff(offsets),
        "set_digest": [
            hashlib.sha256(shingles[start:end]).digest()
            for start, end in pairwise(offsets)
        ],
        "buckets": ragged.to_lists(
            bucket_keys.ravel().view(np.int64),
            np.arange(len(offsets)) * similarity.bands,
        ),
    }


def _shingle_chunk(similarity: SimilarityConfig, chunk: pa.RecordBatch) -> dict:
    shingles, offsets = compute_shingle_sets(chunk["text"], similarity.shingle_words)
    return {
        "doc_id": chunk["doc_id"],
        "shingles": ragged.to_lists(shingles.view(np.int64), offsets),
    }


def _in_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return (bucket, doc_id) rows for multi-member buckets, with each bucket's `size` and smallest id (`first`)."""
    members = sketches.select("doc_id", explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("size"), F.min("doc_id").alias("first")
    )
    return lookup_join(members, bucket_stats.filter(col("size") > 1), "bucket", "inner")


def _filter_multi_component_buckets(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of buckets that span several components, each with its `component`.

    `majority` is the component with the most members in the bucket, and `outsiders` counts all other members.
    """
    with_component = lookup_join(
        members, components.toDF("doc_id", "component"), "doc_id"
    )
    with_component = with_component.withColumn(
        "component", coalesce("component", "doc_id")
    )
    bucket_stats = (
        with_component.groupBy("bucket", "component").count().groupBy("bucket")
    )
    bucket_stats = bucket_stats.agg(
        max_by("component", struct("count", "component")).alias("majority"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return lookup_join(
        with_component, bucket_stats.filter(col("outsiders") > 0), "bucket", "inner"
    )


def _build_prefix_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index on rare shingles in which any matching pair from different components shares a bucket.

    Shingles found in only one component cannot contribute to such a match and are dropped. The rest are sorted rarest
    first. A match needs `percent` of a document's shingles, so the suffix starting at the pair's first common shingle
    must hold at least that many. The suffix length also gives `reach`, an upper bound on the other document's set size.
    """
    doc_shingles = sets.select(
        "doc_id",
        "component",
        size("shingles").alias("n"),
        explode("shingles").alias("bucket"),
    )
    shingle_stats = doc_shingles.groupBy("bucket").agg(
        count("*").alias("frequency"),
        (F.min("component") < F.max("component")).alias("is_shared"),
    )
    sorted_shingles = lookup_join(
        doc_shingles, shingle_stats.filter("is_shared"), "bucket", "inner"
    ).groupBy("doc_id", "n")
    sorted_shingles = sorted_shingles.agg(
        sort_array(collect_list(struct("frequency", "bucket")))["bucket"].alias(
            "buckets"
        )
    )

    postings = sorted_shingles.select(
        "doc_id",
        "n",
        size("buckets").cast("long").alias("shared"),
        posexplode("buckets").alias("place", "bucket"),
    )
    suffix_length = col("shared") - col("place")
    percent = similarity.percent
    max_match_size = floor(suffix_length * (100 + percent) / percent) - col("n")
    prefix_postings = postings.filter(
        100 * suffix_length >= percent * col("n").cast("long")
    )
    return prefix_postings.select(
        "bucket", "doc_id", "n", max_match_size.alias("reach")
    )


def _merge_components_by_prefix(
    postings: DataFrame,
    components: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Merge all components connected by a matching pair within a bucket of `postings`.

    Such a pair includes a member outside the bucket's majority component. Each pass samples some of these as pivots,
    compares them with the rest of their buckets, then removes them. Members of merged components are not compared with
    each other again, and later passes use more pivots.
    """
    columns = postings.columns
    num_pivots = _FIRST_PIVOTS
    is_minority = col("component") != col("majority")
    while True:
        is_pivot = is_minority & (
            hash_to_uniform("doc_id") * col("outsiders") < num_pivots
        )
        members = checkpoint_as_parquet(
            _filter_multi_component_buckets(postings, components).withColumn(
                "is_pivot", is_pivot
            )
        )
        max_minority_count = members.agg(F.max("outsiders")).first()[0]
        if max_minority_count is None:
            return components

        join_condition = expr(
            "a.bucket = b.bucket AND a.component != b.component AND a.n <= b.reach AND b.n <= a.reach"
        )
        pairs = (
            members.filter("is_pivot")
            .alias("a")
            .join(members.alias("b"), join_condition)
            .select("a.doc_id", "b.doc_id")
        )
        edges = checkpoint_as_parquet(_verified(pairs, sets, similarity))
        if edges.count():
            components = find_connected_components(components.union(edges))
        if max_minority_count <= num_pivots:
            return components
        postings = members.filter(
            ~col("is_pivot") & (col("outsiders") > num_pivots)
        ).select(*columns)
        num_pivots *= _PIVOT_GROWTH


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct id pairs whose full shingle sets meet the Jaccard similarity threshold."""
    ordered_pairs = pairs.toDF("one", "other").select(
        least("one", "other"), greatest("one", "other")
    )
    with_sets = lookup_join(
        ordered_pairs.toDF("low", "high").distinct(),
        sets.toDF("low", "low_set"),
        "low",
        "inner",
    )
    with_sets = lookup_join(with_sets, sets.toDF("high", "high_set"), "high", "inner")
    intersection_size = size(array_intersect("low_set", "high_set")).cast("long")
    total_size = (size("low_set") + size("high_set")).cast("long")
    return with_sets.filter(
        (100 + similarity.percent) * intersection_size
        >= similarity.percent * total_size
    ).select("low", "high")
