"""Test SuperMinHash against its definition, and near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    run_reference_sql,
    create_documents_df,
    generate_text,
    words,
)
from tests.support import assert_same_rows, to_sorted_tuples
from tillstar.llm import near_duplicates, ragged
from tillstar.llm.near_duplicates import SimilarityConfig, mark_near_duplicates
from tillstar.llm.queries import near_duplicate_groups
from tillstar.llm.superminhash import draw_for_rank, compute_signatures


def brute_force_near_duplicates(texts: list[str], shingle_size: int = 5) -> list[tuple]:
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        {
            tuple(doc[i : i + shingle_size])
            for i in range(max(len(doc) - shingle_size + 1, 1))
        }
        for doc in tokenized
    ]
    roots = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def test_early_stopping_matches_full_permutation_signatures():
    set_sizes, num_slots = [1, 0, 2, 7, 60], 12
    elements = np.random.default_rng(0).integers(
        2**64, size=sum(set_sizes), dtype=np.uint64
    )
    offsets = ragged.lengths_to_offsets(np.array(set_sizes))
    expected = np.full((len(set_sizes), num_slots), 2**64 - 1, np.uint64)
    for element, set_id in zip(elements, ragged.offsets_to_segment_ids(offsets)):
        perm = list(range(num_slots))
        for rank in range(num_slots):
            (fraction,), (swap_index,) = draw_for_rank(
                np.array([element]), rank, num_slots
            )
            perm[rank], perm[swap_index] = perm[swap_index], perm[rank]
            expected[set_id, perm[rank]] = min(
                int(expected[set_id, perm[rank]]), (rank << 40) + int(fraction)
            )
    assert (compute_signatures(elements, offsets, num_slots) == expected).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(2**64, size=(1000, 40), dtype=np.uint64)
    left, right = (
        compute_signatures(part.ravel(), np.arange(1001) * 30, 64)
        for part in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 64


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        near_duplicate_groups(spark, data_dir),
        run_reference_sql(near_duplicate_groups, data_dir, "documents"),
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_doc = words(0, 200_000)
    base_doc = words(1, 104)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two  words"),
        (5, "two\twords"),
        (6, "É"),
        (7, "é"),
        (None, "é"),
    ]
    rows += [
        (8, " ".join(long_doc)),
        (9, " ".join(long_doc[9:])),
        (10, " ".join(long_doc[:100_000])),
        (11, "same"),
        (11, "same"),
    ]
    rows += [
        (12, " ".join(base_doc)),
        (13, " ".join(base_doc[:84])),
        (14, " ".join(base_doc[21:])),
    ]
    assert to_sorted_tuples(
        mark_near_duplicates(create_documents_df(spark, rows)).drop("kept")
    ) == [
        *((1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 7)),
        *((8, 199_996, 8), (9, 199_987, 8), (10, 99_996, 10), (11, 1, 11)),
        *((12, 100, 12), (13, 80, 12), (14, 79, 14)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_finds_duplicates_that_do_not_match_first_bucket_pivot(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_FIRST_PIVOTS", 1)
    rng, passage = random.Random(0), words(0, 70)
    texts = [generate_text(1, 50)]
    for i in range(150):
        start = rng.randrange(20)
        suffix = words(2 + i % 40, 30)
        texts.append(
            " ".join(
                passage[start : start + rng.randint(35, 50)]
                + suffix[: rng.randrange(12)]
            )
        )

    def assign_single_bucket(sketches_df):
        return sketches_df.select(
            "doc_id",
            *(lit(value).alias(name) for name, value in bucket_columns.items()),
        )

    bucket_columns = {"bucket": 0, "size": len(texts), "first": 0}
    monkeypatch.setattr(near_duplicates, "_in_shared_buckets", assign_single_bucket)
    expected = brute_force_near_duplicates(texts)
    assert 20 < sum(row[3] for row in expected) < 130
    assert (
        to_sorted_tuples(
            mark_near_duplicates(create_documents_df(spark, enumerate(texts)))
        )
        == expected
    )


def test_duplicates_and_boilerplate_do_not_cause_quadratic_comparisons(
    spark, monkeypatch
):
    original_verify = near_duplicates._verified
    pair_counts = []

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    texts = [generate_text(0, 80)] * 300 + [
        f"{generate_text(1, 80)} {generate_text(seed, 2)}" for seed in range(10, 310)
    ]
    texts += [
        f"{generate_text(2, 60)} {generate_text(seed, 25)}" for seed in range(400, 700)
    ]
    marked_df = mark_near_duplicates(
        create_documents_df(spark, enumerate(texts)), SimilarityConfig(shingle_words=4)
    )
    assert [row[2] for row in to_sorted_tuples(marked_df)] == [0] * 300 + [
        300
    ] * 300 + list(range(600, 900))
    assert sum(pair_counts) < 5 * len(texts)
