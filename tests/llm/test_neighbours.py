"""Test the inverted multi-index against brute-force nearest neighbour search."""

import math

import numpy as np
import pytest

from tests.llm.support import table
from tests.support import to_sorted_tuples
from tillstar.llm.multi_index import Codebooks
from tillstar.llm.neighbours import SearchConfig, VectorIndex, find_nearest_neighbours
from tillstar.llm.queries import embedding_neighbours, read_table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: np.ndarray, query_ids: range) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        distances = np.sqrt(((vectors - vectors[query_id]) ** 2).sum(axis=1))
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        neighbours += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Compute recall, counting a neighbour only if its distance also matches exactly."""
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def test_cells_are_visited_in_ascending_distance_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(200, 5)), 7)
    vector = rng.normal(size=5)
    distances = [
        ((np.r_[left, right] - vector) ** 2).sum()
        for left in codebooks.first
        for right in codebooks.second
    ]
    assert list(codebooks.nearest_cells(vector)) == np.argsort(distances).tolist()
    assert codebooks.cells_of(vector[None]) == np.argmin(distances)


def test_query_meets_recall_target(spark, large_dir):
    rows = to_sorted_tuples(
        read_table(spark, large_dir, "embeddings").select("vec_id", "embedding")
    )
    expected = brute_force_neighbours(
        np.array([vector for _, vector in rows]), range(0, len(rows), 100)
    )
    assert (
        recall(to_sorted_tuples(embedding_neighbours(spark, large_dir)), expected)
        >= 0.95
    )


def test_small_search_budget_generalizes_to_unsampled_queries_on_clustered_vectors(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = 5 * rng.normal(size=(60, 8))[rng.integers(60, size=6000)] + rng.normal(
        size=(6000, 8)
    )
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = VectorIndex.build(
        vectors_df, SearchConfig(recall_sample=40, shard_entries=500)
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    budget = index.budget_for(queries_df)
    assert budget < 600
    assert (
        recall(
            to_sorted_tuples(index.search(queries_df, budget)),
            brute_force_neighbours(vectors, range(0, 6000, 20)),
        )
        >= 0.9
    )


def test_skewed_cell_spans_shards_and_ties_break_by_smallest_id(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 4)) + 1e4
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = VectorIndex.build(vectors_df, SearchConfig(shard_entries=50))
    assert (
        max(row["count"] for row in index.entries.groupBy("shard").count().collect())
        < 100
    )
    assert to_sorted_tuples(
        index.search(vectors_df.filter("vec_id % 100 = 0"))
    ) == brute_force_neighbours(vectors, range(0, 900, 100))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0],
        [-0.0],
        [None],
        [math.nan],
        [math.inf],
        [-math.inf],
        [1.0, 2.0],
    ]
    rows = [
        (1, [1.0]),
        (2, [4.0]),
        (2, [4.0]),
        (3, [-2.0]),
        (None, [1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IS DISTINCT FROM 3")
    )
    assert to_sorted_tuples(neighbours_df) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 3.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, 6.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]], ids=["none", "one"])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    assert find_nearest_neighbours(vectors_df, vectors_df).isEmpty()
