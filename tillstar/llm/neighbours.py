"""Approximate nearest neighbour search by Euclidean distance, using a distributed inverted multi-index.

Entries are ordered by cell and split into shards of bounded size, so a large cell spans several shards. A query probes
cells nearest first until they cover its candidate budget, and is routed to the shards that hold those cells. Each shard
reranks the candidates on the original vectors. The budget is calibrated empirically: it is the number of candidates a
sample of the queries needs to reach the target recall against an exhaustive search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    broadcast,
    col,
    desc,
    floor,
    get,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from tillstar.llm import ragged
from tillstar.llm.multi_index import Codebooks, squared_distances
from tillstar.llm.rows import hash_to_uniform, get_shuffle_partitions
from tillstar.llm.tasks import map_chunks, iter_run_bounds, broadcast_model
from tillstar.operators.ordering import top_n_per_group
from tillstar.scratch import checkpoint_as_parquet

# Limit per codebook. Its square bounds the cell size table, which is collected and broadcast.
MAX_CENTROIDS = 512

_ENTRIES_PER_CELL = 16
_MIN_SHARD_ENTRIES = 256
_QUERY_BATCH_SIZE = 256
# Relative to the squared norms; well above the rounding error of `squared_distances`.
_ROUNDING_TOLERANCE = 1e-11
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for building and searching the index.

    The codebooks are fitted on at most `fit_sample` vectors, and recall is measured on `recall_sample` queries.
    A task holds about `shard_entries` vectors at a time, or fewer if that increases parallelism.
    """

    neighbours: int = 10
    recall: float = 0.97
    fit_sample: int = 20_000
    recall_sample: int = 128
    shard_entries: int = 8192


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's approximate nearest neighbours: query_id, rank (1-based), vec_id and score (exact distance).

    Both inputs need `vec_id` and `embedding` columns. A query never matches its own id. Ties are broken by the smaller
    id, and duplicate ids are returned once. Rows are ignored if the id is null, or if the vector is null, is all zeros,
    differs from the most common dimension, or contains a null or non-finite value. The result is empty if there are no
    valid rows.
    """
    index = VectorIndex.build(vectors, settings)
    return index.search(queries, index.budget_for(queries))


@dataclass(frozen=True)
class VectorIndex:
    """A sharded inverted multi-index. `entries` has the columns vec_id, embedding, cell and shard."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    shard_entries: int
    settings: SearchConfig

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: SearchConfig = SearchConfig()
    ) -> VectorIndex:
        spark = vectors.sparkSession
        valid_vectors = _filter_valid_vectors(vectors)
        dimension_counts = valid_vectors.groupBy(
            size("embedding").alias("length")
        ).count()
        dimension, num_vectors = dimension_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        valid_vectors = valid_vectors.filter(size("embedding") == dimension)

        sample_pool = valid_vectors.filter(
            hash_to_uniform("vec_id") * num_vectors < 2 * settings.fit_sample
        )
        sample = _to_matrix(
            _sample_vectors(sample_pool, settings.fit_sample)
            .toArrow()["embedding"]
            .combine_chunks(),
            dimension,
        )
        num_centroids = min(
            math.isqrt(num_vectors // _ENTRIES_PER_CELL) + 1, MAX_CENTROIDS
        )
        codebooks = Codebooks.fit(
            sample if len(sample) else np.zeros((1, dimension)), num_centroids
        )
        broadcast_codebooks = broadcast_model(spark, codebooks)

        def quantise_chunk(chunk: pa.RecordBatch) -> dict:
            cells = broadcast_codebooks.value.cells_of(
                _to_matrix(chunk["embedding"], dimension)
            )
            return {
                "vec_id": chunk["vec_id"],
                "embedding": chunk["embedding"],
                "cell": cells,
            }

        quantised = map_chunks(
            valid_vectors,
            quantise_chunk,
            "vec_id long, embedding array<double>, cell int",
            sized_by="embedding",
        )
        quantised = checkpoint_as_parquet(quantised)
        cell_counts = quantised.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(codebooks.cell_count, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()

        shard_entries = min(
            max(
                math.ceil(num_vectors / get_shuffle_partitions(spark)),
                _MIN_SHARD_ENTRIES,
            ),
            settings.shard_entries,
        )
        cell_layout = cell_counts.append_column(
            "start",
            pa.array(
                ragged.lengths_to_offsets(cell_sizes)[cell_counts["cell"].to_numpy()]
            ),
        )
        position = col("start") + pmod(xxhash64("vec_id"), "count")
        entries = quantised.join(broadcast(spark.createDataFrame(cell_layout)), "cell")
        entries = entries.select(
            *quantised.columns, floor(position / shard_entries).alias("shard")
        )
        return cls(entries, codebooks, cell_sizes, shard_entries, settings)

    def search(self, queries: DataFrame, budget: float = math.inf) -> DataFrame:
        """Rerank at least `budget` entries for each query. Without a budget, the search is exhaustive."""
        spark = queries.sparkSession
        num_neighbours = self.settings.neighbours
        broadcast_router = broadcast_model(
            spark, _QueryRouter(self.codebooks, self.cell_sizes, self.shard_entries)
        )
        routed_queries = self._fitting(queries).mapInArrow(
            lambda batches: broadcast_router.value.visits(batches, budget),
            "vec_id long, embedding array<double>, shard long, cells array<int>",
        )
        entries_and_queries = self.entries.unionByName(
            routed_queries, allowMissingColumns=True
        )
        by_shard = entries_and_queries.repartitionById(
            get_shuffle_partitions(spark), col("shard").cast("int")
        )
        by_shard = by_shard.sortWithinPartitions(
            "shard", asc_nulls_last("cell"), "vec_id"
        )
        candidates = by_shard.mapInArrow(
            partial(_rerank, self.codebooks.dimension, num_neighbours),
            _NEIGHBOURS_SCHEMA,
        )

        candidates = candidates.groupBy("query_id", "vec_id").agg(
            F.min("score").alias("score")
        )
        top_neighbours = top_n_per_group(
            candidates, ["query_id"], ["score", "vec_id"], num_neighbours, "rank"
        )
        return top_neighbours.select("query_id", "rank", "vec_id", "score")

    def budget_for(self, queries: DataFrame) -> int:
        """Estimate from a sample of the queries how many entries each must rerank to reach the target recall."""
        sample_queries = checkpoint_as_parquet(
            _sample_vectors(self._fitting(queries), self.settings.recall_sample)
        )
        ground_truth = self.entries.join(
            broadcast(self.search(sample_queries)), "vec_id"
        ).groupBy("query_id", "vec_id")
        ground_truth = ground_truth.agg(F.min("cell").alias("cell")).collect()

        required_budgets = []
        for query in sample_queries.collect():
            probe_order = np.fromiter(
                self.codebooks.nearest_cells(np.array(query.embedding)), np.int64
            )
            entries_before = np.empty_like(probe_order)
            entries_before[probe_order] = ragged.lengths_to_offsets(
                self.cell_sizes[probe_order]
            )[:-1]
            required_budgets += [
                entries_before[row.cell] + 1
                for row in ground_truth
                if row.query_id == query.vec_id
            ]
        return max(
            int(
                np.quantile(
                    required_budgets or [0], self.settings.recall, method="higher"
                )
            ),
            self.settings.neighbours + 1,
        )

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).filter(
            size("embedding") == self.codebooks.dimension
        )


@dataclass(frozen=True)
class _QueryRouter:
    """Routes each query to its shards, along with the cells to probe in each."""

    codebooks: Codebooks
    cell_sizes: np.ndarray
    shard_entries: int

    def visits(
        self, batches: Iterator[pa.RecordBatch], budget: float
    ) -> Iterator[pa.RecordBatch]:
        cell_sizes = self.cell_sizes.tolist()
        offsets = ragged.lengths_to_offsets(self.cell_sizes)
        first_shard = offsets[:-1] // self.shard_entries
        shard_count = (offsets[1:] - 1) // self.shard_entries - first_shard + 1
        for batch in batches:
            for row_index, vector in enumerate(
                _to_matrix(batch["embedding"], self.codebooks.dimension)
            ):
                cells = np.sort(
                    np.fromiter(
                        self._cells_within(vector, cell_sizes, budget), np.int32
                    )
                )
                shards, starts = np.unique(
                    ragged.concat_ranges(first_shard[cells], shard_count[cells]),
                    return_index=True,
                )
                shard_cells = np.repeat(cells, shard_count[cells])
                replicated_query = batch.take(
                    np.full(len(shards), row_index)
                ).append_column("shard", pa.array(shards))
                yield replicated_query.append_column(
                    "cells",
                    ragged.to_lists(shard_cells, np.append(starts, len(shard_cells))),
                )

    def _cells_within(
        self, vector: np.ndarray, cell_sizes: list[int], budget: float
    ) -> Iterator[int]:
        for cell in self.codebooks.nearest_cells(vector):
            if budget <= 0:
                return
            if cell_sizes[cell]:
                budget -= cell_sizes[cell]
                yield cell


def _rerank(
    dimension: int, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rerank each shard by buffering its entries, which must arrive first, and streaming its queries in batches."""
    entries, buffered_shard = None, None
    for (shard, is_query), keyed_slices in groupby(
        _split_by_shard_and_kind(batches), key=itemgetter(0)
    ):
        slices = (batch for _, batch in keyed_slices)
        if not is_query:
            entries = pa.concat_batches(list(slices))
            buffered_shard = shard
        elif shard == buffered_shard:
            for batch in slices:
                for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                    yield _find_nearest_entries(
                        batch.slice(start, _QUERY_BATCH_SIZE), entries, dimension, count
                    )


def _split_by_shard_and_kind(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in batches:
        keys = 2 * batch["shard"].to_numpy() + batch["cell"].is_null().to_numpy(
            zero_copy_only=False
        )
        for start, end in iter_run_bounds(keys):
            yield divmod(keys[start], 2), batch.slice(start, end - start)


def _find_nearest_entries(
    queries: pa.RecordBatch, entries: pa.RecordBatch, dimension: int, count: int
) -> pa.RecordBatch:
    """Return up to `count` nearest entries for each query, from the cells that it probes."""
    vectors = _to_matrix(entries["embedding"], dimension)
    ids = entries["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries["embedding"], dimension)
    query_ids = queries["vec_id"].to_numpy()
    estimates = _compute_cell_distances(
        query_vectors, queries["cells"], vectors, entries["cell"].to_numpy()
    )
    estimates[query_ids[:, None] == ids] = np.inf
    cutoff_index = min(count + len(ids) - len(np.unique(ids)), len(ids)) - 1
    cutoffs = np.partition(estimates, cutoff_index, axis=1)[:, cutoff_index]
    cutoffs += _ROUNDING_TOLERANCE * (np.abs(cutoffs) + (query_vectors**2).sum(axis=1))

    results = []
    for query_id, query_vector, query_estimates, cutoff in zip(
        query_ids, query_vectors, estimates, cutoffs
    ):
        candidates = np.flatnonzero(
            (query_estimates <= cutoff) & (query_estimates < np.inf)
        )
        distances = np.sqrt(((vectors[candidates] - query_vector) ** 2).sum(axis=1))
        order = np.lexsort((ids[candidates], distances))
        top_indices = order[
            np.sort(np.unique(ids[candidates][order], return_index=True)[1])[:count]
        ]
        results.append(
            (
                np.full(len(top_indices), query_id),
                ids[candidates][top_indices],
                distances[top_indices],
            )
        )
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*results)],
        names=["query_id", "vec_id", "score"],
    )


def _compute_cell_distances(
    query_vectors: np.ndarray,
    query_cells: pa.ListArray,
    vectors: np.ndarray,
    cells: np.ndarray,
) -> np.ndarray:
    """Compute squared distances with one matrix product per cell. Entries outside a query's cells get infinity."""
    probed_cells, offsets = ragged.from_lists(query_cells)
    order = np.argsort(probed_cells, kind="stable")
    probed_cells = probed_cells[order]
    query_indices = ragged.offsets_to_segment_ids(offsets)[order]
    distances = np.full((len(query_vectors), len(vectors)), np.inf)
    for start, end in iter_run_bounds(cells):
        probing_queries = query_indices[
            np.searchsorted(probed_cells, cells[start]) : np.searchsorted(
                probed_cells, cells[start], side="right"
            )
        ]
        if len(probing_queries):
            distances[probing_queries, start:end] = squared_distances(
                query_vectors[probing_queries], vectors[start:end]
            )
    return distances


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    # Spark sorts NaN above infinity, so checking the min and max is enough to tell whether all components are finite.
    max_value = array_max("embedding")
    min_value = array_min("embedding")
    has_no_nulls = get(sort_array("embedding"), 0).isNotNull()
    is_valid = (
        has_no_nulls
        & (max_value < math.inf)
        & (min_value > -math.inf)
        & ((max_value != 0) | (min_value != 0))
    )
    return typed_vectors.filter(col("vec_id").isNotNull() & is_valid)


def _sample_vectors(vectors: DataFrame, count: int) -> DataFrame:
    return vectors.orderBy(hash_to_uniform("vec_id"), "embedding").limit(count)


def _to_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimension)
