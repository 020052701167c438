"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with the
logarithm of a component's size rather than with its diameter, and no step has to collect a node's neighbours, only
their minimum. After each iteration, every task also contracts its local edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit, when

from tillstar.operators.joins import lookup_join
from tillstar.scratch import checkpoint_as_parquet


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, root) for the nodes of a two-column edge list, where root is the smallest node in the component.

    Roots themselves have no row.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = checkpoint_as_parquet(
        _contract_local_edges(edges.filter(col("node") != col("root")).distinct())
    )
    while not _is_star_forest(edges):
        edges = checkpoint_as_parquet(
            _contract_local_edges(_small_star(_large_star(edges)))
        )
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return lookup_join(edges, min_roots, "root").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    child = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        lookup_join(edges, min_roots, "node")
        .select(child.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _contract_local_edges(edges: DataFrame) -> DataFrame:
    """Replace each Arrow batch of edges with stars that preserve connectivity. The edge count never increases."""

    # The closure is serialized with the task, so executors do not need this package installed.
    def to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = pa.concat_arrays(batch.columns).unique().sort()
            endpoints = np.array(
                [pc.index_in(column, nodes).to_numpy() for column in batch.columns]
            )
            node_indices = np.arange(len(nodes))
            root = node_indices.copy()
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                # Union-find: link each edge's larger root to its smaller root, then fully compress the paths.
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root[root] != root).any():
                    root = root[root]
            yield pa.record_batch(
                [nodes, nodes.take(root)], schema=batch.schema
            ).filter(root != node_indices)

    return edges.mapInArrow(to_stars, edges.schema)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has a single root and no root has a parent."""
    nodes = edges.select("node", lit(False).alias("as_root")).union(
        edges.select("root", lit(True))
    )
    counts = nodes.groupBy("node").agg(
        (count_if(~col("as_root")) + F.max("as_root").cast("int")).alias("roles")
    )
    return counts.agg(count_if(col("roles") > 1)).first()[0] == 0
