"""Column overlap (Gram matrix) of a tall, sparse matrix, such as the products shared by two stores or two months."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct

TILE_WIDTH = 512


def compute_gram_matrix(
    entries_df: DataFrame, num_cols: int, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Return the non-zero entries (column, other, overlap) of the Gram matrix `A.T @ A`.

    `entries_df` holds A in coordinate format: one `value` per `row` (any key) and `column` (0 to `num_cols` - 1). A
    self-join on `row` would emit every column pair once per row. Instead, each task multiplies its rows as dense blocks
    and emits only the sums. A wide matrix is split into tiles, so task memory depends only on `tile_width`.
    """
    entry = struct(
        (col("column") % tile_width).alias("offset"),
        col("value").cast("double").alias("value"),
    )
    tile = expr(f"`column` div {tile_width}").alias("tile")
    row_tiles_df = entries_df.groupBy("row", tile).agg(
        collect_list(entry).alias("entries")
    )
    if num_cols <= tile_width:
        operands_df = row_tiles_df.withColumns(
            {"other_tile": col("tile"), "other_entries": col("entries")}
        )
    else:
        operands_df = row_tiles_df.join(
            row_tiles_df.toDF("row", "other_tile", "other_entries"), "row"
        )
        operands_df = operands_df.sortWithinPartitions("tile", "other_tile")

    # Defined as closures so they are serialized with the task and executors do not need this package installed.
    def to_dense_block(sparse_rows: pa.ListArray) -> np.ndarray:
        entries = sparse_rows.flatten()
        block = np.zeros((len(sparse_rows), min(num_cols, tile_width)))
        block[
            sparse_rows.value_parent_indices().to_numpy(),
            entries.field("offset").to_numpy(),
        ] = entries.field("value")
        return block

    def multiply_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        for batch in batches:
            tile_pairs = np.column_stack([batch["tile"], batch["other_tile"]])
            for pair, start, length in zip(
                *np.unique(tile_pairs, axis=0, return_index=True, return_counts=True)
            ):
                rows = batch.slice(start, length)
                yield tuple(pair), to_dense_block(rows["entries"]).T @ to_dense_block(
                    rows["other_entries"]
                )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (left_tile, right_tile), products in groupby(
            multiply_blocks(batches), key=lambda product: product[0]
        ):
            total = sum(block for _, block in products)
            row_idx, col_idx = total.nonzero()
            arrays = [
                row_idx + left_tile * tile_width,
                col_idx + right_tile * tile_width,
                total[row_idx, col_idx],
            ]
            yield pa.record_batch(arrays, names=["column", "other", "overlap"])

    partial_sums_df = operands_df.drop("row").mapInArrow(
        compute_partial_sums, "`column` bigint, other bigint, overlap double"
    )
    return partial_sums_df.groupBy("column", "other").agg(
        F.sum("overlap").alias("overlap")
    )
