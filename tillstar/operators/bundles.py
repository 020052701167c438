"""Rebalance rows by low-cardinality keys at a fraction of the usual shuffle size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from tillstar.schema import columns

# A task flushes its buffered rows into bundles once they reach this many bytes.
_HELD_BYTES = 2**25
_BUNDLE_COLUMN = "_bundle"


def rebalance(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Co-locate rows with the same `by` values in as few partitions as their size allows, splitting hot keys.

    Applies Spark's rebalance hint to bundles: a task's rows with the same key are shuffled as one Parquet blob. For
    sales data, the columnar encoding takes less than a third of the space of a row-based shuffle.
    """
    keys = list(by)

    # Nested functions are serialized with the task, so executors do not need this package installed.
    def build_bundles(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer).combine_chunks()
        indexed = table.select(keys).append_column(
            "_row", pa.array(np.arange(table.num_rows))
        )
        groups = indexed.group_by(keys, use_threads=False).aggregate([("_row", "list")])
        bundles = []
        for row_indices in groups["_row_list"]:
            sink = pa.BufferOutputStream()
            pq.write_table(
                table.take(row_indices.values),
                sink,
                compression="zstd",
                write_statistics=False,
            )
            bundles.append(sink.getvalue().to_pybytes())
        yield from groups.select(keys).append_column(
            _BUNDLE_COLUMN, pa.array(bundles, pa.binary())
        ).to_batches()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _HELD_BYTES:
                yield from build_bundles(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from build_bundles(buffer)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle in batch[_BUNDLE_COLUMN]:
                yield from pq.ParquetFile(
                    pa.BufferReader(bundle.as_buffer())
                ).iter_batches(use_threads=False)

    bundles = rows.mapInArrow(
        pack, columns(*rows.select(*keys).schema, **{_BUNDLE_COLUMN: BinaryType()})
    )
    return bundles.hint("rebalance", *keys).mapInArrow(unpack, rows.schema)
