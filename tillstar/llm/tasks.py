"""Helpers for running this package's NumPy and Arrow code in Spark tasks, on size-bounded chunks of text."""

from __future__ import annotations

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tillstar.scratch import resolve_work_folder
from tillstar.sources.files import Folder

CHUNK_BYTES = 4 * 2**20

# Added to each row's size so that chunks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 128

_contexts_with_package = weakref.WeakSet()
_ship_package_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on the executors, whether or not it is installed there."""
    package_dir = Path(__file__).parents[1]
    context = spark.sparkContext
    with _ship_package_lock:
        if context in _contexts_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = Folder(spark, resolve_work_folder(spark))
        name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        folder.write_bytes(name, buffer.getvalue())
        context.addPyFile(folder.child(name))
        _contexts_with_package.add(context)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker reuses its copy, including any caches, across tasks."""
    ship_package(spark)
    return spark.sparkContext.broadcast(model)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply `func` to each chunk of `df`. It must return a dict mapping column names to arrays."""
    ship_package(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(func(chunk)) for chunk in iter_chunks(batches, sized_by)
        ),
        schema,
    )


def make_text_udf(
    model: Callable[[pa.StringArray], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Broadcast a model of bounded size and return a UDF that applies it to text in chunks, replacing invalid UTF-8."""
    model_broadcast = broadcast_model(SparkSession.active(), model)

    @arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model_broadcast.value(chunk["text"])
                for chunk in iter_chunks([pa.record_batch({"text": texts})])
            ]
        )

    return lambda text: apply(make_valid_utf8(text))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], sized_by: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks of about `size` bytes of the `sized_by` column, regardless of input batch boundaries.

    Rows are never split, so a chunk may exceed `size` by the length of its last row.
    """
    for _, parts in groupby(
        _assign_chunk_ids(batches, sized_by, size), key=itemgetter(0)
    ):
        yield pa.concat_batches([part for _, part in parts])
    # Python workers are reused, so release Arrow memory that the next task may need for NumPy.
    pa.default_memory_pool().release_unused()


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, end) indices of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])


def _assign_chunk_ids(
    batches: Iterable[pa.RecordBatch], sized_by: str, size: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    byte_offset = 0
    for batch in batches:
        row_sizes = _bytes_per_row(batch[sized_by]) + _ROW_OVERHEAD_BYTES
        chunk_ids = (byte_offset + np.cumsum(row_sizes) - row_sizes) // size
        byte_offset += row_sizes.sum()
        for start, end in iter_run_bounds(chunk_ids):
            yield chunk_ids[start], batch.slice(start, end - start)


def _bytes_per_row(column: pa.Array) -> np.ndarray:
    is_list = pa.types.is_list(column.type)
    lengths = (
        (pc.list_value_length if is_list else pc.binary_length)(column)
        .fill_null(0)
        .to_numpy()
    )
    return lengths.astype(np.int64) * (
        column.type.value_type.byte_width if is_list else 1
    )
