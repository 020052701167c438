"""Read a landing folder as a restartable, checkpointed file stream."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    replace,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tillstar.schema import BRONZE
from tillstar.sources.files import Folder
from tillstar.sources.layout import NULL_PARTITION
from tillstar.sources.warehouse import Draft

BYTES_PER_BATCH = 16 * 2**30

# By default, Spark silently skips files a week older than the newest one. Raise the limit so late files are read.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Feed:
    """A streaming file source: a landing folder and the checkpoint location that tracks its processed files.

    Files beyond `bytes_per_batch` are deferred to the next micro-batch, which bounds batch size during a backlog.
    """

    landing: str
    checkpoint: str
    bytes_per_batch: int = BYTES_PER_BATCH

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader configured to scan the landing folder recursively."""
        return spark.readStream.options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=self.bytes_per_batch,
            maxFileAge=_MAX_FILE_AGE,
        )

    def landed_rows(self, spark: SparkSession) -> DataFrame:
        """Stream incoming Parquet files as bronze rows, filling partition columns from `column=value` paths."""
        stream_df = self.reader(spark).schema(BRONZE.schema).parquet(self.landing)
        partition_columns = {
            "load_id",
            *_discover_partition_columns(Folder(spark, self.landing)),
        }.intersection(BRONZE.schema.names)
        return stream_df.withColumns(
            {
                name: coalesce(name, _partition_value_from_path(name))
                for name in partition_columns
            }
        )

    def each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> DataStreamWriter:
        """Return a writer that calls `process_batch` per micro-batch. An interrupted batch is replayed on restart.

        Spark reads every column of `stream_df` regardless of which ones `process_batch` uses, so prune columns first.
        """
        return stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).foreachBatch(process_batch)

    def stream_id(self, spark: SparkSession) -> str:
        """Return the started stream's query ID. Losing the checkpoint yields a new ID, and batch IDs restart at 0."""
        return Folder(spark, self.checkpoint).read_json("metadata")["id"]

    def claim_batch(self, draft: Draft, batch_id: int) -> bool:
        """Record the batch ID in the draft. Return False if a published release already includes the batch."""
        last_batch_key = f"last batch of stream {self.stream_id(draft.spark)}"
        if batch_id <= draft.notes.get(last_batch_key, -1):
            return False
        draft.notes[last_batch_key] = batch_id
        return True


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the stream."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _discover_partition_columns(folder: Folder) -> list[str]:
    subfolders = folder.matching("*=*")
    return (
        [
            subfolders[0].partition("=")[0],
            *_discover_partition_columns(folder.subfolder(subfolders[0])),
        ]
        if subfolders
        else []
    )


def _partition_value_from_path(column_name: str) -> Column:
    """Extract a partition value from the file path. Decode twice to undo both URI and partition escaping."""
    value = regexp_extract("_metadata.file_path", f"^.*/{column_name}=([^/]+)/", 1)
    for _ in range(2):
        value = url_decode(replace(value, lit("+"), lit("%2B")))
    return when(~value.isin("", NULL_PARTITION), value).cast(
        BRONZE.schema[column_name].dataType
    )
