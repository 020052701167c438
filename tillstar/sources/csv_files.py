"""Read CSV deliveries as numbered lines, and write them to disk."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    size,
    split,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillstar.functions.csv_format import FIELD_ORDER
from tillstar.operators.joins import broadcast_if_small
from tillstar.schema import BIGINT, SALE, SALE_COLUMNS, TEXT_COLUMNS, columns
from tillstar.scratch import checkpoint_rows
from tillstar.sources.files import Folder
from tillstar.sources.layout import NULL_PARTITION

LINES_PER_CHUNK = 250_000
# Archived lines restored in multiple batches go into numbered subfolders, which are excluded from the file names.
RESTORED_PREFIX = "restored-"

_URI_PREFIX_PATTERN = r"^[^/]*:(?://[^/]*)?/"

# A delivery is one file, or a folder of chunks: `file_name=<name>/line_offset=<lines before the chunk>/<any file>`.
_CHUNK_PATH_PATTERN = r"/file_name=([^/]*)/line_offset=(-?[0-9]+)/[^/]+\z"

# Spark's writer quotes a first field that starts with the comment character. Use a comma, which is quoted anyway.
_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "comment": ",",
}
_FORMAT_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}


def scan_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read every line under `folder` with its file path and input split offset, as a batch or a stream."""
    return (
        reader.option("recursiveFileLookup", True)
        .text(folder)
        .select(
            col("_metadata.file_path").alias("file_path"),
            col("_metadata.file_block_start").alias("split_start"),
            col("value").alias("line_text"),
        )
    )


def number_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Add file_name and line_no to the checkpointed output of `with_row_ids`, without reading a file in a single task.

    file_name is the path relative to `folder`. Row IDs are consecutive within an input split, so line_no is the
    position in the split plus the line count of earlier splits. Columns added before checkpointing are preserved.
    """
    split_keys = ["file_path", "split_start"]
    file_name = _delivery_name(Folder(lines.sparkSession, folder))
    running_window = Window.partitionBy("file_path").orderBy("split_start")
    lines_before = F.sum("lines").over(running_window) - col("lines") + _chunk_offset()
    splits_df = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.min("row_id").alias("first_id"))
        .select(
            *split_keys,
            file_name.alias("file_name"),
            (lines_before + 1 - col("first_id")).alias("shift"),
        )
    )
    line_no = (col("row_id") + col("shift")).alias("line_no")
    cols = (name for name in lines.columns if name not in (*split_keys, "row_id"))
    return lines.join(
        broadcast_if_small(checkpoint_rows(splits_df)), split_keys
    ).select("file_name", line_no, *cols)


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a row_id that records the read order. Call this directly after the scan and before checkpointing."""
    return df.withColumn("row_id", monotonically_increasing_id())


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files under `folder` as rows of file_name, line_no and line_text."""
    return number_lines(
        checkpoint_rows(with_row_ids(scan_lines(spark.read, folder))), folder
    )


def write_deliveries(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Restore archived lines to files so that `read_deliveries` returns the original file names and line numbers.

    Large files are written in chunks so that no task holds an entire file. Missing lines are written as blank lines.
    Each chunk after the first also starts with a blank line, because a reader would strip a byte order mark there.
    """
    offset = expr(f"(line_no - 1 - pmod(line_no - 1, {lines_per_piece}))")
    # URL-encode file names because some file systems do not preserve non-ASCII names.
    exprs = {
        "file_name": url_encode("file_name"),
        "line_offset": when(offset == 0, 0).otherwise(offset - 1),
    }
    chunked_df = lines.withColumns(exprs)
    chunk_keys = ["file_name", "line_offset"]
    prev_line_no = coalesce(
        lag("line_no").over(Window.partitionBy(*chunk_keys).orderBy("line_no")),
        "line_offset",
    )
    padding = repeat(lit("\n"), (col("line_no") - prev_line_no - 1).cast("int"))
    (
        chunked_df.withColumn("value", concat(padding, "line_text"))
        .sortWithinPartitions(*chunk_keys, "line_no")
        .select(*chunk_keys, "value")
        .write.partitionBy(*chunk_keys)
        .text(folder)
    )


def write_monthly_batches(sales_df: DataFrame, folder: str) -> None:
    """Write sales in the delivery format, partitioned by year and month. Large months are split by ID range."""
    (
        sales_df.select(
            *FIELD_ORDER,
            col("sale_year").alias("year"),
            col("sale_month").alias("month"),
        )
        .repartitionByRange("year", "month", "transaction_id")
        .write.partitionBy("year", "month")
        .options(**_FORMAT_OPTIONS, **_WRITE_OPTIONS)
        .csv(folder)
    )


def read_monthly_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_monthly_batches`. As in the sales table, empty text fields are never null."""
    schema = columns(*(SALE[name] for name in FIELD_ORDER))
    reader = spark.read.schema(schema).options(
        **_FORMAT_OPTIONS, multiLine=True, recursiveFileLookup=True
    )
    return (
        reader.csv(folder, mode="FAILFAST")
        .select(*SALE_COLUMNS)
        .fillna("", list(TEXT_COLUMNS))
    )


def _chunk_offset() -> Column:
    return coalesce(
        regexp_extract("file_path", _CHUNK_PATH_PATTERN, 2).try_cast(BIGINT), lit(0)
    )


def _delivery_name(folder: Folder) -> Column:
    """Return the path relative to `folder`, or to its wildcard-free prefix. A folder of chunks counts as one file.

    Spark reports paths as URIs. Names encoded by `write_deliveries` were escaped again as partition values.
    """
    depth = re.sub(
        _URI_PREFIX_PATTERN, "", re.split(r"[*?\[{]", f"{folder.path}/")[0]
    ).count("/")
    segments = split(regexp_replace("file_path", _URI_PREFIX_PATTERN, ""), "/")
    rel_path = array_join(
        F.slice(segments, least(lit(depth + 1), size(segments)), size(segments)), "/"
    )
    subfolders = regexp_replace(
        rel_path, rf"^{RESTORED_PREFIX}[0-9]+/|file_name=[^/]*/[^/]+/[^/]+\z", ""
    )
    encoded_name = _percent_decode(regexp_extract("file_path", _CHUNK_PATH_PATTERN, 1))
    decoded_name = when(encoded_name == NULL_PARTITION, "").otherwise(
        url_decode(_percent_decode(encoded_name))
    )
    is_chunk = col("file_path").rlike(_CHUNK_PATH_PATTERN)
    return when(is_chunk, concat(_percent_decode(subfolders), decoded_name)).otherwise(
        _percent_decode(rel_path)
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
