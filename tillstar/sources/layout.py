"""Table partitioning on disk, and the metadata that lists the folders of each table version."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field, replace
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillstar.operators.bundles import rebalance
from tillstar.schema import PartitionLayout

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Once a partition has accumulated this many folders, the next load compacts them into one.
MAX_APPENDED_FOLDERS = 512

# Target rows per block, and therefore roughly the number of rows rewritten for a single correction.
BLOCK_ROWS = 2**20

# Codec for tables that grow with sales volume, and for their working copies.
COMPRESSION = "zstd"

_QUANTILES = 64
# A gap between quantiles is an outlier if it exceeds this multiple of the 75th percentile gap.
_JUMP = 4
_SPARE_BLOCKS = 4096

# The values of a table's `partition_by` columns; the empty tuple if it has none.
Partition = tuple[int | None, ...]


@dataclass(frozen=True)
class TableFiles:
    """The folders that make up one version of a table.

    `location` is the most recently written folder. If the table has partition columns (`levels`), `folders` maps names
    such as `release=3/year=2024/month=7` to paths, which may come from earlier writes.
    """

    schema_json: dict
    location: str
    levels: list[str] = field(default_factory=list)
    folders: dict[str, str] = field(default_factory=dict)
    block_width: int | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.schema_json)

    @property
    def paths(self) -> list[str]:
        return list(self.folders.values()) if self.levels else [self.location]

    def crowded_partitions(self) -> set[Partition]:
        """Return the partitions that are due for compaction."""
        folder_counts = Counter(map(partition_named, self.folders))
        return {
            partition
            for partition, count in folder_counts.items()
            if count >= MAX_APPENDED_FOLDERS
        }


def partition_named(folder_name: str) -> Partition:
    """Parse the partition values from a name such as `release=3/year=2024/month=7`, ignoring the release."""
    values = (segment.partition("=")[2] for segment in folder_name.split("/")[1:])
    return tuple(None if value == NULL_PARTITION else int(value) for value in values)


def block_width(
    rows: DataFrame, layout: PartitionLayout, block_rows: int
) -> int | None:
    """Estimate the key range width that holds about `block_rows` rows at typical density, or None if `rows` is empty.

    IDs have gaps and inherited keys are clustered, so density is estimated from the gaps between quantiles, excluding
    outliers. The width does not depend on table size: a growing table gets more blocks, not larger ones.
    """
    (key_sql,) = layout.partition_by.values()
    probs = [(i + 0.5) / _QUANTILES for i in range(_QUANTILES)]
    count, quantiles = rows.selectExpr(
        "count(*)", f"percentile_approx({key_sql}, array{tuple(probs)}, 1000)"
    ).first()
    gaps = sorted(
        upper - lower for lower, upper in pairwise(sorted(set(quantiles or [])))
    )
    if not gaps:
        return block_rows if count else None
    typical_gaps = [
        gap for gap in gaps if gap <= _JUMP * gaps[(len(gaps) - 1) * 3 // 4]
    ]
    estimated_width = (
        sum(typical_gaps) * len(gaps) * block_rows // (len(typical_gaps) * count)
    )
    # Enforce a minimum width so that sparse keys do not produce one folder per row.
    min_width = sum(gaps) // (_SPARE_BLOCKS * (1 + count // block_rows))
    return min(max(estimated_width, min_width, block_rows), 2**62)


def with_block_width(layout: PartitionLayout, width: int | None) -> PartitionLayout:
    """Resolve a block layout to explicit partition expressions for `width`. Other layouts are returned unchanged."""
    block_exprs = {
        name: f"({key_sql}) div {width or 1}"
        for name, key_sql in layout.partition_by.items()
    }
    return (
        replace(layout, partition_by=block_exprs, in_blocks=False)
        if layout.in_blocks
        else layout
    )


def collect_partitions(rows: DataFrame, layout: PartitionLayout) -> set[Partition]:
    """Return the distinct partitions of `rows`. Only one row per partition is collected to the driver."""
    return set(
        map(tuple, rows.selectExpr(*layout.partition_by.values()).distinct().collect())
    )


def write_partitioned(rows: DataFrame, layout: PartitionLayout, path: str) -> None:
    """Write Parquet with few files per partition. Unlike a repartition, a rebalance also splits skewed partitions."""
    partition_cols = {
        name: expr(expression) for name, expression in layout.partition_by.items()
    }
    if partition_cols:
        rows = rebalance(rows.withColumns(partition_cols), list(partition_cols))
    if layout.sort_by:
        rows = rows.sortWithinPartitions(*partition_cols, *layout.sort_by)
    rows.write.partitionBy(*partition_cols).parquet(path, compression=COMPRESSION)
