"""Row numbers, running totals and ranks that avoid shuffling an entire table or group into a single task.

A window function needs all rows of a window partition in one task. Here the rows are sorted into evenly sized range
partitions instead. Each partition is processed independently, and only one summary row per partition is collected to
compute the carryover from the preceding partitions.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    max_by,
    monotonically_increasing_id,
    shiftright,
)

from tillstar.frames import create_literal_df
from tillstar.operators.joins import lookup_join
from tillstar.scratch import checkpoint_rows

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the partition ID in the upper bits and the row's index within it in the lower 33.
_ROW_BITS = 33
_SLICE, _ROW = "_slice", "_row"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate over a non-null value, with the functions that merge two partial results."""

    aggregate: Column
    combine_columns: Callable[[Column, Column], Column]
    combine_values: Callable


def running_count() -> RunningAggregate:
    return RunningAggregate(count("*"), operator.add, operator.add)


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(F.sum(value), operator.add, operator.add)


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(F.max(value), greatest, max)


def number_rows(
    rows: DataFrame, order: SortOrder, output_col: str, after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers sorted by `order`, starting at `after` + 1, using a single shuffle.

    If `order` has no ties, the result is independent of the input's ordering and partitioning.
    """
    partitioned_df = _range_partition_and_sort(rows, order)
    partition_sizes = dict(partitioned_df.groupBy(_SLICE).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=after + 1,
    )
    row_number = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_SLICE}] + {_ROW}"
    )
    return partitioned_df.withColumn(output_col, row_number).drop(_SLICE, _ROW)


def with_running_aggregates(
    rows: DataFrame,
    order: SortOrder,
    /,
    within: Sequence[str] = (),
    **measures: RunningAggregate,
) -> DataFrame:
    """Add a column per measure with its running aggregate over the `within` group, including the current row."""
    partitioned_df = _range_partition_and_sort(rows, [*within, *order])
    running_window = (
        Window.partitionBy(_SLICE, *within)
        .orderBy(_ROW)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carryover_df, num_partitions = _compute_slice_carryover(
        partitioned_df, within, measures
    )
    # Repartition by ID, since the window's default hash partitioning would assign several ranges to some tasks.
    partial_df = partitioned_df.repartitionById(num_partitions, _SLICE).withColumns(
        {
            name: measure.aggregate.over(running_window)
            for name, measure in measures.items()
        }
    )
    joined_df = lookup_join(partial_df, broadcast(carryover_df), [_SLICE, *within])
    totals = [
        coalesce(
            measure.combine_columns(col(name), col(f"_carried_{name}")), name
        ).alias(name)
        for name, measure in measures.items()
    ]
    return joined_df.select(*rows.columns, *totals)


def with_rank(
    rows: DataFrame, value_col: str, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows in the same group with a strictly greater `value_col`."""
    rows = checkpoint_rows(rows)
    counts_df = with_running_aggregates(
        rows.groupBy(*within, value_col).count(),
        [desc(value_col)],
        within,
        reached=running_sum("count"),
    )
    ranks_df = counts_df.select(
        *within, value_col, (col("reached") - col("count") + 1).alias(output_col)
    )
    return lookup_join(rows, ranks_df, [*within, value_col])


def top_n_per_group(
    rows: DataFrame, within: Sequence[str], order: SortOrder, n: int, output_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `output_col`.

    Spark applies this window group limit to each input partition before the shuffle, so skewed groups shrink early.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return rows.withColumn(output_col, row_number).filter(col(output_col) <= n)


def _range_partition_and_sort(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Sort rows and add their partition ID and row index. Checkpointed because range bounds are randomly sampled."""
    numbered_df = checkpoint_rows(
        rows.orderBy(*order).withColumn(_ROW, monotonically_increasing_id())
    )
    return numbered_df.withColumns(
        {
            _SLICE: shiftright(_ROW, _ROW_BITS).cast("int"),
            _ROW: col(_ROW).bitwiseAND(2**_ROW_BITS - 1),
        }
    )


def _compute_slice_carryover(
    partitioned_df: DataFrame,
    within: Sequence[str],
    measures: dict[str, RunningAggregate],
) -> tuple[DataFrame, int]:
    """Return the group key and running aggregates carried into each partition, and the number of partitions.

    There is at most one row per partition, which bounds the size of both the collect and the subsequent broadcast.
    """
    carryover_cols = [f"_carried_{name}" for name in measures]
    group_totals_df = partitioned_df.groupBy(_SLICE, *within).agg(
        F.max(_ROW).alias(_ROW),
        *(
            measure.aggregate.alias(name)
            for name, measure in zip(carryover_cols, measures.values())
        ),
    )
    last_groups_df = group_totals_df.groupBy(_SLICE).agg(
        *(max_by(name, _ROW).alias(name) for name in [*within, *carryover_cols])
    )
    summaries = sorted(last_groups_df.collect(), key=lambda row: row[_SLICE])

    carryover_rows, prev_group_key, totals = [], None, []
    for summary, next_summary in pairwise(summaries):
        group_key, values = [summary[name] for name in within], [
            summary[name] for name in carryover_cols
        ]
        if group_key == prev_group_key:
            values = [
                measure.combine_values(*pair)
                for measure, pair in zip(measures.values(), zip(totals, values))
            ]
        prev_group_key, totals = group_key, values
        carryover_rows.append((next_summary[_SLICE], *group_key, *totals))
    num_partitions = summaries[-1][_SLICE] + 1 if summaries else 1
    return (
        create_literal_df(
            partitioned_df.sparkSession, carryover_rows, last_groups_df.schema
        ),
        num_partitions,
    )
