"""Range partitioning with boundaries (splitters) from a deterministic sample, using only SQL expressions.

`repartitionByRange` samples different boundaries on every run and does not expose a row's range. Here the range, or
*slice*, is a regular column: windows can be partitioned by it, and task retries and reruns get the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, lit, split, when
from pyspark.sql.types import ArrayType, DataType

from tillstar.llm.rows import hash_to_uniform

# These limits cap the sample collected to the driver, regardless of corpus size.
MAX_SLICES = 2**16
_SAMPLES_PER_SLICE = 24


@dataclass(frozen=True)
class Splitters:
    """Sorted boundary keys that split rows into roughly equal slices. A skewed key appears multiple times."""

    keys: list
    key_type: DataType

    @classmethod
    def sample(
        cls, df: DataFrame, key: str, row_count: int, num_slices: int
    ) -> Splitters:
        """Sample splitters by `doc_id` hash. The `key` column must hold integers or short strings without commas."""
        num_slices = min(max(num_slices, 1), MAX_SLICES)
        sample_size = num_slices * _SAMPLES_PER_SLICE
        sampled_rows = df.filter(
            col("doc_id").isNotNull()
            & (hash_to_uniform("doc_id") * row_count < sample_size)
        )
        sample = (
            sampled_rows.select("doc_id", key)
            .distinct()
            .orderBy(hash_to_uniform("doc_id"), key)
            .limit(2 * sample_size)
        )
        keys = sorted(row[key] for row in sample.collect())
        boundaries = (
            [keys[len(keys) * i // num_slices] for i in range(1, num_slices)]
            if keys
            else []
        )
        return cls(boundaries, df.schema[key].dataType)

    @property
    def slices(self) -> int:
        return len(self.keys) + 1

    def first_slice(self, key: str) -> Column:
        """Return the number of splitters less than the key, or 0 for a null key."""
        return self._count(lambda splitter: splitter < col(key))

    def last_slice(self, key: str) -> Column:
        """Return the number of splitters at or below the key. A row may go to any slice from `first_slice` to this."""
        return self._count(lambda splitter: splitter <= col(key))

    def _count(self, predicate: Callable[[Column], Column]) -> Column:
        """Count the splitters that satisfy `predicate` using binary search.

        The splitters are passed as a single string literal, which the optimizer constant-folds into an array.
        """
        serialized_keys = lit(",".join(map(str, self.keys)) or None).cast("string")
        splitters = split(serialized_keys, ",").cast(ArrayType(self.key_type))
        steps = lit([2**bit for bit in reversed(range(self.slices.bit_length()))])

        def advance(count: Column, step: Column) -> Column:
            return when(
                predicate(get(splitters, count + step - 1)), count + step
            ).otherwise(count)

        return aggregate(steps, lit(0), advance)
