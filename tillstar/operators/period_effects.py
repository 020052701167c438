"""Fit month fixed effects on an unbalanced member-by-month panel, such as products that are not sold all year.

After eliminating the member fixed effects, the normal equations involve only the months. Their matrix is the
Laplacian of a graph whose edges link months through shared members. Spark aggregates the edge weights over all members;
the resulting system has one unknown per calendar month, regardless of the number of members.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from tillstar.operators.joins import lookup_join
from tillstar.operators.overlap import compute_gram_matrix
from tillstar.scratch import checkpoint_rows

# Maximum month links to collect to the driver, enough for every pair in 85 years. Larger graphs stay distributed.
MAX_FETCHED_LINKS = 2**20
_TOLERANCE = 1e-12
_RIDGE = 1e-14


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit fails to converge within its tolerance."""


def create_monthly_df(spark: SparkSession, name: str, values: np.ndarray) -> DataFrame:
    """Create a DataFrame with one row per month, holding the month index in `column` and its value in `name`."""
    return spark.createDataFrame(
        pa.table({"column": np.arange(len(values)), name: values})
    )


class MonthLinks:
    """Weighted graph of months, built from entries with a `row` (member), a `column` (month index) and a `weight`."""

    def __init__(self, entries_df: DataFrame, num_months: int):
        member_weight = F.sum("weight").over(Window.partitionBy("row"))
        links_df = compute_gram_matrix(
            entries_df.withColumn("value", col("weight") / sqrt(member_weight)),
            num_months,
        )
        self._links = checkpoint_rows(links_df)
        fits_on_driver = (
            num_months**2 <= MAX_FETCHED_LINKS
            or self._links.count() <= MAX_FETCHED_LINKS
        )
        self._fetched = (
            [column.to_numpy() for column in self._links.toArrow().columns]
            if fits_on_driver
            else None
        )
        self.month_weights = self._times(np.ones(num_months))

    def linked_to(self, month: int) -> np.ndarray:
        """Return a boolean mask of the months in the same connected component as `month`."""
        reachable = np.arange(len(self.month_weights)) == month
        while not np.array_equal(
            expanded := reachable | (self._times(reachable.astype(float)) > 0),
            reachable,
        ):
            reachable = expanded
        return reachable

    def solve(self, residuals: np.ndarray) -> np.ndarray:
        """Solve for the month effects given each month's summed `residuals`, using preconditioned conjugate gradients.

        Only differences between connected months are identifiable.
        """
        weights = self.month_weights
        effects = np.zeros_like(weights)
        direction = np.zeros_like(weights)
        prev_norm_sq = np.inf
        for _ in range(20 * len(weights) + 100):
            if np.all(np.abs(residuals) <= _TOLERANCE * weights):
                return effects
            norm_sq = residuals @ (residuals / weights)
            direction = residuals / weights + norm_sq / prev_norm_sq * direction
            matvec = (1 + _RIDGE) * weights * direction - self._times(direction)
            step_size = norm_sq / (direction @ matvec)
            effects = effects + step_size * direction
            residuals = residuals - step_size * matvec
            prev_norm_sq = norm_sq
        raise ConvergenceError("the month effects did not settle")

    def _times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the weighted adjacency matrix by a vector with one value per month."""
        if self._fetched is not None:
            months, other_months, overlaps = self._fetched
            return np.bincount(
                other_months, overlaps * vector[months], minlength=len(vector)
            )
        factors_df = create_monthly_df(self._links.sparkSession, "factor", vector)
        sums_df = (
            lookup_join(self._links, factors_df, "column")
            .groupBy("other")
            .agg(F.sum(col("overlap") * col("factor")))
        )
        months, totals = (column.to_numpy() for column in sums_df.toArrow().columns)
        return np.bincount(months, totals, minlength=len(vector))
