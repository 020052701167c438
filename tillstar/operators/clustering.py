"""MLlib k-means with no empty clusters and results that are independent of input partitioning."""

from __future__ import annotations

import math
from itertools import islice

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count_distinct,
    lit,
    sqrt,
    to_json,
    zip_with,
)

from tillstar.scratch import checkpoint_rows

NUM_INITIALIZATIONS = 3

_MAX_SEEDS = 30
_MAX_ITERATIONS = 1000
_POINTS_PER_TASK = 10_000


def cluster_profiles(points: DataFrame, id_column: str, num_clusters: int) -> DataFrame:
    """Cluster points by `profile`, an array of doubles, adding a `cluster` label and the `distance` to its centroid.

    `points` must be checkpointed. There are fewer than `num_clusters` clusters only if there are fewer distinct
    profiles. Each point is assigned to its nearest centroid, and each centroid is the mean of its points.
    """
    count, distinct_count = points.agg(F.count("*"), count_distinct("profile")).first()
    if distinct_count <= num_clusters:
        return points.withColumns({"cluster": to_json("profile"), "distance": lit(0.0)})

    # MLlib samples initial centroids per partition, so repartition and sort by id to make the result deterministic.
    partitioned = points.repartition(
        math.ceil(count / _POINTS_PER_TASK), id_column
    ).sortWithinPartitions(id_column)
    vectors = checkpoint_rows(
        partitioned.withColumn("features", array_to_vector(col("profile")))
    )
    model = _fit_best_model(vectors, num_clusters)

    centroid = lit([centroid.tolist() for centroid in model.clusterCenters()])[
        col("prediction")
    ]
    squared_diffs = zip_with(
        "profile", centroid, lambda x, mean: (x - mean) * (x - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return model.transform(vectors).select(
        *points.columns,
        col("prediction").cast("string").alias("cluster"),
        distance.alias("distance"),
    )


def _fit_best_model(vectors: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit with several seeds and return the model with the lowest training cost, skipping any with an empty cluster."""
    k_means = KMeans(k=num_clusters, tol=1e-12, maxIter=_MAX_ITERATIONS)
    models = (k_means.setSeed(seed).fit(vectors) for seed in range(_MAX_SEEDS))
    valid_models = (
        model
        for model in models
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters
    )
    candidates = list(islice(valid_models, NUM_INITIALIZATIONS))
    if not candidates:
        raise RuntimeError(f"none of {_MAX_SEEDS} starts gave {num_clusters} clusters")
    return min(candidates, key=lambda model: model.summary.trainingCost)
