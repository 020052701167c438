"""Test that intermediate results are stored in the shared checkpoint directory and survive executor loss."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import to_sorted_tuples
from tillstar.operators.ordering import number_rows
from tillstar.scratch import get_shared_folder, resolve_work_folder


def test_work_folder_is_under_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(resolve_work_folder(spark)).parent == Path(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_row_numbers_are_stable_after_executor_loss(spark, like_a_cluster):
    numbered_df = number_rows(spark.range(0, 5000, 1, 4), ["id"], "n").repartition(
        3, "n"
    )
    rows_before = to_sorted_tuples(numbered_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert (
        to_sorted_tuples(numbered_df)
        == rows_before
        == [(n, n + 1) for n in range(5000)]
    )
