"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.files import Folder

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    with _folder_lock:
        folder = spark.conf.get(_CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
        if not folder:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_CONF} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="tillstar-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_work_folder(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return a job's output path: `work_dir` if given, otherwise a unique path under the shared folder."""
    return (
        work_dir.rstrip("/")
        if work_dir
        else f"{get_shared_folder(spark)}/tillstar-{uuid.uuid4().hex}"
    )


def new_run_folder(spark: SparkSession, work_dir: str | None, name: str) -> str:
    """Return the next `<name>/run-<number>` path in the work folder, so that reruns do not overwrite earlier output."""
    runs_folder = Folder(spark, f"{resolve_work_folder(spark, work_dir)}/{name}")
    return runs_folder.child(runs_folder.next_numbered("run-"))


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, so later steps see the same rows even if executors are lost."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_as_parquet(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Like `checkpoint_rows`, but use Parquet for compression, column pruning and accurate size statistics.

    A native checkpoint keeps its plan's size estimate, which each self-join in a loop squares. However, Spark cleans up
    native checkpoints, whereas these files remain until the application ends, so streams should use `checkpoint_rows`.
    """
    path = resolve_work_folder(df.sparkSession)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
