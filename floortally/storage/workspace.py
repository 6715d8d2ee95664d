"""Intermediate data stored in the shared checkpoint directory, where it survives executor loss."""

import tempfile
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from floortally.storage.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="floortally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_run_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_files(df: DataFrame, path: str) -> DataFrame:
    """Like ``materialize``, but write to a new Parquet directory so the optimizer gets accurate size statistics.

    A checkpoint inherits the size estimate of its plan, which is squared by every self-join.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def iterate_until(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` at least once and repeat until convergence, keeping only the latest iteration on disk."""
    iterations_dir = Folder(df.sparkSession, make_run_path(df.sparkSession, "passes"))
    current_dir = iterations_dir.new_child()
    df = materialize_as_files(step(df), current_dir.path)
    while not has_converged(df):
        previous_dir = current_dir
        current_dir = iterations_dir.new_child()
        df = materialize_as_files(step(df), current_dir.path)
        previous_dir.remove()
    return df
