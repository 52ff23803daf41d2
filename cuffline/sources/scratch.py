"""Intermediate results, stored in the shared checkpoint folder to survive executor loss."""

import tempfile
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from cuffline.session import is_local_mode
from cuffline.sources.filesystem import FileSystem

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cuffline-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared scratch folder that is deleted when the Spark application ends."""
    root = get_shared_root(spark)
    return FileSystem(spark, root).session_folder(root, f"cuffline-{label}")


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it is computed only once.

    This truncates the lineage like a checkpoint, and also lets downstream steps prune columns and
    choose join strategies from the actual data size. If `folder` is given, it must be empty.
    """
    spark = rows.sparkSession
    folder = folder or create_scratch_folder(spark, "rows")
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


class IterationCheckpointer:
    """Checkpoints an iterative job's state, deleting each checkpoint once the next is written."""

    def __init__(self, spark: SparkSession):
        self._root = create_scratch_folder(spark, "iterations")
        self._files = FileSystem(spark, self._root)
        self._current = ExitStack()

    def advance(self, state_df: DataFrame) -> DataFrame:
        """Materialize the next state. The previously returned DataFrame can no longer be read."""
        with self._current.pop_all():
            folder = self._files.new_folder(
                self._root, "state", removed_by=self._current
            )
            return materialize(state_df, folder)
