"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillsight.session import is_local
from tillsight.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory. Only a local session may fall back to a temporary one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillsight-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty folder under the checkpoint directory that lasts until the application exits."""
    return (
        Folder(spark, get_checkpoint_dir(spark)) / f"tillsight-{uuid.uuid4().hex}"
    ).create_temporary()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage to avoid recomputing it on reuse or executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet. Use for large results that benefit from compression and pruning."""
    folder = create_scratch_folder(df.sparkSession) / "table"
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.pattern)
