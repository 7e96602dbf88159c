"""Materialise intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="batchward-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/batchward/{label}-{uuid.uuid4().hex}"


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, eagerly, and return it with its lineage truncated."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return df.checkpoint()


def checkpoint_with_total(df: DataFrame, total_expr: Column) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` eagerly and return it with a count or sum over its rows.

    An ``Observation`` would avoid the second scan, but in Spark 4.1 it leaves the session
    unserialisable, which breaks every MLlib model that keeps a training summary.
    """
    checkpointed_df = checkpoint_eagerly(df)
    return checkpointed_df, checkpointed_df.agg(total_expr).first()[0] or 0


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint directory and read it back.

    Unlike a checkpoint, Parquet offers compression, column pruning and accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
