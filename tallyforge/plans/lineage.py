"""Scratch directories and lineage truncation that tolerate executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession

from tallyforge.functions.expressions import aliased_columns


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyforge-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, for iterative algorithms and jobs with multiple actions."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_count(df: DataFrame, condition: str) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and count the rows matching `condition` in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        df.observe(observation, *aliased_columns(hits=f"count_if({condition})"))
    )
    return checkpointed, observation.get.get("hits", 0)


def save_and_count(df: DataFrame, condition: str = "true") -> tuple[DataFrame, int]:
    """Write a DataFrame to a scratch directory as Parquet and count the rows matching `condition` in the same pass.

    Use this for iterative self-joins. A checkpoint retains the optimizer's size estimate, which compounds with each
    join; reading the data back from Parquet resets the estimate to the actual size.
    """
    observation = Observation()
    path = scratch_folder(df.sparkSession, "step")
    df.observe(
        observation, *aliased_columns(hits=f"count_if({condition})")
    ).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), observation.get.get(
        "hits", 0
    )
