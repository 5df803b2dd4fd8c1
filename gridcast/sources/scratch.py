"""Intermediate results, persisted in the shared checkpoint directory to survive executor loss."""

import queue
import tempfile
import threading
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_OBSERVATION_SECONDS = 3


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gridcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/gridcast/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame as Parquet, giving downstream steps pruning and size statistics."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint, preserving its partitioning and ordering."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_measure(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute global aggregates in the same pass.

    Spark delivers observed metrics through its listener bus, which drops events when overloaded.
    On timeout, the aggregates are computed from the checkpoint instead.
    """
    observation = Observation()
    metrics_queue = queue.SimpleQueue()
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    checkpointed_df = checkpoint(df.observe(observation, *agg_exprs))
    threading.Thread(
        target=lambda: metrics_queue.put(observation.get), daemon=True
    ).start()
    try:
        return checkpointed_df, metrics_queue.get(timeout=_OBSERVATION_SECONDS)
    except queue.Empty:
        return checkpointed_df, checkpointed_df.agg(*agg_exprs).first().asDict()
