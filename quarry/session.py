"""Session helpers shared by the jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "quarry", master: str | None = None) -> SparkSession:
    """Session with the settings the jobs are tuned for (AQE on, UI off, RocksDB state store)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory); the cluster names it, so jobs never fall back to a machine-local path.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
            "to cut lineage and to keep streaming progress"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run's intermediate data."""
    return f"{checkpoint_root(spark)}/quarry-{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that stores a DataFrame in shared storage and returns the stored table.

    Everything stored is deleted at the end of the ``with`` block, so nothing lazy that
    reads it may leave the block.
    """
    folder = scratch_path(spark, name)
    count = 0

    def store(df: DataFrame) -> DataFrame:
        nonlocal count
        count += 1
        df.write.parquet(f"{folder}/{count}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{count}")

    try:
        yield store
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used by iterative algorithms so that plans do not grow with the number of
    rounds; a reliable checkpoint survives the loss of executors.
    """
    checkpoint_root(df.sparkSession)
    # Writing a checkpoint re-runs the plan unless its result is cached, so
    # cache it for the duration of the write.
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
