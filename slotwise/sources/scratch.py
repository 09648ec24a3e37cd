"""Scratch tables in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from slotwise.sources.files import resolve_hadoop_path

Stage = Callable[[DataFrame], DataFrame]

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``; it is removed when the application ends."""
    path = f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly materialize ``df`` to a scratch table and return that table.

    This truncates the lineage of a result that is reused or feeds a loop. Unlike a checkpoint,
    the table has size statistics and supports column pruning.
    """
    return _write(
        df, f"{create_scratch_dir(df.sparkSession, 'stage')}/rows", partition_by
    )


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``stage`` whose tables are deleted when the context exits.

    Results used outside the context must not depend on those tables, so materialize them with
    ``stage`` first.
    """
    scratch_dir = create_scratch_dir(spark, "interim")
    try:
        yield lambda df: _write(df, f"{scratch_dir}/{uuid4().hex}")
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, cleaning up shuffle files no longer needed."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_DROP_SHUFFLE_FILES)
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path, partitionBy=partition_by, compression="zstd")
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="slotwise-"))
    return sc.getCheckpointDir()
