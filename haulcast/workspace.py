"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

Lineage is cut by writing Parquet there. Such a table outlives any executor, and its true size is
known when Spark plans the next join.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from haulcast.session import overriding
from haulcast.sources.files import FileSystem

_RESIZE_CACHED_PARTITIONS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def get_shared_root(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder, removed when Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return (
        f"{(checkpoint_dir or _get_temp_dir()).rstrip('/')}/haulcast-{sc.applicationId}"
    )


@cache
def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="haulcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


class ScratchFolder:
    """A scratch directory under the shared root, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._own_path = new_scratch_path(spark, prefix)

    @property
    def path(self) -> str:
        return self._own_path

    def store(
        self, df: DataFrame, partition_by: str | None = None, codec: str | None = None
    ) -> DataFrame:
        """Write ``df`` to this directory as Parquet and return a DataFrame that reads it back.

        The directory is deleted when the application ends, unless it is discarded earlier.
        """
        try:
            df.write.parquet(self.path, partitionBy=partition_by, compression=codec)
        finally:
            FileSystem(self._spark).remove_at_exit(self._own_path)
        return self._spark.read.schema(df.schema).parquet(self.path)

    def discard(self) -> None:
        FileSystem(self._spark).remove(self._own_path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table that stays available to lazily evaluated results."""
    return ScratchFolder(df.sparkSession, "table").store(df)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse across the actions in a block. Lost partitions are recomputed."""
    with overriding(df.sparkSession, _RESIZE_CACHED_PARTITIONS):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


class LoopState:
    """Checkpoints the state of an iterative job, keeping only the latest checkpoint."""

    def __init__(self) -> None:
        self._newest: ScratchFolder | None = None

    def save(
        self, state_df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint ``state_df`` and return it with the ``metrics`` observed during the write."""
        observation = Observation()
        scratch_dir = ScratchFolder(state_df.sparkSession, "loop")
        metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
        checkpoint_df = scratch_dir.store(state_df.observe(observation, *metric_exprs))
        if self._newest:
            self._newest.discard()
        self._newest = scratch_dir
        return checkpoint_df, observation.get
