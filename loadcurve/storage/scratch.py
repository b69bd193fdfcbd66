"""Scratch space under ``spark.checkpoint.dir``, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loadcurve.session import is_local
from loadcurve.storage.files import unique_name


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadcurve-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory, without creating it."""
    return f"{_checkpoint_root(spark)}/loadcurve/{purpose}-{unique_name()}"


class Workspace:
    """A temporary directory for intermediate results.

    It is deleted when its ``with`` block exits or, if there is none, when the application exits.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self._path = new_scratch_path(spark, purpose)
        self._made_here = spark._jvm.org.apache.hadoop.fs.Path(self._path)
        self._fs = self._made_here.getFileSystem(spark._jsc.hadoopConfiguration())
        self._fs.mkdirs(self._made_here)
        self._fs.deleteOnExit(self._made_here)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self._fs.delete(self._made_here, True)
        self._fs.cancelDeleteOnExit(self._made_here)

    def new_path(self) -> str:
        return f"{self._path}/{unique_name()}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and read them back."""
        path = self.new_path()
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` to Parquet so that a lazy result can reuse them without recomputation.

    Unlike a cache, the written copy survives executor loss and supports column pruning. It is kept
    until the application exits.
    """
    return Workspace(rows.sparkSession, purpose).store(rows)


@contextmanager
def staged(spark: SparkSession, rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize`, but read back through ``spark`` and deleted when the block exits."""
    with Workspace(spark, purpose) as workspace:
        yield workspace.store(rows)
