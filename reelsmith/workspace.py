"""Spark execution utilities. Intermediate results are written to shared storage so they survive executor loss."""

from __future__ import annotations

import re
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import ClassVar, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from reelsmith.sources.storage import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_ROW_GROUP_BYTES = 128 * 1024 * 1024
_MIN_BYTES_PER_TASK = 256 * 1024
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="reelsmith-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def _create_folder(spark: SparkSession, prefix: str) -> Folder:
    folder = Folder(spark, get_shared_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    folder.create_temporary()
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the shared root. It is deleted on application exit."""
    return _create_folder(spark, prefix).path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Best for narrow results that are read in full."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table. Unlike a checkpoint, it supports pruning and has size statistics."""
    return _store(df, _create_folder(df.sparkSession, "table"))


def _store(df: DataFrame, folder: Folder) -> DataFrame:
    path = f"{folder.path}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchScope:
    """A context manager that frees the disk space used by intermediate results.

    Within the scope, each query's shuffle files are cleaned up when it finishes. Tables written with :meth:`table`
    are deleted on exit, so use :func:`materialize` for results that must outlive the scope.
    """

    # Scopes may nest or run concurrently. Each session has a stack with one entry per scope, its original setting first.
    _open_blocks: ClassVar[dict[SparkSession, list[str]]] = {}
    _lock = threading.Lock()

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, Folder] = {}

    def __enter__(self) -> ScratchScope:
        with self._lock:
            self._open_blocks.setdefault(self._spark, []).append(
                self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
            )
            self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *_) -> None:
        with self._lock:
            self._spark.conf.set(
                _SHUFFLE_CLEANUP_CONF, self._open_blocks[self._spark].pop()
            )
            if not self._open_blocks[self._spark]:
                del self._open_blocks[self._spark]
        self.drop(*self._folders)

    def table(self, df: DataFrame) -> DataFrame:
        folder = _create_folder(self._spark, "table")
        materialized_df = _store(df, folder)
        self._folders[materialized_df] = folder
        return materialized_df

    def drop(self, *tables: DataFrame) -> None:
        """Delete scratch tables of this scope that are no longer needed."""
        for table in tables:
            self._folders.pop(table).withdraw()

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a scratch table of this scope until application exit."""
        del self._folders[table]
        return table


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within a ``with`` block, preserving its partitioning. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def collect_at_most(df: DataFrame, limit: int) -> list:
    """Collect the values of a single-column DataFrame. Raises instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"{df.columns[0]} has more than {limit} values")
    return [value for (value,) in rows]


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work. Large inputs are unchanged.

    A scan never splits a Parquet row group, so a table with few row groups would otherwise use only a few cores.
    """
    if df.isStreaming:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    n_tasks = min(n_cores, n_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_tasks)
        if n_tasks > 1 and n_bytes < n_cores * _ROW_GROUP_BYTES / 2
        else df
    )


def with_fixed_partitions(df: DataFrame) -> DataFrame:
    """Pin the partitioning of ``df`` so that it is the same on every read. Evaluation remains lazy.

    Spark replans a file scan on each use based on the current executor count, which would change row ids.
    """
    spark = df.sparkSession
    internal_rdd = df._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            internal_rdd, df._jdf.schema(), False
        ),
        spark,
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, inheriting the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
