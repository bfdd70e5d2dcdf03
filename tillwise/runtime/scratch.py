"""Scratch storage for intermediate results that survives executor loss."""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized: weakref.WeakSet[DataFrame] = weakref.WeakSet()
# Per session: the number of active writes and the value of `_SHUFFLE_CLEANUP_KEY` before the first one started.
_active_writes: dict[SparkSession, tuple[int, str]] = {}
_active_writes_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not scratch_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        scratch_dir = tempfile.mkdtemp(prefix="tillwise-")
        atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the scratch directory, truncating its lineage. A no-op if it is already materialized."""
    if df not in _materialized:
        get_scratch_dir(df.sparkSession)
        df = df.checkpoint()
        _materialized.add(df)
    return df


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize the result of an iterative computation and immediately delete its upstream shuffle files."""
    checkpointed = materialize(df)
    df.rdd.cleanShuffleDependencies()
    return checkpointed


def store(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new Parquet table in the scratch directory and read it back."""
    return _write_table(df, new_scratch_path(df.sparkSession, label))


class Workspace:
    """A temporary directory for a job's large intermediate tables, deleted when the `with` block exits.

    Unlike checkpoints, these tables support column pruning, give the optimizer accurate size statistics and are
    cleaned up deterministically. Results needed after the block must be stored or materialized before it exits.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, label)
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        self._remove(self._folder)

    def new_path(self) -> str:
        """Return a unique path in the workspace."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` to a Parquet table in the workspace and read it back."""
        path = self.new_path()
        table = _write_table(df, path)
        self._paths[table] = path
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by `store` without waiting for the block to exit."""
        for table in tables:
            self._remove(self._paths.pop(table))

    def _remove(self, directory: str) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(directory)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def _write_table(df: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized.add(table)
    return table


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a write finishes instead of waiting for garbage collection.

    The setting is session-wide, so with concurrent writes the last one to finish restores the original value.
    """
    with _active_writes_lock:
        n_active, original_value = _active_writes.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_KEY),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        _active_writes[spark] = n_active + 1, original_value
    try:
        yield
    finally:
        with _active_writes_lock:
            if n_active := _active_writes.pop(spark)[0] - 1:
                _active_writes[spark] = n_active, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)
