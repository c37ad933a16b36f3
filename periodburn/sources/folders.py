"""Directory utilities and scratch space on the file system Spark is configured to use."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_active_scratch_dir: ContextVar[str | None] = ContextVar("open_scratch", default=None)


class HadoopDirectory:
    """Wraps Hadoop's ``FileSystem`` for file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def modified(self, name: str) -> int:
        return self._files.getFileStatus(self._child(name)).getModificationTime()

    def touch(self, name: str) -> None:
        self._files.create(self._child(name)).close()

    def move(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"cannot move {name} to {new_name} in {self._path}")

    def _child(self, name: str):
        return self._new_path(self._path, name)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="periodburn-"))
    return sc.getCheckpointDir()


def generate_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for output that the caller will read later."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch directory that holds all data materialized in the block and is deleted on exit."""
    path = generate_output_path(spark, "scratch")
    token = _active_scratch_dir.set(path)
    try:
        yield path
    finally:
        _active_scratch_dir.reset(token)
        scratch_dir = HadoopDirectory(spark, path)
        scratch_dir._files.delete(scratch_dir._path, True)


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it is computed only once.

    Uses the active scratch directory, falling back to the shared directory. Unlike a cache, the
    copy survives executor loss, truncates the lineage and gives the optimizer accurate size statistics.
    """
    spark = frame.sparkSession
    path = (
        f"{_active_scratch_dir.get() or get_shared_dir(spark)}/step-{uuid.uuid4().hex}"
    )
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
