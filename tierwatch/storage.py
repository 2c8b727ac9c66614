"""Helpers for Spark's configured Hadoop file system and for reliable checkpointing."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def iter_entry_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield a directory's entry names. A file yields its own name; a missing path yields nothing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            yield statuses.next().getPath().getName()


def list_files_recursive(spark: SparkSession, path: str) -> list[str]:
    """Recursively list files relative to ``path``. Return ``[""]`` for a file and ``[]`` for a missing path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    root, level_paths, listing = qualify_path(spark, path), hadoop_path, None
    # List a whole directory level per JVM call. Listing a file returns that file, so stop once nothing changes.
    while True:
        level_paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            fs.listStatus(level_paths)
        )
        prev_listing, listing = listing, spark._jvm.scala.Predef.genericWrapArray(
            level_paths
        ).mkString("\0")
        if listing == prev_listing:
            return [name.removeprefix(root)[1:] for name in listing.split("\0") if name]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, raising ``OSError`` on failure."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under ``parent``. It is deleted on success and kept for recovery on failure."""
    path = f"{parent}/{uuid.uuid4().hex}"
    yield path
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    If unset, it is initialized from ``spark.checkpoint.dir``. Only local sessions may omit that setting.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="tierwatch-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, purpose: str, output_path: str | None
) -> str:
    """Log and return ``output_path``, defaulting to a new work directory."""
    path = output_path or work_folder(spark, purpose)
    log.info("saving the %s to %s", purpose, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so the result survives executor loss."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()
