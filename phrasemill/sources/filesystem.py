"""File utilities built on the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from phrasemill.errors import MissingSourceError


def resolve(spark: SparkSession, path: str):
    """Resolve a path string to a Hadoop ``(FileSystem, Path)`` pair."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``MissingSourceError`` if ``path`` does not exist."""
    if not exists(spark, path):
        raise MissingSourceError(f"The {what} does not exist: {path}")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into driver memory."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if ``path`` does not exist."""
    fs, hadoop_path = resolve(spark, path)
    fs.createNewFile(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique staging directory in ``parent``, hidden from Spark readers, and delete it on exit."""
    path = posixpath.join(parent, f"_staging-{uuid.uuid4().hex}")
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to the new path ``target`` on the same file system."""
    fs, source_path = resolve(spark, source)
    _, target_path = resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")
