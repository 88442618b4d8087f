"""File utilities for any Hadoop-compatible file system that Spark can access."""

import uuid
from collections.abc import Iterator
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute URI that Spark resolves `path` to, for use outside the JVM."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield file paths relative to `folder`. If it is a file, yield its name."""
    fs, hadoop_path = _resolve_path(spark, folder)
    stack = [("", hadoop_path)] if fs.exists(hadoop_path) else []
    while stack:
        prefix, hadoop_path = stack.pop()
        for status in fs.listStatus(hadoop_path):
            path = status.getPath()
            if status.isDirectory():
                stack.append((f"{prefix}{path.getName()}/", path))
            else:
                yield prefix + path.getName()


def get_total_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def write_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write `content` to a small file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as file:
        file.write(content)


def create_file_if_absent(spark: SparkSession, path: str, content: bytes) -> bool:
    """Create a small file via write-then-rename unless it exists. Return True if it was created.

    On file systems with atomic rename, such as HDFS, exactly one concurrent writer succeeds.
    Elsewhere, a file created at the same moment by another writer may go undetected.
    """
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_file(spark, temp_path, content)
    fs, target = _resolve_path(spark, path)
    try:
        if not fs.exists(target) and fs.rename(
            _resolve_path(spark, temp_path)[1], target
        ):
            return True
    except Py4JJavaError:
        if not fs.exists(target):
            raise
    if not fs.exists(target):
        raise OSError(f"Could not create {path}")
    return False


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes())


class ManagedFolders:
    """Allocates and tracks unique folder paths. The library only ever deletes these folders."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def new(self, prefix: str) -> str:
        """Return and track a new unique path that starts with `prefix`."""
        folder = prefix + uuid.uuid4().hex
        self._made.add(folder)
        return folder

    def remove_all_but(self, spark: SparkSession, folders_to_keep: set[str]) -> None:
        """Delete the folders tracked by this instance, except for `folders_to_keep`."""
        for folder in self._made - folders_to_keep:
            fs, hadoop_path = _resolve_path(spark, folder)
            fs.delete(hadoop_path, True)
        self._made &= folders_to_keep


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
