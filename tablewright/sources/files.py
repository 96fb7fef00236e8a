"""File utilities for any Hadoop-compatible file system (HDFS, object store or local)."""

from __future__ import annotations

import uuid
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern. Intended for a small number of matches."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def count_row_groups(spark: SparkSession, uri: str) -> int:
    """Count the row groups in a Parquet file, given its URI from ``DataFrame.inputFiles``."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    _, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing content."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a single-line marker file, overwriting any existing content."""
    write_bytes(spark, path, f"{text}\n".encode())


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the line written by ``write_marker``, or ``None`` if it is missing or truncated."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        content = bytes(stream.readAllBytes())
    return content[:-1].decode() if content.endswith(b"\n") else None


class OwnedFolderRegistry:
    """Tracks the folders that this application created and is therefore allowed to delete."""

    def __init__(self) -> None:
        self._paths: set[str] = set()

    def make(self, spark: SparkSession, path: str) -> None:
        """Create a folder and register it as owned. An existing folder is not registered."""
        if not exists(spark, path):
            make_folder(spark, path)
            self._paths.add(path)

    def remove_if_own(self, spark: SparkSession, path: str) -> None:
        """Delete a folder only if it was created by ``make``."""
        if path in self._paths:
            self._paths.remove(path)
            fs, hadoop_path = _get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


class TemporaryFolder:
    """A randomly named temporary folder, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/tablewright-{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
