"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a directory or glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """List the paths directly under ``folder``, excluding dotfiles. Return an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(f"{folder}/{name}" for name in names if not name.startswith("."))


def ensure_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def write_marker(spark: SparkSession, folder: str, name: str) -> None:
    """Create a one-line marker file in ``folder`` if it does not exist. Readers never see a partial write."""
    fs, marker_path = _get_filesystem_and_path(spark, f"{folder}/{name}")
    if fs.exists(marker_path):
        return
    _, temp_path = _get_filesystem_and_path(spark, f"{folder}/.{uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(bytearray(f"{name}\n", "utf-8"))
    finally:
        stream.close()
    if not fs.rename(temp_path, marker_path):
        raise OSError(f"could not create {folder}/{name}")


def get_or_record_value(spark: SparkSession, folder: str, value: str) -> str:
    """Return the value already recorded in ``folder``, or record and return ``value`` if there is none."""
    if marker_paths := list_children(spark, folder):
        return marker_paths[0].rpartition("/")[2]
    write_marker(spark, folder, value)
    return value


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a staging directory under ``parent`` that is deleted on success and kept on failure."""
    folder = f"{parent}/{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    yield folder
    fs.delete(hadoop_path, True)
