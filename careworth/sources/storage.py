"""File utilities built on the Hadoop FileSystem API, so paths resolve as they do in Spark."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import SparkSession


class StoredFile(NamedTuple):
    """A file or directory with its size in bytes."""

    path: str
    size: int


def natural_sort_key(name: str) -> list[str | int]:
    """Return a natural sort key, so that ``part-99999`` sorts before ``part-100000``."""
    tokens = re.split(r"([0-9]+)", name)
    return [int(token) if index % 2 else token for index, token in enumerate(tokens)]


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def contains_only_spark_output(
    spark: SparkSession, path: str, prefix: str = "part-"
) -> bool:
    """Return whether the path is missing or contains only Spark output and hidden marker files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return True
    spark_entries = fs.globStatus(hadoop_path.suffix(f"/{{{prefix},_,.}}*")) or []
    return len(spark_entries) == len(fs.listStatus(hadoop_path))


def get_disk_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count and total bytes under a path, or zeros if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0, 0
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def list_files(spark: SparkSession, path: str) -> list[StoredFile]:
    """List a single file or a directory's entries in natural order, skipping those Spark hides."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    files = [
        StoredFile(entry.getPath().toString(), entry.getLen()) for entry in entries
    ]
    visible = [
        file
        for file in files
        if not file.path.rpartition("/")[2].startswith(("_", "."))
    ]
    return sorted(visible, key=lambda file: natural_sort_key(file.path))
