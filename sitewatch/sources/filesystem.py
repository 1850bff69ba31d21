"""Folder operations on any Hadoop-compatible file system available to the session."""

import re

from pyspark.sql import SparkSession


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def literal(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under a folder that match a glob pattern."""
    fs, hadoop_path = _resolve_filesystem(spark, f"{literal(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. The target path must not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _resolve_filesystem(spark, target)[1]
    ):
        raise OSError(f"Cannot move {source} to {target}")


def remove_at_exit(spark: SparkSession, scratch_path: str) -> None:
    """Register a scratch folder created by this application for deletion at exit."""
    fs, hadoop_path = _resolve_filesystem(spark, scratch_path)
    fs.deleteOnExit(hadoop_path)


def remove_scratch_folder(spark: SparkSession, scratch_path: str) -> None:
    """Delete a folder now, but only if it was registered with ``remove_at_exit``."""
    fs, hadoop_path = _resolve_filesystem(spark, scratch_path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()
