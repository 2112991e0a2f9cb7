"""File and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the absolute local path, or None if ``path`` is not on the local file system."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def get_total_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Return the total size in bytes of all files under ``paths``."""
    resolved_paths = (resolve_hadoop_path(spark, path) for path in paths)
    return sum(
        fs.getContentSummary(hadoop_path).getLength()
        for fs, hadoop_path in resolved_paths
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file, creating any missing parent directories."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. The destination directory must already exist on the same file system."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


def folder_depth(spark: SparkSession, path: str) -> int:
    """Return a directory's depth below the root. For a file or glob pattern, use the nearest ancestor directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    directory = fs.makeQualified(hadoop_path)
    while directory.depth() and not fs.isDirectory(directory):
        directory = directory.getParent()
    return directory.depth()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )
