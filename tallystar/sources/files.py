"""Hadoop FileSystem helpers for listing paths and managing small marker files on any supported file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def is_nonempty_path(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file or a non-empty directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def require_input(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the path or glob pattern matches nothing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"Input not found: {path}")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def delete_folder(spark: SparkSession, scratch_dir: str) -> None:
    """Recursively delete a scratch directory that this application created and no longer reads."""
    fs, hadoop_path = _get_filesystem_and_path(spark, scratch_dir)
    fs.delete(hadoop_path, True)


def delete_on_exit(spark: SparkSession, scratch_dir: str) -> None:
    """Mark a scratch directory that this application has just created for deletion on exit."""
    fs, hadoop_path = _get_filesystem_and_path(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)
