"""Hadoop FileSystem helpers for store operations that Spark's readers and writers don't cover."""

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return a directory's total size in bytes and file count, or ``(0, 0)`` if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return 0, 0
    summary = fs.getContentSummary(hadoop_path)
    return summary.getLength(), summary.getFileCount()


def leave_marker(spark: SparkSession, path: str, note: str = "") -> None:
    """Write a small marker file containing ``note``, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(note.encode())
    finally:
        stream.close()


def write_once(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small file by renaming a temporary one. Return False if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        return False
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    leave_marker(spark, temp_path, text)
    return fs.rename(_resolve_hadoop_path(spark, temp_path)[1], hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def delete_on_exit(spark: SparkSession, own_folder: str) -> None:
    """Mark a directory that this application just created for deletion when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    fs.deleteOnExit(hadoop_path)


def remove(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a directory that this application created and no longer needs."""
    fs, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    fs.delete(hadoop_path, True)
