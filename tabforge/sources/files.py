"""Helpers for directories and small files, such as configs and markers, on the session's Hadoop file systems."""

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if file_system.getUri().getScheme() == "file":
        # A checksum sidecar file would make a config file unreadable after a manual edit.
        file_system = file_system.getRawFileSystem()
    return file_system, hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with the file system and working directory that Spark would use."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Raises ``OSError`` if ``new_path`` exists or the rename fails."""
    source = _resolve_hadoop_path(spark, path)[1]
    target = _resolve_hadoop_path(spark, new_path)[1]
    # Unlike the raw local file system, the session's file system also renames the checksum file.
    if exists(spark, new_path) or not source.getFileSystem(
        spark._jsc.hadoopConfiguration()
    ).rename(source, target):
        raise OSError(f"cannot rename {path} to {new_path}")


def remove_directory(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created during this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"no file at {path}")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent directories if needed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file. Raises ``ValueError`` if the file cannot be parsed."""
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a value as pretty-printed JSON so that it is easy to read and edit."""
    write_text(spark, path, json.dumps(value, indent=2) + "\n")
