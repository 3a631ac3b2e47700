"""Small-file utilities built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

from __future__ import annotations

import threading
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# A local rename overwrites its target, so the existence check and the rename must happen under one lock.
_rename_lock = threading.Lock()


def _resolve_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark treats as hidden. Empty if the folder is missing."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a text file. Raises FileExistsError if the path already exists."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}.draft"
    fs, hadoop_path = _resolve_filesystem(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder without overwriting. Raises FileExistsError if `new_path` already exists."""
    fs, source = _resolve_filesystem(spark, path)
    _, target = _resolve_filesystem(spark, new_path)
    with _rename_lock:
        if fs.exists(target):
            raise FileExistsError(new_path)
        if not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
            raise OSError(f"could not rename {path} to {new_path}")


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under `parent`. Only that folder is deleted when the application exits."""
    path = qualify_path(spark, f"{parent}/{prefix}-{uuid4().hex}")
    create_folder(spark, path)
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path
