"""File operations that Spark's readers and writers lack, for any Hadoop-compatible filesystem."""

import uuid
from collections.abc import Callable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically in every session."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size of a directory in bytes, including subdirectories."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def require_replaceable(spark: SparkSession, folder: str, *own_prefixes: str) -> None:
    """Raise if `folder` contains anything but previous job output, to prevent data loss from a mistyped path."""
    allowed_prefixes = (*own_prefixes, "_SUCCESS", "_temporary", ".spark-staging-")
    unexpected = [
        name
        for name in list_folder(spark, folder)
        if not name.startswith(allowed_prefixes)
    ]
    if unexpected:
        raise FileExistsError(
            f"{folder} holds {unexpected[0]!r}, which is not earlier output of this job"
        )


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_new_file(spark: SparkSession, path: str, text: str) -> Callable[[], object]:
    """Write a small file atomically, failing if it exists, and return a function that deletes it."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    with closing(fs.create(_resolve_path(spark, temp_path)[1], False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)
    return lambda: fs.delete(hadoop_path, False)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to `target`, overwriting any existing file and creating missing parent directories."""
    source_fs, source_path = _resolve_path(spark, source)
    target_fs, target_path = _resolve_path(spark, target)
    if target_fs.isDirectory(target_path):
        raise IsADirectoryError(target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        source_fs, source_path, target_fs, target_path, False, source_fs.getConf()
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same filesystem, failing if `target` exists."""
    fs, source_path = _resolve_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, _resolve_path(spark, target)[1]
    ):
        raise OSError(f"Could not move {source} to {target}")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_new_folder(spark: SparkSession, folder: str) -> Callable[[], object]:
    """Create a directory, failing if it exists, and return a function that deletes it."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    return lambda: fs.delete(hadoop_path, True)


def make_temp_folder(spark: SparkSession, folder: str) -> Callable[[], object]:
    """Create a directory like `make_new_folder`, and also register it for deletion on application exit."""
    cleanup = make_new_folder(spark, folder)
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return cleanup
