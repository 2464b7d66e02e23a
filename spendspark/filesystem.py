"""Thin wrappers around the Hadoop ``FileSystem`` API that work with any supported path scheme."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    """Return a class from the ``org.apache.hadoop.fs`` package."""
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, in the form Spark reports file paths."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def temp_directory(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary directory whose path starts with ``prefix``, and delete it on exit."""
    path = f"{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children."""
    fs, hadoop_path = locate(spark, folder)
    return sorted(
        file_status.getPath().getName() for file_status in fs.listStatus(hadoop_path)
    )


def move_to_directory(spark: SparkSession, path: str, folder: str) -> str:
    """Move a file or directory into ``folder``, creating ``folder`` if needed, and return the new path."""
    fs, source = locate(spark, path)
    target = f"{folder}/{source.getName()}"
    ensure_directory(spark, folder)
    if exists(spark, target) or not fs.rename(source, locate(spark, target)[1]):
        raise OSError(f"cannot move {path} to {target}")
    return target


def status(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a file's modification time in epoch milliseconds and its size in bytes."""
    fs, hadoop_path = locate(spark, path)
    file_status = fs.getFileStatus(hadoop_path)
    return file_status.getModificationTime(), file_status.getLen()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_head_and_tail(
    spark: SparkSession, path: str, count: int
) -> tuple[bytes, bytes]:
    """Read the first and last ``count`` bytes of a file."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        head = bytes(stream.readNBytes(count))
        stream.seek(max(fs.getFileStatus(hadoop_path).getLen() - count, 0))
        return head, bytes(stream.readNBytes(count))


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file. ``target`` must not already exist."""
    copy_args = *locate(spark, source), *locate(spark, target)
    get_hadoop_class(spark, "FileUtil").copy(
        *copy_args, False, False, spark._jsc.hadoopConfiguration()
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. ``path`` must not already exist."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str, draft_path: str) -> None:
    """Write a small text file atomically by staging it at ``draft_path`` and renaming it.

    ``draft_path`` should be a sibling of ``path``, and ``path`` must not already exist.
    """
    fs, target = locate(spark, path)
    _, staging_path = locate(spark, draft_path)
    write_bytes(spark, draft_path, text.encode())
    if fs.exists(target) or not fs.rename(staging_path, target):
        raise FileExistsError(f"another writer made {path} first")
