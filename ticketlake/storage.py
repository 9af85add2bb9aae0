"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WRITE_OPTIONS = {
    # Tables write their own commit markers, so _SUCCESS files are unnecessary.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # Embedding values rarely repeat, so dictionary encoding only adds overhead.
    "parquet.enable.dictionary#embedding.list.element": "false",
}


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``directory`` matching the glob ``pattern``; empty if the directory is missing."""
    fs, glob_path = _get_fs_and_path(spark, f"{escape_glob(directory)}/{pattern}")
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(glob_path)
    )
    if not paths:
        return []
    # Concatenate in the JVM to fetch the listing in one Py4J call instead of several per path.
    return sorted(
        _get_java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file; fail if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, directory: str, filename: str, text: str) -> None:
    """Create a small UTF-8 file atomically by writing to a temporary file and renaming it."""
    fs, temp_path = _get_fs_and_path(spark, f"{directory}/_draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, _get_fs_and_path(spark, f"{directory}/{filename}")[1]):
        raise OSError(f"could not create {directory}/{filename}")


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Move the completed file at ``staging_path`` to ``path``, overwriting it atomically where supported."""
    fs, target_path = _get_fs_and_path(spark, path)
    rename_enum = _get_java_class(spark, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context_class = _get_java_class(spark, "org.apache.hadoop.fs.FileContext")
    file_context = file_context_class.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(_get_fs_and_path(spark, staging_path)[1], target_path, options)


def create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique temporary directory that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"could not make a new folder at {path}")
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique temporary directory and delete it when the context exits."""
    path = create_temp_dir(spark, parent, prefix)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
