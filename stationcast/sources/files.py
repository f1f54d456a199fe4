"""Helpers for files and directories on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, using Spark's default scheme, host and working directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape the glob metacharacters in ``path`` so that it matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def iter_matching_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the paths matching the glob ``pattern`` in descending order, fetching each lazily from the JVM."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return (
        status.getPath().toString()
        for status in reversed(file_system.globStatus(hadoop_path) or ())
    )


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file unless it exists, using a temporary file and a rename to hide partial writes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        _, temp_path = _resolve_hadoop_path(
            spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        )
        with closing(file_system.create(temp_path)) as stream:
            stream.write(text.encode())
        if not file_system.rename(temp_path, hadoop_path) and not file_system.exists(
            hadoop_path
        ):
            raise OSError(f"Could not write {path}.")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique subdirectory of ``parent``, and recursively delete only that subdirectory on exit."""
    path = f"{parent}/run-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)
