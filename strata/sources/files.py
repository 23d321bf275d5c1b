"""File system helpers for directories and small metadata files, using the session's Hadoop configuration."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import SparkSession


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, resolved against the default file system and working directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the same path as `get_absolute_path`, as a percent-encoded URI."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def exceeds_total_size(
    spark: SparkSession, uris: Iterable[str], max_bytes: int
) -> bool:
    """Return whether the files at the percent-encoded URIs total more than `max_bytes`, stopping once they do."""
    resolved_paths = (_resolve_path(spark, unquote(uri)) for uri in uris)
    sizes = (
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )
    return any(total > max_bytes for total in accumulate(sizes))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM, since fetching them individually takes four Py4J round trips each.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    lines = (
        _get_java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .splitlines()
    )
    return sorted(
        name
        for name in map(posixpath.basename, lines)
        if not name.startswith((".", "_"))
    )


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    _create_file(*_resolve_path(spark, path), content)


def read_json_lines(spark: SparkSession, path: str) -> list:
    """Return the values in a small JSON Lines file, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    stream = fs.open(hadoop_path)
    try:
        return [json.loads(line) for line in bytes(stream.readAllBytes()).splitlines()]
    finally:
        stream.close()


def write_json_lines(spark: SparkSession, path: str, values: Iterable) -> None:
    """Write or replace a small JSON Lines file by renaming a temp file, so a failure never leaves a partial write."""
    fs, target_path = _resolve_path(spark, path)
    if fs.getScheme() == "file":
        # Bypass checksums, since a checksum sidecar file cannot be renamed atomically with the data file.
        fs = fs.getRawFileSystem()
    _, temp_path = _resolve_path(
        spark, f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
    )
    _create_file(
        fs, temp_path, "".join(f"{json.dumps(value)}\n" for value in values).encode()
    )
    if not fs.rename(temp_path, target_path):
        rename_enum = _get_java_class(spark, "org.apache.hadoop.fs.Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").rename(
            fs, temp_path, target_path, options
        )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named directory under `parent`, yield its path, and delete it on exit."""
    temp_dir = f"{parent}/strata-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def _create_file(fs, hadoop_path, content: bytes) -> None:
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
