"""Streaming binary file I/O inside Spark tasks, on any file system that Arrow supports.

Arrow treats a path without a scheme as local, whereas Spark uses the cluster's default file
system. Paths must therefore be fully qualified before they are passed to a task.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from stocklens.filesystem import FileSystem, join_path

_OBJECT_STORES = ("s3", "gcs")


def make_path_qualifier(spark: SparkSession) -> Callable[[str], str]:
    """Return a serializable equivalent of ``FileSystem.qualified`` for use inside tasks."""
    root, working_dir = map(FileSystem(spark).qualified, ("/", "."))

    def qualify_path(path: str) -> str:
        if re.match(r"[A-Za-z][\w+.-]*:/", path):
            return path
        return (
            join_path(root, path[1:])
            if path.startswith("/")
            else join_path(working_dir, path)
        )

    return qualify_path


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, fs_path = _locate(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that a failed task can be retried safely."""
    filesystem, fs_path = _locate(path)
    parent_dir, _, name = fs_path.rpartition("/")
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    if filesystem.type_name not in _OBJECT_STORES:
        filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path (Hadoop schemes, unescaped) to an Arrow file system and path."""
    uri_match = re.match(r"(?!file:)(\w+://[^/]*)(.*)", path)
    if not uri_match:
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)
    filesystem, root = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri_match[1]))
    return filesystem, root.rstrip("/") + uri_match[2]
