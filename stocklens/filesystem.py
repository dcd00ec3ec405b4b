"""Small-file I/O via the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


def join_path(base_dir: str, *parts: str) -> str:
    """Append path components to ``base_dir``, which may be a URI."""
    return "/".join([base_dir.rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob syntax such as ``*`` and ``[1]`` so Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Hadoop FileSystem wrapper for listing directories and reading or writing one-line files."""

    def __init__(self, spark: SparkSession) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = self._hadoop.fs.Path

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def can_open(self, path: str) -> bool:
        """Return whether a file or directory exists, raising if it exists but is unreadable."""
        fs, hadoop_path = self._locate(path)
        if fs.isFile(hadoop_path):
            fs.open(hadoop_path).close()
        elif fs.exists(hadoop_path):
            fs.listStatusIterator(hadoop_path).hasNext()
        else:
            return False
        return True

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with the scheme and host Spark would resolve."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def names_in(self, directory: str) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the path is not a directory."""
        fs, hadoop_path = self._locate(directory)
        if not fs.isDirectory(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def first_line(self, path: str) -> str:
        """Read the first line of a file, such as one written by ``publish``."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            line = self._hadoop.io.Text()
            self._hadoop.util.LineReader(stream).readLine(line)
            return line.toString()

    def publish(self, path: str, line: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        fs, hadoop_path = self._locate(path)
        temp_path = hadoop_path.suffix(".draft")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(line.encode())
        if not fs.rename(temp_path, hadoop_path):
            raise OSError(f"could not create {path}")

    def rename(self, path: str, new_path: str) -> None:
        fs, hadoop_path = self._locate(path)
        if not fs.rename(hadoop_path, self._path_class(new_path)):
            raise OSError(f"could not rename {path}")

    def remove(self, scratch_dir: str) -> None:
        """Recursively delete a scratch directory that was named and written by this run."""
        fs, hadoop_path = self._locate(scratch_dir)
        fs.delete(hadoop_path, True)
