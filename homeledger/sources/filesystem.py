"""List files, read header lines and write marker files on any file system Spark supports."""

import re
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for a file or folder. ``modified`` is in milliseconds since the Unix epoch."""

    name: str
    path: str
    is_file: bool
    size: int
    modified: int


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper for the Hadoop file system of ``path``, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._path = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._text = getattr(jvm, "org.apache.hadoop.io.Text")
        self._line_reader = getattr(jvm, "org.apache.hadoop.util.LineReader")
        self._jvm = jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(path).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def describe(self, path: str) -> FileEntry:
        return self._describe(self._fs.getFileStatus(self._path(path)))

    def children(self, folder: str) -> list[FileEntry]:
        """List the direct children of ``folder`` sorted by name, or ``[]`` if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(map(self._describe, self._fs.listStatus(self._path(folder))))

    def matches(self, pattern: str) -> list[FileEntry]:
        """List the entries that match a glob pattern, sorted by name."""
        return sorted(
            map(self._describe, self._fs.globStatus(self._path(pattern)) or ())
        )

    def count_matches(self, pattern: str) -> int:
        """Count the paths that match a glob pattern."""
        return len(self._fs.globStatus(self._path(pattern)) or ())

    def first_line(self, path: str) -> str:
        """Read only the first line of a UTF-8 file."""
        line = self._text()
        with closing(self._line_reader(self._fs.open(self._path(path)))) as reader:
            reader.readLine(line)
        return line.toString()

    def write_line(self, path: str, line: str) -> None:
        """Create or overwrite a single-line file, creating parent folders as needed."""
        with closing(self._fs.create(self._path(path), True)) as stream:
            stream.write(f"{line}\n".encode())

    def copy(self, source: str, target: str) -> None:
        """Copy a file to a new path, which may be on another file system."""
        source = self._path(source)
        target = self._path(target)
        getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            self._fs,
            source,
            target.getFileSystem(self._settings),
            target,
            False,
            self._settings,
        )

    def remove(self, folder: str) -> None:
        """Recursively delete a folder that the caller created."""
        self._fs.delete(self._path(folder), True)

    @staticmethod
    def _describe(status) -> FileEntry:
        path = status.getPath().toString()
        name = path.rpartition("/")[2]
        return FileEntry(
            name, path, status.isFile(), status.getLen(), status.getModificationTime()
        )
