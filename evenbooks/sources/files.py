"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import re
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for a file or directory."""

    path: str
    size: int
    modified: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `root`, using the session's configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def matching(self, folder: str, pattern: str) -> list[FileEntry]:
        """List the entries under `folder` that match a glob pattern, sorted by path."""
        return [_entry(status) for status in self._glob(folder, pattern)]

    def files_below(self, folder: str, pattern: str = "*") -> list[FileEntry]:
        """Recursively list the files under `folder` whose names match a glob pattern."""
        files, glob_prefix = [], ""
        while len(self._glob(folder, f"{glob_prefix}*")):
            files += [
                _entry(status)
                for status in self._glob(folder, glob_prefix + pattern)
                if status.isFile()
            ]
            glob_prefix += "*/"
        return files

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the name of the last glob match without fetching the others from the JVM."""
        statuses = self._glob(folder, pattern)
        return (
            statuses[len(statuses) - 1].getPath().getName() if len(statuses) else None
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raises `FileExistsError` if `path` exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.pending"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file without overwriting an existing one."""
        if self.exists(new_path) or not self._system.rename(
            self._path(path), self._path(new_path)
        ):
            raise FileExistsError(new_path)

    def _glob(self, folder: str, pattern: str):
        escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
        return self._system.globStatus(self._path(f"{escaped_folder}/{pattern}")) or []


def _entry(status) -> FileEntry:
    return FileEntry(
        status.getPath().toString(), status.getLen(), status.getModificationTime()
    )
