"""Shared storage access, using the Hadoop FileSystem API on the driver and PyArrow on executors."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class HadoopPath:
    """A path whose file system is resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this exact path."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def matches_any(self) -> bool:
        """Return whether this path or glob pattern matches anything."""
        return bool(self._system.globStatus(self._path))

    def size(self) -> int:
        """Return the total size in bytes of this path or glob pattern, including subdirectories."""
        statuses = self._system.globStatus(self._path)
        return sum(
            self._system.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._path, False).close()

    def create_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._path)

    def absolute(self) -> str:
        """Return the fully qualified path in the format used by Spark's readers."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which resolves identically on every node."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()


class UniqueFolder(HadoopPath):
    """A directory with a unique, UUID-based name. No other kind of directory is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)

    def discard(self) -> None:
        """Delete the directory and its contents."""
        self._system.delete(self._path, True)


class ExecutorFolder:
    """Executor-side access to a directory, given a URI from `HadoopPath.uri`."""

    def __init__(self, uri: str):
        scheme, _, rest = uri.partition(":")
        self._system, self._root = arrow_fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
        )

    def read(self, name: str) -> bytes | None:
        """Return the file's contents, or None if it does not exist."""
        try:
            with self._system.open_input_file(f"{self._root}/{name}") as source:
                return source.read()
        except FileNotFoundError:
            return None

    def exists(self, name: str) -> bool:
        """Return whether a file with this name exists."""
        return self._system.get_file_info(f"{self._root}/{name}").is_file

    def move(self, name: str, new_name: str) -> None:
        """Move a file within this directory, creating subdirectories as needed."""
        target_path = f"{self._root}/{new_name}"
        self._system.create_dir(posixpath.dirname(target_path))
        self._system.move(f"{self._root}/{name}", target_path)

    def size(self, name: str) -> int:
        """Return the file's size in bytes. The file must exist."""
        with self._system.open_input_file(f"{self._root}/{name}") as source:
            return source.size()

    def entries(
        self, name: str, recursive: bool
    ) -> Iterator[tuple[str, int | None, int]]:
        """Yield the relative path, size and modification time (ms) of each file in a subdirectory.

        Non-recursive listings also include directories, with a size of None.
        """
        root = self._root.rstrip("/")
        for entry in self._system.get_file_info(
            arrow_fs.FileSelector(f"{root}/{name}", recursive=recursive)
        ):
            if entry.is_file or (
                entry.type == arrow_fs.FileType.Directory and not recursive
            ):
                yield entry.path[len(root) + 1 :], entry.size, (
                    entry.mtime_ns or 0
                ) // 10**6

    @contextmanager
    def create(self, name: str) -> Iterator[BinaryIO]:
        """Open a temporary file and rename it on success, so readers never see a partial write."""
        target_path = f"{self._root}/{name}"
        parent_dir = posixpath.dirname(target_path)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
        self._system.create_dir(parent_dir)
        sink = self._system.open_output_stream(temp_path)
        try:
            with sink:
                yield sink
        except Exception:
            self._system.delete_file(temp_path)
            raise
        self._system.move(temp_path, target_path)
