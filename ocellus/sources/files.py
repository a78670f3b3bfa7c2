"""File utilities for any file system that Spark is configured to access."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Supports any URI that Spark can read."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.uri = str(uri).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._path_class(f"{self.uri}/{name}")

    def absolute(self, name: str = "") -> str:
        """Return the fully qualified URI of an entry."""
        return self._fs.makeQualified(self._path(name)).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of non-hidden entries in a subfolder, or an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(subfolder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, never overwriting an existing file."""
        temp_path = self._path(f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._path(name)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.uri}/{name}")

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit."""
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._path(name))
        self._fs.deleteOnExit(self._path(name))
        return f"{self.uri}/{name}"

    def removable_subfolder(self) -> tuple[str, Callable[[], object]]:
        """Return a unique subfolder path and a cleanup callback that deletes it."""
        name = uuid4().hex
        return f"{self.uri}/{name}", lambda: self._fs.delete(self._path(name), True)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Yield a unique subfolder path and delete it when the context exits."""
        path, cleanup = self.removable_subfolder()
        try:
            yield path
        finally:
            cleanup()
