"""A path abstraction for any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    """Append a random suffix to `prefix` to avoid collisions between writers."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the Hadoop FileSystem API. Operations never overwrite existing data."""

    spark: SparkSession = field(repr=False)
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rstrip("/").rpartition("/")[2]

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> Location:
        """Return the fully qualified location (scheme and absolute path), as required by the catalog."""
        return Location(self.spark, self._files.makeQualified(self._path).toString())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> Location:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)
        return self

    def make_temporary_folder(self, prefix: str) -> Location:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = (self / unique_name(prefix)).make_folder()
        temp_dir._files.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def working_folder(
        self, prefix: str, keep_if_filled: bool = False
    ) -> Iterator[Location]:
        """Yield a temporary subdirectory that is deleted when the context exits.

        With `keep_if_filled`, it is retained if the block succeeds and leaves non-hidden entries in it.
        """
        temp_dir = (self / unique_name(prefix)).make_folder()
        should_keep = False
        try:
            yield temp_dir
            should_keep = keep_if_filled and bool(temp_dir.names())
        finally:
            if not should_keep:
                temp_dir._files.delete(temp_dir._path, True)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. Fails if `target` already exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a small text file to this directory."""
        temp_file = self / unique_name("_draft")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)
