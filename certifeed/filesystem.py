"""Lightweight metadata operations on any file system that Spark can read."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Matches everything before a path's first named segment: scheme, authority and any leading '/', './' or '../'.
_PATH_PREFIX_PATTERN = re.compile(r"(?:[^/:]*:)?(?://[^/]*)?/?(?:\.\.?/)*")


class Location:
    """A file or directory, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def file_size(self) -> int | None:
        """Return the size in bytes, or None for a directory or a missing file."""
        return (
            self._fs.getFileStatus(self._path).getLen()
            if self._fs.isFile(self._path)
            else None
        )

    def children(self) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        return (
            sorted(
                entry.getPath().getName() for entry in self._fs.listStatus(self._path)
            )
            if self.exists()
            else []
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file. Raise an error if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> bool:
        """Move this file with a single rename. Return False, changing nothing, if `target` exists."""
        self._fs.mkdirs(target._path.getParent())
        return not target.exists() and self._fs.rename(self._path, target._path)


class ManagedDirectory(Location):
    """A randomly named directory owned by this object. This is the only kind of location that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named temporary directory under `parent` and delete only that directory on exit."""
    temp_dir = ManagedDirectory(spark, parent, "temporary")
    temp_dir._fs.mkdirs(temp_dir._path)
    try:
        yield temp_dir.qualified()
    finally:
        temp_dir.remove()


def qualify_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Qualify each path like `Location.qualified`, caching by path prefix to avoid repeated JVM calls."""

    @cache
    def resolve(path: str) -> str:
        return Location(spark, path).qualified()

    def qualify(path: str) -> str:
        prefix = _PATH_PREFIX_PATTERN.match(path)[0]
        relative_path = path.removeprefix(prefix)
        if {"", ".", ".."}.isdisjoint(relative_path.split("/")):
            return f"{resolve(prefix or '.').removesuffix('/')}/{relative_path}"
        return resolve(path)

    return [qualify(str(path)) for path in paths]


def locate_in_task(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for accessing a location from a Python worker."""
    return FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", qualified_path), safe=":/@")
    )
