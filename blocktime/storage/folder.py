"""Folder listing and small text file I/O on any file system that Spark is configured for."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import SparkSession

# Subfolder names generated by this application, by parent URI and oldest first. No others are ever removed.
_owned_subfolders: dict[str, list[str]] = defaultdict(list)


def build_glob_pattern(folder: str, *names: str) -> str:
    """Build a glob for ``names`` in ``folder``. File streams accept only one path and reject a single file's path."""
    return f"{folder}/{{{','.join(names)}}}"


class HadoopFolder:
    """A folder accessed through Spark's Hadoop configuration. Pre-existing content is never modified or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, sc = spark, spark.sparkContext
        self._hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(path)
        self._files = root_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(root_path).toString()

    def _at(self, relative_path: str):
        return self._hadoop_path(f"{self.uri}/{relative_path}")

    def uri_for_tasks(self) -> str:
        """Return the Arrow-compatible URI, resolved through any mount table. The folder must exist."""
        return (
            self._files.resolvePath(self._at(""))
            .toUri()
            .toASCIIString()
            .replace("s3a://", "s3://", 1)
        )

    def create(self) -> HadoopFolder:
        """Create the folder if it does not exist, and return it."""
        self._files.mkdirs(self._at(""))
        return self

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_path = self._at(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_path)
        self._files.deleteOnExit(temp_path)
        return temp_path.toString()

    def new_name(self, prefix: str) -> str:
        """Generate a unique subfolder name and register it as owned by this application."""
        name = f"{prefix}{uuid.uuid4().hex}"
        _owned_subfolders[self.uri].append(name)
        return name

    def remove_own(self, exclude: Collection[str], num_retained: int) -> None:
        """Delete subfolders from :meth:`new_name`, except ``exclude`` and the latest ``num_retained`` of the rest."""
        owned = _owned_subfolders[self.uri]
        candidates = [name for name in owned if name not in exclude]
        for name in candidates[: max(0, len(candidates) - num_retained)]:
            self._files.delete(self._at(name), True)
            owned.remove(name)

    def size_bytes(self, relative_path: str) -> int:
        """Return the total size of all files in a subfolder."""
        return self._files.getContentSummary(self._at(relative_path)).getLength()

    def names(self, relative_path: str) -> list[str]:
        """Return the sorted names of a subfolder's non-hidden entries, or an empty list if it does not exist."""
        folder = self._at(relative_path)
        if not self._files.exists(folder):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(folder)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or None if nothing matches."""
        matches = self._files.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, relative_path: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, folder: str, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"{folder}/_{uuid.uuid4().hex}")
        target_path = self._at(f"{folder}/{name}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{self.uri}/{folder}/{name} was written by another job"
            )
