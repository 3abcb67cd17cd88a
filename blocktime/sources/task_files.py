"""List and write individual files in tasks, as Spark's scans skip empty files and its writers add extra bytes.

File access goes through Arrow, which supports mounted file systems, HDFS and object stores. This module imports nothing
else from the package, so it can be shipped with a job to executors where the package is not installed.
"""

from __future__ import annotations

import posixpath
import shutil
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import IO

import pyarrow as pa
from pyarrow import fs

LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "length": pa.int64(),
        "modified": pa.timestamp("us", "UTC"),
    }
)

_BLOCK_BYTES = 1 << 20


class TaskFolder:
    """A folder at an Arrow-compatible URI. All paths are relative to it."""

    def __init__(self, uri: str):
        self._files, self._root = fs.FileSystem.from_uri(uri)

    def holds(self, path: str, size: int, crc32: int) -> bool:
        """Return whether the file exists with the given size and CRC-32 checksum."""
        if self._files.get_file_info(f"{self._root}/{path}").size != size:
            return False
        checksum = 0
        with self._files.open_input_stream(
            f"{self._root}/{path}", compression=None
        ) as content:
            while block := content.read(_BLOCK_BYTES):
                checksum = zlib.crc32(block, checksum)
        return checksum == crc32

    def write(self, path: str, content: IO[bytes]) -> None:
        """Write a file atomically by writing to a hidden temporary path and renaming it."""
        parent = posixpath.dirname(f"{self._root}/{path}")
        temp_path = f"{parent}/_{uuid.uuid4().hex}"
        self._files.create_dir(parent)
        with self._files.open_output_stream(temp_path) as output:
            shutil.copyfileobj(content, output, _BLOCK_BYTES)
        self._files.move(temp_path, f"{self._root}/{path}")

    def entries(self, path: str, recursive: bool) -> pa.RecordBatch:
        """List a subfolder, excluding paths that Spark treats as hidden."""
        file_infos = self._files.get_file_info(
            fs.FileSelector(f"{self._root}/{path}", recursive=recursive)
        )
        rows = [
            {
                "path": relative_path,
                "is_folder": not entry.is_file,
                "length": entry.size,
                "modified": entry.mtime,
            }
            for entry in file_infos
            if not _is_hidden(
                relative_path := posixpath.relpath(entry.path, self._root)
            )
        ]
        return pa.RecordBatch.from_pylist(rows, LISTING_SCHEMA)


def listings(
    batches: Iterable[pa.RecordBatch], uri: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Expand a file listing by replacing each folder row with that folder's entries."""
    folder = TaskFolder(uri)
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder).cast(LISTING_SCHEMA)
        for path in batch["path"].filter(is_folder).to_pylist():
            yield folder.entries(path, recursive)


def write_payloads(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Write each row's ``payload`` to its ``path``, and yield the batches without the ``payload`` column."""
    folder = TaskFolder(uri)
    for batch in batches:
        for path, payload in zip(
            batch["path"].to_pylist(), batch["payload"], strict=True
        ):
            folder.write(path, pa.BufferReader(payload.as_py()))
        yield batch.drop_columns("payload")


def _is_hidden(path: str) -> bool:
    return any(name.startswith(("_", ".")) for name in path.split("/"))
