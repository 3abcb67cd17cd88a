"""Read ZIP payloads inside ``mapInArrow``, since Spark has no built-in ZIP support.

The functions take batches with an ID column and a ``payload``. This module is shipped with
each task, so executors do not need the package installed.
"""

from __future__ import annotations

import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import IO

import pyarrow as pa

from blocktime.sources.task_files import TaskFolder

BLOCK_BYTES = 1 << 20
# Splitting and casting a batch of lines uses about ten times its size in memory.
MAX_BATCH_BYTES = 2 << 20
# Extracted files are bucketed into a few subfolders; one per archive would be slow to list.
_NUM_SUBFOLDERS = 32

# Exceptions that zipfile can raise for a corrupt, encrypted or unsupported archive.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_MEMBER_TYPE = pa.struct(
    {"file_name": pa.string(), "size_bytes": pa.int64(), "stored_as": pa.string()}
)
CONTENTS_SCHEMA = pa.schema({"problem": pa.string(), "members": pa.list_(_MEMBER_TYPE)})
BLOCKS_SCHEMA = pa.schema(
    {"payload_id": pa.int64(), "block_no": pa.int32(), "block": pa.binary()}
)

RecordBatches = Iterable[pa.RecordBatch]


class CsvArchiveReader:
    """Single-pass archive reader. After reading, ``problem`` holds the error, or else ``headers`` the CSV headers."""

    def __init__(self, payload: pa.Scalar):
        self._payload = payload
        self.problem: str | None = None
        self.headers: list[str] = []

    def blocks(self, has_header: bool = True) -> Iterator[tuple[str, bytes]]:
        """Yield CSV members as ``(header, block)`` pairs split on line boundaries. Other members are only verified."""
        try:
            archive = _open_zip(self._payload)
            for member in archive.infolist():
                with archive.open(member) as content:
                    if member.filename.endswith(".csv"):
                        header = content.readline() if has_header else b""
                        self.headers.append(
                            header.decode(errors="replace").rstrip("\r\n")
                        )
                        while block := content.read(BLOCK_BYTES):
                            yield self.headers[-1], block + content.readline()
                    _verify_checksum(content)
        except _CORRUPT_ARCHIVE_ERRORS as exc:
            self.problem, self.headers = _format_error(exc), []


def contents(
    batches: RecordBatches, id_column: str, extract_to: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Replace each row's payload with its member list or error, optionally extracting the files to ``extract_to``."""
    folder = TaskFolder(extract_to) if extract_to else None
    for batch in batches:
        payloads = zip(batch[id_column].to_pylist(), batch["payload"], strict=True)
        results = pa.RecordBatch.from_pylist(
            [_extract_archive(*row, folder) for row in payloads], CONTENTS_SCHEMA
        )
        metadata = batch.drop_columns("payload")
        yield pa.record_batch(
            metadata.columns + results.columns,
            metadata.column_names + results.column_names,
        )


def csv_blocks(batches: RecordBatches, id_column: str) -> Iterator[pa.RecordBatch]:
    """Yield the headerless CSV members of already validated payloads, in blocks split on line boundaries."""
    for batch in batches:
        for payload_id, payload in zip(
            batch[id_column].to_pylist(), batch["payload"], strict=True
        ):
            for block_no, (_, block) in enumerate(
                CsvArchiveReader(payload).blocks(has_header=False)
            ):
                yield pa.record_batch(
                    [[payload_id], [block_no], [block]], schema=BLOCKS_SCHEMA
                )


def _extract_archive(
    payload_id: int, payload: pa.Scalar, folder: TaskFolder | None
) -> dict:
    """Verify an archive and, if it is valid and ``folder`` is given, extract files that are missing or differ there."""
    try:
        archive = _open_zip(payload)
        for member in archive.infolist():
            with archive.open(member) as content:
                _verify_checksum(content)
    except _CORRUPT_ARCHIVE_ERRORS as exc:
        return {"problem": _format_error(exc), "members": []}

    members = []
    for member_no, member in enumerate(
        (info for info in archive.infolist() if not info.is_dir()), 1
    ):
        sanitized_name = re.sub(r"[^\w.-]", "_", member.filename, flags=re.ASCII)[-200:]
        stored_name = f"{payload_id}-{member_no}-{sanitized_name}"
        members.append((member.filename, member.file_size, stored_name))
        path = f"{payload_id % _NUM_SUBFOLDERS:02d}/{stored_name}"
        if folder and not folder.holds(path, member.file_size, member.CRC):
            with archive.open(member) as content:
                folder.write(path, content)
    return {"problem": None, "members": members}


def _open_zip(payload: pa.Scalar) -> zipfile.ZipFile:
    return zipfile.ZipFile(io.BytesIO(payload.as_py() or b""))


def _verify_checksum(content: IO[bytes]) -> None:
    """Read a member to EOF, which triggers zipfile's CRC check."""
    while content.read(BLOCK_BYTES):
        pass


def _format_error(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"
