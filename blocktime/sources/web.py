"""Download files inside ``mapInArrow``, since Spark has no built-in function for it.

This module imports nothing else from the package, so it can be shipped with a job to executors
where the package is not installed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from http import HTTPStatus
from http.client import HTTPException
from urllib import error, request

import pyarrow as pa

RESPONSE_SCHEMA = pa.schema(
    {"url": pa.string(), "http_status": pa.int32(), "payload": pa.binary()}
)

_SOCKET_TIMEOUT_SECONDS = 120


def responses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fetch each ``url``, yielding one response per batch so that a task holds only one file in memory at a time."""
    for batch in batches:
        for url in batch["url"].to_pylist():
            status, payload = get(url)
            yield pa.record_batch([[url], [status], [payload]], schema=RESPONSE_SCHEMA)


def get(url: str) -> tuple[int | None, bytes | None]:
    """Return the response's ``(status, body)``. The body is None on an HTTP error; both are on a connection error."""
    try:
        with request.urlopen(url, timeout=_SOCKET_TIMEOUT_SECONDS) as response:
            return response.status or HTTPStatus.OK, response.read()
    except error.HTTPError as exc:
        return exc.code, None
    except (OSError, HTTPException):
        return None, None
