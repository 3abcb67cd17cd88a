"""Map flight file header fields to columns. This module is shipped to executors with each task."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import count

from blocktime.functions.names import INVALID_NAME_CHARS
from blocktime.schemas import FLIGHT_SCHEMA
from blocktime.sources.csv_batches import FIELD_PATTERN

# Takes a header's field names and returns the field index of each column.
ColumnResolver = Callable[[Sequence[str]], Mapping[str, int]]


def parse_field_names(header: str) -> list[str]:
    """Parse a header line into unquoted field names, stripping any byte-order mark."""
    return [
        name.replace('""', '"')
        for name in re.findall(FIELD_PATTERN, "," + header.removeprefix("\ufeff"))
    ]


def stored_names(names: Sequence[str]) -> dict[str, int]:
    """Map each named field's sanitized, lowercase name to its index. Duplicates get suffixes starting at ``_2``."""
    indices: dict[str, int] = {}
    for index, name in enumerate(names):
        if sanitized := re.sub(INVALID_NAME_CHARS, "_", name).lower():
            candidates = (
                sanitized if suffix == 1 else f"{sanitized}_{suffix}"
                for suffix in count(1)
            )
            indices[
                next(candidate for candidate in candidates if candidate not in indices)
            ] = index
    return indices


def by_name(names: Sequence[str]) -> dict[str, int]:
    """Resolve flight schema columns to their first case-insensitive match. Other fields use :func:`stored_names`."""
    matched = {
        name.lower(): index
        for index, name in reversed(list(enumerate(names)))
        if name.lower() in FLIGHT_SCHEMA
    }
    return {
        name: index
        for name, index in stored_names(names).items()
        if name not in FLIGHT_SCHEMA
    } | matched


def by_letters(columns: Collection[str], names: Sequence[str]) -> dict[str, int]:
    """Like :func:`by_name`, but resolve ``columns`` to their first match ignoring spaces and underscores."""
    normalized = {
        re.sub("[ _]", "", name).lower(): index
        for index, name in reversed(list(enumerate(names)))
    }
    return by_name(names) | {
        column: normalized[column] for column in columns if column in normalized
    }
