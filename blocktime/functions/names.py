"""Sanitize source column names for storage."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

# Characters that table formats do not allow in column names.
INVALID_NAME_CHARS = r"[ ,;{}()\n\t=]"


def sanitize_column_name(name_col: Column | str) -> Column:
    """Replace each invalid character with an underscore in the column names held in ``name_col``."""
    return regexp_replace(name_col, INVALID_NAME_CHARS, "_")


def add_extra_columns(
    record: Mapping[str, str], extra_columns: Mapping[str, str]
) -> dict[str, str]:
    """Add columns to a record schema, sanitizing and lowercasing their names. Raise on duplicate names."""
    names = [
        *record,
        *(re.sub(INVALID_NAME_CHARS, "_", name).lower() for name in extra_columns),
    ]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"Several columns would be named {duplicates}")
    return dict(zip(names, [*record.values(), *extra_columns.values()], strict=True))
